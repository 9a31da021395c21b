-- uses: industry_fact
SELECT s.source, s.sector, s.province, s.date, s.employed, b.employed AS base_employed, s.employed - b.employed AS change,
  100 * ((s.employed - b.employed) / nullif(b.employed, 0)) AS change_pct
FROM industry_fact s
LEFT JOIN (SELECT source, sector, province, employed FROM industry_fact WHERE employed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, sector, province ORDER BY date) = 1) b
  ON b.source = s.source AND b.sector = s.sector AND b.province = s.province
