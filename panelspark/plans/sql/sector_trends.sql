-- uses: industry_fact
SELECT s.source, s.sector, s.date, s.employed, b.employed AS base_employed, s.employed - b.employed AS change,
  100 * ((s.employed - b.employed) / nullif(b.employed, 0)) AS change_pct
FROM (SELECT source, sector, date, sum(employed) AS employed FROM industry_fact GROUP BY source, sector, date) s
LEFT JOIN (
  SELECT source, sector, date, employed FROM (SELECT source, sector, date, sum(employed) AS employed FROM industry_fact GROUP BY source, sector, date) t
  WHERE employed IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source, sector ORDER BY date) = 1) b
  ON b.source = s.source AND b.sector = s.sector
