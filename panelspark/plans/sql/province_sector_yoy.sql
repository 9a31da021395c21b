-- uses: industry_fact
SELECT a.source, a.sector, a.province, a.date, a.employed, b.employed AS last_year,
  (a.employed / nullif(b.employed, 0) - 1) * 100 AS yoy_growth_pct
FROM industry_fact a LEFT JOIN industry_fact b ON b.source = a.source AND b.sector = a.sector AND b.province = a.province
  AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)
