-- uses: labour_panel
SELECT p.source, p.province, p.mean_rate, CAST(rank() OVER (PARTITION BY p.source ORDER BY p.mean_rate DESC) AS INTEGER) AS rank,
  o.overall_mean, max(p.mean_rate) OVER (PARTITION BY p.source) - min(p.mean_rate) OVER (PARTITION BY p.source) AS spread
FROM (SELECT source, province, avg(unemployment_rate) AS mean_rate FROM labour_panel GROUP BY source, province) p
JOIN (SELECT source, avg(unemployment_rate) AS overall_mean FROM labour_panel GROUP BY source) o ON o.source = p.source
WHERE p.mean_rate IS NOT NULL
