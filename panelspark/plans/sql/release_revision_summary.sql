-- uses: labour_panel, releases
SELECT r.area_code, r.previous_source AS older_source, r.source AS newer_source, count(*) AS compared,
  avg(n.unemployment_rate - o.unemployment_rate) AS mean_revision,
  avg(abs(n.unemployment_rate - o.unemployment_rate)) AS mean_abs_revision,
  max(abs(n.unemployment_rate - o.unemployment_rate)) AS max_abs_revision
FROM releases r
JOIN labour_panel n ON n.source = r.source AND n.unemployment_rate IS NOT NULL
JOIN labour_panel o ON o.source = r.previous_source AND o.province = n.province AND o.date = n.date AND o.unemployment_rate IS NOT NULL
WHERE r.previous_source IS NOT NULL
GROUP BY r.area_code, r.previous_source, r.source
