-- uses: labour_panel, features
SELECT m.source, m.province, m.mean_rate,
  (SELECT arg_min(f.geometry, f.position) FROM features f
    WHERE f.source = (SELECT min(b.source) FROM region_bounds b WHERE b.area_code = w.area_code) AND f.province = m.province) AS geometry
FROM (SELECT source, province, avg(unemployment_rate) AS mean_rate FROM labour_panel GROUP BY source, province) m
LEFT JOIN workbook_files w ON w.source = m.source
