-- uses:
SELECT a.area_code,
  (SELECT count(*) FROM workbook_files f WHERE f.area_code = a.area_code AND f.kind = 'survey') AS survey_releases,
  (SELECT f.source FROM workbook_files f WHERE f.area_code = a.area_code AND f.kind = 'survey'
    ORDER BY f.period_end DESC, f.modified_at DESC, f.source DESC LIMIT 1) AS current_source,
  (SELECT min(f.period_end) FROM workbook_files f WHERE f.area_code = a.area_code AND f.kind = 'survey') AS first_period_end,
  (SELECT max(f.period_end) FROM workbook_files f WHERE f.area_code = a.area_code AND f.kind = 'survey') AS last_period_end,
  o.source AS output_source, CAST(year(o.period_end) AS INTEGER) AS output_last_year,
  (SELECT count(*) FROM region_bounds b WHERE b.area_code = a.area_code) AS boundary_documents
FROM (SELECT DISTINCT area_code FROM workbook_files) a
LEFT JOIN (SELECT area_code, source, period_end FROM workbook_files WHERE kind = 'regional_output'
  QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY modified_at DESC, source DESC) = 1) o ON o.area_code = a.area_code
