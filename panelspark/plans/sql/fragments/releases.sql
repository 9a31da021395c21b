-- uses:
releases AS (
  SELECT source, area_code, period_end, modified_at, ingested_at,
    row_number() OVER (PARTITION BY area_code ORDER BY period_end, modified_at, source) AS release_no,
    lag(source) OVER (PARTITION BY area_code ORDER BY period_end, modified_at, source) AS previous_source
  FROM workbook_files WHERE kind = 'survey')
