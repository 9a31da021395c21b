-- uses:
output_pick AS (
  SELECT area_code, source AS output_source FROM (
    SELECT area_code, source, row_number() OVER (PARTITION BY area_code ORDER BY modified_at DESC, source DESC) AS rn
    FROM workbook_files WHERE kind = 'regional_output') t WHERE rn = 1),
pairing AS (
  SELECT f.source, f.area_code, o.output_source FROM workbook_files f JOIN output_pick o ON o.area_code = f.area_code
  WHERE f.kind = 'survey')
