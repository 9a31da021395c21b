-- uses:
SELECT f.source, f.area_code, f.period_end, f.ingested_at, count(*) AS overtaken_by,
  CAST(floor(date_diff('microsecond', f.modified_at, f.ingested_at) / 86400000000.0) AS INTEGER) AS lag_days
FROM workbook_files f JOIN workbook_files g ON g.area_code = f.area_code AND g.kind = 'survey'
  AND g.period_end > f.period_end AND g.ingested_at < f.ingested_at
WHERE f.kind = 'survey'
GROUP BY f.source, f.area_code, f.period_end, f.ingested_at, f.modified_at
