-- uses: cells, qcols
SELECT ps.source, ps.sheet, count(DISTINCT q.date) AS quarters, min(q.date) AS first_date, max(q.date) AS last_date,
  coalesce(CAST(date_diff('month', min(q.date), max(q.date)) / 3 AS BIGINT) + 1 - count(DISTINCT q.date), 0) AS gaps,
  f.period_end, (max(q.date) IS NULL OR max(q.date) < f.period_end) AS short
FROM (SELECT DISTINCT source, sheet FROM cells WHERE sheet IN ('Table 2.3', 'Table2.2', 'Table3.2', 'Table 2', 'Table7c', 'Table3.1')) ps
JOIN workbook_files f ON f.source = ps.source AND f.kind = 'survey'
LEFT JOIN qcols q ON q.source = ps.source AND q.sheet = ps.sheet
GROUP BY ps.source, ps.sheet, f.period_end
