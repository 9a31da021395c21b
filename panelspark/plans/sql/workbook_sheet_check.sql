-- uses: cells, qcols, ycols
SELECT source, kind, sheet, problem FROM (
  SELECT n.source, n.kind, n.sheet,
    CASE WHEN NOT EXISTS (SELECT 1 FROM cells c WHERE c.source = n.source AND c.sheet = n.sheet) THEN 'missing_sheet'
      WHEN n.sheet = 'Table 21' AND NOT EXISTS (SELECT 1 FROM ycols y WHERE y.source = n.source) THEN 'no_year_columns'
      WHEN n.sheet <> 'Table 21' AND NOT EXISTS (SELECT 1 FROM qcols q WHERE q.source = n.source AND q.sheet = n.sheet) THEN 'no_quarter_columns'
    END AS problem
  FROM workbook_files f JOIN (VALUES ('survey', 'Table 2.3'), ('survey', 'Table2.2'), ('survey', 'Table3.2'), ('survey', 'Table 2'),
      ('survey', 'Table7c'), ('survey', 'Table3.1'), ('regional_output', 'Table 21')) n0(kind, sheet) ON n0.kind = f.kind
  CROSS JOIN LATERAL (SELECT f.source, f.kind, n0.sheet) n) t
WHERE problem IS NOT NULL
