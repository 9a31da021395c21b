-- uses: labour_panel, qcols, ycols, provinces, sectors, parsed
read_rows AS (
  SELECT 'Table 2.3' AS sheet, b.start_row + o.off AS "row" FROM labour_blocks b
    CROSS JOIN (VALUES (1), (2), (3), (4), (5), (7), (8), (9), (11)) o(off)
  UNION ALL SELECT 'Table2.2', r FROM (VALUES (22), (23), (24), (25), (38), (39), (40), (41)) t(r)
  UNION ALL SELECT 'Table3.2', s.start_row + p.pos FROM sectors s CROSS JOIN provinces p
  UNION ALL SELECT 'Table 2', r FROM (VALUES (50), (75)) t(r)
  UNION ALL SELECT 'Table7c', 15 + pos FROM provinces
  UNION ALL SELECT 'Table3.1', 5 + pos FROM sectors),
positions AS (
  SELECT q.source, q.sheet, r."row", q.col FROM qcols q JOIN read_rows r ON r.sheet = q.sheet
  UNION ALL
  SELECT y.source, 'Table 21', s.header_row + p.pos, y.col FROM ycols y JOIN gdp_sections s ON s.metric = y.metric CROSS JOIN provinces p),
classified AS (
  SELECT p.source, p.sheet, p."row", p.col, c.text,
    CASE WHEN c.source IS NULL THEN 'missing'
      WHEN c.number IS NOT NULL THEN NULL
      WHEN p.sheet IN ('Table 2', 'Table7c') AND c.cleaned IS NOT NULL THEN NULL
      WHEN p.sheet = 'Table3.1' AND c.strict IS NOT NULL THEN NULL
      ELSE 'not_numeric' END AS reason
  FROM positions p LEFT JOIN parsed c ON c.source = p.source AND c.sheet = p.sheet AND c."row" = p."row" AND c.col = p.col)
