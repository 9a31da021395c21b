-- uses: cells, ycols, provinces
gdp_long AS (
  SELECT y.source, y.metric, p.province, y.year, y.col, c.number AS value
  FROM ycols y JOIN gdp_sections s ON s.metric = y.metric CROSS JOIN provinces p
  LEFT JOIN cells c ON c.source = y.source AND c.sheet = 'Table 21' AND c."row" = s.header_row + p.pos AND c.col = y.col)
