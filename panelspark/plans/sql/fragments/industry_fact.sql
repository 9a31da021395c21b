-- uses: cells, qcols, provinces, sectors
industry_fact AS (
  SELECT q.source, s.sector, p.province, q.date, max(c.number) AS employed
  FROM qcols q CROSS JOIN sectors s CROSS JOIN provinces p
  LEFT JOIN cells c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" = s.start_row + p.pos
  WHERE q.sheet = 'Table3.2'
  GROUP BY q.source, s.sector, p.province, q.date)
