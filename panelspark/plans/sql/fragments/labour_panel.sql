-- uses: cells, qcols
labour_blocks AS (SELECT * FROM (VALUES ('Western Cape', 21), ('Eastern Cape', 69), ('Northern Cape', 133), ('Free State', 149),
  ('KwaZulu-Natal', 205), ('North West', 253), ('Gauteng', 269), ('Mpumalanga', 349), ('Limpopo', 365)) t(province, start_row)),
labour_panel AS (
  SELECT q.source, b.province, q.date,
    max(CASE WHEN c."row" = b.start_row + 1 THEN c.number END) AS working_age_population,
    max(CASE WHEN c."row" = b.start_row + 2 THEN c.number END) AS labour_force,
    max(CASE WHEN c."row" = b.start_row + 3 THEN c.number END) AS employed,
    max(CASE WHEN c."row" = b.start_row + 4 THEN c.number END) AS unemployed,
    max(CASE WHEN c."row" = b.start_row + 5 THEN c.number END) AS outside_labour_force,
    max(CASE WHEN c."row" = b.start_row + 7 THEN c.number END) AS participation_rate,
    max(CASE WHEN c."row" = b.start_row + 8 THEN c.number END) AS absorption_rate,
    max(CASE WHEN c."row" = b.start_row + 9 THEN c.number END) AS inactivity_rate,
    max(CASE WHEN c."row" = b.start_row + 11 THEN c.number END) AS unemployment_rate
  FROM qcols q CROSS JOIN labour_blocks b
  LEFT JOIN cells c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col
    AND c."row" BETWEEN b.start_row + 1 AND b.start_row + 11
  WHERE q.sheet = 'Table 2.3'
  GROUP BY q.source, b.province, q.date)
