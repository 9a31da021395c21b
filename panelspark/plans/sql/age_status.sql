-- uses: cells, qcols
SELECT q.source, a.age_group, q.date,
  max(CASE WHEN c."row" = a.start_row + 1 THEN c.number END) AS population,
  max(CASE WHEN c."row" = a.start_row + 2 THEN c.number END) AS labour_force,
  max(CASE WHEN c."row" = a.start_row + 3 THEN c.number END) AS employed,
  max(CASE WHEN c."row" = a.start_row + 4 THEN c.number END) AS unemployed,
  max(CASE WHEN c."row" = a.start_row + 5 THEN c.number END) AS outside_labour_force,
  max(CASE WHEN c."row" = a.start_row + 7 THEN c.number END) AS participation_rate,
  max(CASE WHEN c."row" = a.start_row + 8 THEN c.number END) AS absorption_rate,
  max(CASE WHEN c."row" = a.start_row + 9 THEN c.number END) AS inactivity_rate,
  max(CASE WHEN c."row" = a.start_row + 11 THEN c.number END) AS unemployment_rate
FROM qcols q CROSS JOIN (VALUES ('15-64', 5), ('15-24', 21), ('25-34', 37), ('35-44', 53), ('45-54', 69), ('55-64', 85)) a(age_group, start_row)
LEFT JOIN cells c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" BETWEEN a.start_row + 1 AND a.start_row + 11
WHERE q.sheet = 'Table2.2'
GROUP BY q.source, a.age_group, q.date
