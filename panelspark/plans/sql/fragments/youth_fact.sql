-- uses: cells, qcols
youth_sums AS (
  SELECT q.source, q.date,
    coalesce(max(CASE WHEN c."row" = 22 THEN c.number END), 0) + coalesce(max(CASE WHEN c."row" = 38 THEN c.number END), 0) AS population,
    coalesce(max(CASE WHEN c."row" = 23 THEN c.number END), 0) + coalesce(max(CASE WHEN c."row" = 39 THEN c.number END), 0) AS labour_force,
    coalesce(max(CASE WHEN c."row" = 24 THEN c.number END), 0) + coalesce(max(CASE WHEN c."row" = 40 THEN c.number END), 0) AS employed,
    coalesce(max(CASE WHEN c."row" = 25 THEN c.number END), 0) + coalesce(max(CASE WHEN c."row" = 41 THEN c.number END), 0) AS unemployed
  FROM qcols q
  LEFT JOIN cells c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" IN (22, 23, 24, 25, 38, 39, 40, 41)
  WHERE q.sheet = 'Table2.2'
  GROUP BY q.source, q.date),
youth_fact AS (
  SELECT source, date, population, labour_force, employed, unemployed,
    unemployed / nullif(labour_force, 0) AS unemployment_rate, '15-34' AS age_group
  FROM youth_sums)
