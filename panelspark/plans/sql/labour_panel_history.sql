-- uses: labour_panel
SELECT area_code, province, date, CAST(row_number() OVER k AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER k AS valid_to,
  source, m.working_age_population, m.labour_force, m.employed, m.unemployed, m.outside_labour_force, m.participation_rate,
  m.absorption_rate, m.inactivity_rate, m.unemployment_rate
FROM (
  SELECT *, row_number() OVER k = 1 OR m IS DISTINCT FROM lag(m) OVER k AS changed FROM (
    SELECT t.area_code, t.province, t.date, t.moment,
      arg_max(l.source, (f.period_end, f.modified_at, l.source)) AS source,
      arg_max({'working_age_population': l.working_age_population, 'labour_force': l.labour_force, 'employed': l.employed,
        'unemployed': l.unemployed, 'outside_labour_force': l.outside_labour_force, 'participation_rate': l.participation_rate,
        'absorption_rate': l.absorption_rate, 'inactivity_rate': l.inactivity_rate, 'unemployment_rate': l.unemployment_rate},
        (f.period_end, f.modified_at, l.source)) AS m
    FROM (SELECT DISTINCT f.area_code, l.province, l.date, f.ingested_at AS moment FROM labour_panel l JOIN workbook_files f USING (source)) t
    JOIN labour_panel l ON l.province = t.province AND l.date = t.date
    JOIN workbook_files f ON f.source = l.source AND f.area_code = t.area_code AND f.ingested_at <= t.moment
    GROUP BY ALL) c
  WINDOW k AS (PARTITION BY area_code, province, date ORDER BY moment)) s
WHERE changed
WINDOW k AS (PARTITION BY area_code, province, date ORDER BY moment)
