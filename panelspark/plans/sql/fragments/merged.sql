-- uses: labour_panel
merged AS (
  SELECT area_code, province, date, source, working_age_population, labour_force, employed, unemployed, outside_labour_force,
    participation_rate, absorption_rate, inactivity_rate, unemployment_rate
  FROM (SELECT l.*, f.area_code,
      row_number() OVER (PARTITION BY f.area_code, l.province, l.date ORDER BY f.period_end DESC, f.modified_at DESC, l.source DESC) AS rn
    FROM labour_panel l JOIN workbook_files f ON f.source = l.source) t
  WHERE rn = 1)
