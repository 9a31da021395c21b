-- uses: labour_panel
labour_fact AS (
  SELECT source, province, date, working_age_population, labour_force, employed, unemployed, outside_labour_force,
    participation_rate, absorption_rate, inactivity_rate, unemployment_rate,
    CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
    'Q' || quarter(date) || ' ' || year(date) AS quarter_label,
    unemployment_rate - lag(unemployment_rate, 1) OVER w AS unemployment_rate_qoq,
    unemployment_rate - lag(unemployment_rate, 4) OVER w AS unemployment_rate_yoy
  FROM labour_panel WINDOW w AS (PARTITION BY source, province ORDER BY date))
