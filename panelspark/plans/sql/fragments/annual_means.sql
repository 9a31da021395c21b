-- uses: labour_panel
annual_means AS (
  SELECT source, province, CAST(year(date) AS INTEGER) AS year,
    avg(unemployment_rate) AS unemployment_rate, avg(absorption_rate) AS absorption_rate, avg(employed) AS employed,
    avg(labour_force) AS labour_force, avg(working_age_population) AS working_age_population,
    count(*) AS quarters_present
  FROM labour_panel GROUP BY source, province, year(date))
