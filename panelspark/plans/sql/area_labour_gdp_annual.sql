-- uses: merged, pairing, provincial_gdp
SELECT a.area_code, a.province, a.year, a.unemployment_rate, a.absorption_rate, a.employed, a.labour_force, a.working_age_population,
  g.constant_price_growth_pct, g.constant_price_rand, g.current_price_pct, g.current_price_rand,
  (g.constant_price_rand * 1000000.0 / nullif(a.employed, 0)) / 1000.0 AS gdp_per_employed_person
FROM (SELECT area_code, province, CAST(year(date) AS INTEGER) AS year, avg(unemployment_rate) AS unemployment_rate,
    avg(absorption_rate) AS absorption_rate, avg(employed) AS employed, avg(labour_force) AS labour_force,
    avg(working_age_population) AS working_age_population
  FROM merged GROUP BY area_code, province, year(date)) a
JOIN output_pick o ON o.area_code = a.area_code
JOIN provincial_gdp g ON g.source = o.output_source AND g.province = a.province AND g.year = a.year
