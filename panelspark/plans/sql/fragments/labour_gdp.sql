-- uses: annual_means, pairing, provincial_gdp
labour_gdp AS (
  SELECT a.source, a.province, a.year, a.unemployment_rate, a.absorption_rate, a.employed, a.labour_force,
    a.working_age_population, g.constant_price_growth_pct, g.constant_price_rand, g.current_price_pct, g.current_price_rand,
    (g.constant_price_rand * 1000000.0 / nullif(a.employed, 0)) / 1000.0 AS gdp_per_employed_person
  FROM annual_means a JOIN pairing p ON p.source = a.source
  JOIN provincial_gdp g ON g.source = p.output_source AND g.province = a.province AND g.year = a.year)
