-- uses: gdp_long
provincial_gdp AS (
  SELECT source, province, year,
    avg(value) FILTER (WHERE metric = 'constant_price_growth_pct') AS constant_price_growth_pct,
    avg(value) FILTER (WHERE metric = 'constant_price_rand') AS constant_price_rand,
    avg(value) FILTER (WHERE metric = 'current_price_pct') AS current_price_pct,
    avg(value) FILTER (WHERE metric = 'current_price_rand') AS current_price_rand
  FROM gdp_long WHERE value IS NOT NULL GROUP BY source, province, year)
