-- uses: labour_gdp
SELECT source, province, count(*) AS years, avg(unemployment_rate) AS mean_unemployment_rate,
  avg(gdp_per_employed_person) AS mean_gdp_per_employed_person, avg(constant_price_rand) AS mean_constant_price_rand
FROM labour_gdp GROUP BY source, province
