-- uses: gdp_long
SELECT * FROM gdp_long
