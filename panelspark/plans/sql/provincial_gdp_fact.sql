-- uses: provincial_gdp
SELECT * FROM provincial_gdp
