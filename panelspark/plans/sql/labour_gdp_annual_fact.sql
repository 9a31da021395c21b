-- uses: labour_gdp
SELECT * FROM labour_gdp
