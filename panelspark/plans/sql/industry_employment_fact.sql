-- uses: industry_fact
SELECT * FROM industry_fact
