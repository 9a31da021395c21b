-- uses: neet_fact
SELECT * FROM neet_fact
