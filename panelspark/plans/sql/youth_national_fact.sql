-- uses: youth_fact
SELECT * FROM youth_fact
