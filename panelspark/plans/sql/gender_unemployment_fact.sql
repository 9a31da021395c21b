-- uses: gender_fact
SELECT * FROM gender_fact
