-- uses: labour_fact
SELECT * FROM labour_fact
