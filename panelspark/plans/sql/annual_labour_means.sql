-- uses: annual_means
SELECT * FROM annual_means
