-- uses: summary
SELECT * FROM summary
