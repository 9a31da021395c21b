-- uses: merged
SELECT * FROM merged
