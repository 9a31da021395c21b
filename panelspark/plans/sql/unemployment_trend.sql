-- uses: national
SELECT source, date, mean_rate, weighted_rate, provinces FROM national
