-- uses: youth_fact, national
SELECT y.source, y.date, y.unemployment_rate * 100 AS youth_rate, n.weighted_rate AS overall_rate,
  y.unemployment_rate * 100 - n.weighted_rate AS gap
FROM youth_fact y JOIN national n ON n.source = y.source AND n.date = y.date
