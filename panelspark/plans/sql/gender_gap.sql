-- uses: gender_fact
SELECT source, date, women_rate, men_rate, women_rate - men_rate AS gap FROM (
  SELECT source, date, max(unemployment_rate) FILTER (WHERE gender = 'Women') AS women_rate,
    max(unemployment_rate) FILTER (WHERE gender = 'Men') AS men_rate
  FROM gender_fact GROUP BY source, date) g
