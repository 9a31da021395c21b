-- uses: national
SELECT n.source, n.date AS latest_date, n.weighted_rate AS unemployment_rate, n.employed,
  n.weighted_rate - q.weighted_rate AS change_qoq, n.weighted_rate - y.weighted_rate AS change_yoy
FROM national n
LEFT JOIN national q ON q.source = n.source AND q.date = CAST(n.date - INTERVAL 3 MONTH AS DATE)
LEFT JOIN national y ON y.source = n.source AND y.date = CAST(n.date - INTERVAL 12 MONTH AS DATE)
WHERE n.date = (SELECT max(m.date) FROM national m WHERE m.source = n.source)
