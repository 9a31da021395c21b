-- uses: labour_panel
SELECT a.source, a.province, a.date, a.unemployment_rate, b.unemployment_rate AS prev_quarter_rate,
  a.unemployment_rate - b.unemployment_rate AS change
FROM labour_panel a LEFT JOIN labour_panel b
  ON b.source = a.source AND b.province = a.province AND b.date = CAST(a.date - INTERVAL 3 MONTH AS DATE)
