-- uses: projections
SELECT source, province, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  'Q' || quarter(date) || ' ' || year(date) AS quarter_label, projected_rate, projected_rate_upper, projected_rate_lower,
  is_projection, scenario
FROM projections
