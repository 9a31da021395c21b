-- uses: summary
SELECT source, province, CAST(row_number() OVER (PARTITION BY source ORDER BY projected_rate_2yrs DESC, province) AS INTEGER) AS position,
  current_rate, projected_rate_2yrs, change_in_2yrs, slope_per_quarter_pp
FROM summary WHERE trend_direction = 'Worsening'
