-- uses: area_fit
SELECT area_code, province,
  round_even(last_value * 10, 0) / 10 + 0.0 AS current_rate,
  round_even(proj * 10, 0) / 10 + 0.0 AS projected_rate_2yrs,
  round_even((proj - last_value) * 10, 0) / 10 + 0.0 AS change_in_2yrs,
  CASE WHEN slope * 91.0 < -0.3 THEN 'Improving' WHEN slope * 91.0 > 0.3 THEN 'Worsening' ELSE 'Stable' END AS trend_direction,
  round_even(slope * 91.0 * 1000, 0) / 1000 + 0.0 AS slope_per_quarter_pp,
  round_even(r2 * 1000, 0) / 1000 + 0.0 AS r_squared,
  CAST(n AS INTEGER) AS data_points_used
FROM (SELECT *, CASE WHEN intercept + slope * (last_x + 728.0) < 0 THEN 0.0
    WHEN intercept + slope * (last_x + 728.0) > 100 THEN 100.0 ELSE intercept + slope * (last_x + 728.0) END AS proj FROM area_fit) f
