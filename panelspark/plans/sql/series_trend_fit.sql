-- uses: labour_panel
SELECT source, province, metric, n, first_date, last_date, last_value, slope_per_day, intercept, r_squared, sse,
  sqrt(sse / (n - 2)) AS residual_se, mean_x, sxx
FROM (
  SELECT source, province, metric, count(*) AS n, min(date) AS first_date, max(date) AS last_date, arg_max(y, date) AS last_value,
    regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared,
    greatest(0.0, regr_syy(y, x) - (regr_sxy(y, x) * regr_sxy(y, x)) / nullif(regr_sxx(y, x), 0)) AS sse,
    regr_avgx(y, x) AS mean_x, regr_sxx(y, x) AS sxx
  FROM (
    SELECT source, province, metric, date, y,
      CAST(date_diff('day', min(date) OVER (PARTITION BY source, province, metric), date) AS DOUBLE) AS x
    FROM (UNPIVOT labour_panel ON working_age_population, labour_force, employed, unemployed, outside_labour_force,
      participation_rate, absorption_rate, inactivity_rate, unemployment_rate INTO NAME metric VALUE y) u
    WHERE year(date) >= 2015 AND y IS NOT NULL) o
  GROUP BY source, province, metric HAVING count(*) >= 8) f
