-- uses: merged, tq
area_obs AS (
  SELECT area_code, province, date, unemployment_rate AS y,
    CAST(date_diff('day', min(date) OVER (PARTITION BY area_code, province), date) AS DOUBLE) AS x
  FROM merged WHERE year(date) >= 2015 AND unemployment_rate IS NOT NULL),
area_fit AS (
  SELECT f.*, sqrt(greatest(0.0, syy - (sxy * sxy) / nullif(sxx, 0)) / (n - 2)) AS se, tq.t
  FROM (SELECT area_code, province, count(*) AS n, max(date) AS last_date, arg_max(y, date) AS last_value,
      regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, regr_sxx(y, x) AS sxx,
      regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS mean_x, max(x) AS last_x
    FROM area_obs GROUP BY area_code, province HAVING count(*) >= 8) f
  JOIN tq ON tq.nu = f.n - 2)
