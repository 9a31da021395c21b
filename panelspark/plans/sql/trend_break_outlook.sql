-- uses: merged
, obs AS (
  SELECT area_code, province, date, unemployment_rate AS y,
    CAST(date_diff('day', min(date) OVER (PARTITION BY area_code, province), date) AS DOUBLE) AS x
  FROM merged WHERE unemployment_rate IS NOT NULL),
side AS (
  SELECT c.area_code, c.province, c.date AS break_date, o.date >= c.date AS after, count(*) AS n, regr_slope(o.y, o.x) AS slope,
    regr_intercept(o.y, o.x) AS intercept, greatest(0, regr_syy(o.y, o.x) - regr_sxy(o.y, o.x) ** 2 / nullif(regr_sxx(o.y, o.x), 0)) AS sse
  FROM obs c JOIN obs o ON o.area_code = c.area_code AND o.province = c.province GROUP BY ALL HAVING count(*) >= 8),
one AS (
  SELECT area_code, province, count(*) AS n, max(x) AS last_x,
    greatest(0, regr_syy(y, x) - regr_sxy(y, x) ** 2 / nullif(regr_sxx(y, x), 0)) AS sse
  FROM obs GROUP BY area_code, province HAVING max(y) > min(y)),
best AS (
  SELECT b.area_code, b.province, b.break_date, b.slope AS before_slope, a.slope, a.intercept, b.sse + a.sse AS sse,
    row_number() OVER (PARTITION BY b.area_code, b.province ORDER BY b.sse + a.sse, b.break_date) AS place
  FROM side b JOIN side a ON a.area_code = b.area_code AND a.province = b.province AND a.break_date = b.break_date AND a.after AND NOT b.after)
SELECT b.area_code, b.province, o.n, b.break_date, b.before_slope * 91 AS slope_before, b.slope * 91 AS slope_after,
  ((o.sse - b.sse) / 2) / nullif(b.sse / (o.n - 4), 0) AS f_value,
  CASE WHEN b.slope * 91 < -0.3 THEN 'Improving' WHEN b.slope * 91 > 0.3 THEN 'Worsening' ELSE 'Stable' END AS trend_direction,
  greatest(0, least(100, b.intercept + b.slope * (o.last_x + 728))) AS projected_rate_2yrs
FROM best b JOIN one o ON o.area_code = b.area_code AND o.province = b.province WHERE b.place = 1
