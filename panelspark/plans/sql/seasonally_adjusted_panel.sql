-- uses: merged
, series AS (
  UNPIVOT (SELECT * EXCLUDE source FROM merged) ON working_age_population, labour_force, employed, unemployed, outside_labour_force,
    participation_rate, absorption_rate, inactivity_rate, unemployment_rate INTO NAME metric VALUE value),
trended AS (
  SELECT s.*, (a.value / 2 + b.value + s.value + c.value + d.value / 2) / 4 AS trend
  FROM series s
  LEFT JOIN series a ON a.area_code = s.area_code AND a.province = s.province AND a.metric = s.metric AND a.date = s.date - INTERVAL 6 MONTHS
  LEFT JOIN series b ON b.area_code = s.area_code AND b.province = s.province AND b.metric = s.metric AND b.date = s.date - INTERVAL 3 MONTHS
  LEFT JOIN series c ON c.area_code = s.area_code AND c.province = s.province AND c.metric = s.metric AND c.date = s.date + INTERVAL 3 MONTHS
  LEFT JOIN series d ON d.area_code = s.area_code AND d.province = s.province AND d.metric = s.metric AND d.date = s.date + INTERVAL 6 MONTHS),
by_quarter AS (
  SELECT area_code, province, metric, quarter(date) AS q, avg(value - trend) AS d FROM trended WHERE trend IS NOT NULL GROUP BY ALL),
effects AS (
  SELECT b.area_code, b.province, b.metric, b.q, b.d - m.mean_d AS effect
  FROM by_quarter b JOIN (
    SELECT area_code, province, metric, avg(d) AS mean_d FROM by_quarter GROUP BY ALL HAVING count(*) = 4) m USING (area_code, province, metric)),
adjusted AS (
  SELECT t.*, e.effect, t.value - e.effect AS adjusted_value
  FROM trended t LEFT JOIN effects e ON e.area_code = t.area_code AND e.province = t.province AND e.metric = t.metric AND e.q = quarter(t.date))
SELECT a.area_code, a.province, a.metric, a.date, a.value, a.trend, a.effect AS seasonal_effect, a.adjusted_value,
  a.adjusted_value - p.adjusted_value AS adjusted_change
FROM adjusted a LEFT JOIN adjusted p ON p.area_code = a.area_code AND p.province = a.province AND p.metric = a.metric AND p.date = a.date - INTERVAL 3 MONTHS
