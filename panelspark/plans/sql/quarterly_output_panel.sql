-- uses: merged, pairing, provincial_gdp
SELECT area_code, province, date, employed, annual_output, quarterly_output,
  quarterly_output * 1000000.0 / employed / 1000.0 AS gdp_per_employed_person
FROM (
  WITH RECURSIVE usable AS (
    SELECT m.area_code, m.province, year(m.date) AS year, any_value(g.constant_price_rand) AS annual_output
    FROM merged m JOIN output_pick o ON o.area_code = m.area_code
    JOIN provincial_gdp g ON g.source = o.output_source AND g.province = m.province AND g.year = year(m.date)
    WHERE m.employed > 0 AND g.constant_price_rand IS NOT NULL
    GROUP BY m.area_code, m.province, year(m.date) HAVING count(*) = 4),
  runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY area_code, province ORDER BY year) AS run FROM usable),
  quarters AS (
    SELECT r.*, m.date, m.employed, m.employed / avg(m.employed) OVER w AS weight,
      row_number() OVER (w ORDER BY m.date) AS t, count(*) OVER w AS n, dense_rank() OVER (w ORDER BY r.year) AS y
    FROM runs r JOIN merged m ON m.area_code = r.area_code AND m.province = r.province AND year(m.date) = r.year
    WINDOW w AS (PARTITION BY r.area_code, r.province, r.run)),
  -- The ratios output / weight that change least are level - sum of (n - |t - u| / 2) * weight * pull over the quarters u,
  -- with one pull for each year; the weighted pulls add up to 0 and the years to their output.
  pairs AS (
    SELECT a.area_code, a.province, a.run, a.y, b.y AS other, sum(a.weight * b.weight * (a.n - abs(a.t - b.t) / 2.0)) AS value
    FROM quarters a JOIN quarters b ON b.area_code = a.area_code AND b.province = a.province AND b.run = a.run
    GROUP BY a.area_code, a.province, a.run, a.y, b.y
    UNION ALL
    SELECT area_code, province, run, y, 1000, sum(weight) FROM quarters GROUP BY area_code, province, run, y
    UNION ALL
    SELECT area_code, province, run, y, 1001, any_value(annual_output) FROM quarters GROUP BY area_code, province, run, y),
  -- one equation for each year, with the weights and the outputs as right-hand sides, solved by elimination
  solved AS (
    SELECT area_code, province, run, 1 AS step, list(equation ORDER BY y) AS m
    FROM (SELECT area_code, province, run, y, list(value ORDER BY other) AS equation FROM pairs GROUP BY area_code, province, run, y) e
    GROUP BY area_code, province, run
    UNION ALL
    SELECT area_code, province, run, step + 1, list_transform(m, lambda e, i: list_transform(e, lambda v, j:
      CASE WHEN i = step THEN v / m[step][step] ELSE v - e[step] * m[step][j] / m[step][step] END))
    FROM solved WHERE step <= len(m)),
  pulls AS (
    SELECT q.area_code, q.province, q.run, q.y, s.m[q.y][-2] AS of_weight, s.m[q.y][-1] AS of_output, sum(q.weight) AS weight
    FROM quarters q JOIN solved s ON s.area_code = q.area_code AND s.province = q.province AND s.run = q.run AND s.step = len(s.m) + 1
    GROUP BY ALL),
  levels AS (
    SELECT area_code, province, run, sum(weight * of_output) / sum(weight * of_weight) AS level FROM pulls GROUP BY area_code, province, run)
  SELECT a.area_code, a.province, a.date, any_value(a.employed) AS employed, any_value(a.annual_output) AS annual_output,
    any_value(a.weight) * (any_value(l.level)
      - sum((a.n - abs(a.t - b.t) / 2.0) * b.weight * (l.level * p.of_weight - p.of_output))) AS quarterly_output
  FROM quarters a JOIN quarters b ON b.area_code = a.area_code AND b.province = a.province AND b.run = a.run
  JOIN pulls p ON p.area_code = b.area_code AND p.province = b.province AND p.run = b.run AND p.y = b.y
  JOIN levels l ON l.area_code = a.area_code AND l.province = a.province AND l.run = a.run
  GROUP BY a.area_code, a.province, a.date) q
