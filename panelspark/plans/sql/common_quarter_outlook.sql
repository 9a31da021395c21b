-- uses: area_fit
, ahead AS (
  SELECT f.*, t.target_date, sc.scenario, sc.k, sc.m, (year(t.target_date) - year(f.last_date)) * 4 + quarter(t.target_date) - quarter(f.last_date) AS i
  FROM area_fit f
  CROSS JOIN (SELECT CAST(max(last_date) + INTERVAL 24 MONTHS AS DATE) AS target_date FROM area_fit) t
  CROSS JOIN (VALUES ('Baseline', 0.0, 1.0), ('Optimistic', -0.2, 0.7), ('Pessimistic', 0.3, 1.3)) sc(scenario, k, m)),
lined AS (
  SELECT *, t * se * sqrt(1.0 + 1.0 / n + ((last_x + 91.0 * i - mean_x) * (last_x + 91.0 * i - mean_x)) / sxx) AS margin,
    greatest(0.0, least(100.0, greatest(0.0, least(100.0, intercept + slope * (last_x + 91.0 * i))) + k * abs(slope * 91.0) * i)) AS v
  FROM ahead),
rated AS (
  SELECT *, round_even(v * 100, 0) / 100 + 0.0 AS projected_rate,
    round_even(greatest(0.0, least(100.0, v + m * margin)) * 100, 0) / 100 + 0.0 AS projected_rate_upper,
    round_even(greatest(0.0, least(100.0, v - m * margin)) * 100, 0) / 100 + 0.0 AS projected_rate_lower
  FROM lined)
SELECT area_code, province, scenario, last_date, target_date, CAST(i AS INTEGER) AS step, projected_rate, projected_rate_upper,
  projected_rate_lower, CAST(rank() OVER (PARTITION BY scenario ORDER BY projected_rate DESC) AS INTEGER) AS position
FROM rated
