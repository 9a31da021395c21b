-- uses: area_fit
SELECT area_code, province, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  'Q' || quarter(date) || ' ' || year(date) AS quarter_label,
  round_even(v * 100, 0) / 100 + 0.0 AS projected_rate,
  round_even((CASE WHEN v + m * margin < 0 THEN 0.0 WHEN v + m * margin > 100 THEN 100.0 ELSE v + m * margin END) * 100, 0) / 100 + 0.0 AS projected_rate_upper,
  round_even((CASE WHEN v - m * margin < 0 THEN 0.0 WHEN v - m * margin > 100 THEN 100.0 ELSE v - m * margin END) * 100, 0) / 100 + 0.0 AS projected_rate_lower,
  true AS is_projection, scenario
FROM (
  SELECT *, CASE WHEN v_raw < 0 THEN 0.0 WHEN v_raw > 100 THEN 100.0 ELSE v_raw END AS v FROM (
    SELECT *, p + k * abs(slope * 91.0) * i AS v_raw FROM (
      SELECT *, CASE WHEN p_raw < 0 THEN 0.0 WHEN p_raw > 100 THEN 100.0 ELSE p_raw END AS p,
        t * se * sqrt(1.0 + 1.0 / n + ((x0 - mean_x) * (x0 - mean_x)) / sxx) AS margin
      FROM (
        SELECT f.area_code, f.province, g.i, sc.scenario, sc.k, sc.m, CAST(f.last_date + to_months(3 * g.i) AS DATE) AS date,
          f.slope, f.t, f.se, f.n, f.mean_x, f.sxx, f.last_x + 91.0 * g.i AS x0, f.intercept + f.slope * (f.last_x + 91.0 * g.i) AS p_raw
        FROM area_fit f CROSS JOIN generate_series(1, 8) g(i)
        CROSS JOIN (VALUES ('Baseline', 0.0, 1.0), ('Optimistic', -0.2, 0.7), ('Pessimistic', 0.3, 1.3)) sc(scenario, k, m)) a) b) c) d
