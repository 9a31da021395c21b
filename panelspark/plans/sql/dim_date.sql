-- uses: labour_panel, projections
SELECT CAST(d AS DATE) AS date, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) || ' ' || year(d) AS quarter_label,
  CAST(year(d) * 4 + quarter(d) AS INTEGER) AS quarter_key, CAST(d AS DATE) > b.last_observed AS is_projection
FROM (SELECT min(date) AS first, max(date) AS last_observed,
        greatest(max(date), coalesce((SELECT max(date) FROM projections), max(date))) AS last FROM labour_panel) b,
  LATERAL (SELECT unnest(generate_series(CAST(b.first AS TIMESTAMP), CAST(b.last AS TIMESTAMP), INTERVAL 3 MONTH)) AS d) s
WHERE b.first IS NOT NULL
