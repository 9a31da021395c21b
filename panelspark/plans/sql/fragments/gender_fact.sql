-- uses: parsed, qcols
gender_fact AS (
  SELECT q.source, q.date, g.gender, max(c.cleaned) AS unemployment_rate,
    CAST(year(q.date) AS INTEGER) AS year, CAST(quarter(q.date) AS INTEGER) AS quarter,
    'Q' || quarter(q.date) || ' ' || year(q.date) AS quarter_label
  FROM qcols q CROSS JOIN (VALUES ('Women', 50), ('Men', 75)) g(gender, r)
  JOIN parsed c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" = g.r
  WHERE q.sheet = 'Table 2' AND c.cleaned IS NOT NULL
  GROUP BY q.source, q.date, g.gender)
