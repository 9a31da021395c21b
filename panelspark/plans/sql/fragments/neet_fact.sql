-- uses: parsed, qcols, provinces
neet_fact AS (
  SELECT q.source, p.province, q.date,
    CAST(year(q.date) AS INTEGER) AS year, CAST(quarter(q.date) AS INTEGER) AS quarter,
    'Q' || quarter(q.date) || ' ' || year(q.date) AS quarter_label, max(c.cleaned) AS neet_thousands
  FROM qcols q CROSS JOIN provinces p
  JOIN parsed c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" = 15 + p.pos
  WHERE q.sheet = 'Table7c' AND c.cleaned IS NOT NULL
  GROUP BY q.source, p.province, q.date)
