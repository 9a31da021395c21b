-- uses: parsed, qcols, sectors
sector_base AS (
  SELECT q.source, s.sector, q.date, max(c.strict) AS employed_thousands
  FROM qcols q CROSS JOIN sectors s
  JOIN parsed c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" = 5 + s.pos
  WHERE q.sheet = 'Table3.1' AND c.strict IS NOT NULL
  GROUP BY q.source, s.sector, q.date),
sector_latest_rank AS (
  SELECT source, sector,
    CAST(floor(rank() OVER (PARTITION BY source ORDER BY employed_thousands DESC)
      + (count(*) OVER (PARTITION BY source, employed_thousands) - 1) / 2.0) AS INTEGER) AS rank_by_employment
  FROM sector_base b WHERE date = (SELECT max(m.date) FROM sector_base m WHERE m.source = b.source)),
sector_fact AS (
  SELECT b.source, b.sector, b.date, CAST(year(b.date) AS INTEGER) AS year, CAST(quarter(b.date) AS INTEGER) AS quarter,
    'Q' || quarter(b.date) || ' ' || year(b.date) AS quarter_label, b.employed_thousands,
    (b.employed_thousands / nullif(lag(b.employed_thousands, 4) OVER (PARTITION BY b.source, b.sector ORDER BY b.date), 0) - 1) * 100 AS employed_yoy_growth,
    100 * (b.employed_thousands / nullif(sum(b.employed_thousands) OVER (PARTITION BY b.source, b.date), 0)) AS sector_share_pct,
    r.rank_by_employment
  FROM sector_base b LEFT JOIN sector_latest_rank r ON r.source = b.source AND r.sector = b.sector)
