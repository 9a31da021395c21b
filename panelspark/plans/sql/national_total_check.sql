-- uses: labour_panel
SELECT source, date, metric, national, province_sum, national - province_sum AS difference, provinces_missing FROM (
  SELECT source, date, metric, max(value) FILTER (WHERE province = 'South Africa') AS national,
    sum(value) FILTER (WHERE province <> 'South Africa') AS province_sum,
    CAST(count(*) FILTER (WHERE province <> 'South Africa' AND value IS NULL) AS INTEGER) AS provinces_missing
  FROM (SELECT q.source, q.date, b.province, m.metric, max(c.number) AS value
    FROM qcols q CROSS JOIN (SELECT * FROM labour_blocks UNION ALL SELECT 'South Africa', 5) b
    CROSS JOIN (VALUES ('labour_force', 2), ('employed', 3), ('unemployed', 4)) m(metric, off)
    LEFT JOIN cells c ON c.source = q.source AND c.sheet = q.sheet AND c.col = q.col AND c."row" = b.start_row + m.off
    WHERE q.sheet = 'Table 2.3' GROUP BY q.source, q.date, b.province, m.metric) v
  GROUP BY source, date, metric) g
