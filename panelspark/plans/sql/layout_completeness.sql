-- uses: positions
SELECT s.source, s.sheet, coalesce(k.expected, 0) AS expected,
  coalesce(k.expected, 0) - coalesce(k.missing, 0) - coalesce(k.not_numeric, 0) AS usable,
  coalesce(k.missing, 0) AS missing, coalesce(k.not_numeric, 0) AS not_numeric
FROM (SELECT DISTINCT source, sheet FROM cells
  WHERE sheet IN ('Table 2.3', 'Table2.2', 'Table3.2', 'Table 2', 'Table7c', 'Table3.1', 'Table 21')) s
LEFT JOIN (SELECT source, sheet, count(*) AS expected, count(*) FILTER (WHERE reason = 'missing') AS missing,
    count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric FROM classified GROUP BY source, sheet) k
  ON k.source = s.source AND k.sheet = s.sheet
