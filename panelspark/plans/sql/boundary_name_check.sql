-- uses: features, provinces
SELECT source, area_code, CASE WHEN d > 0 THEN 'extra' ELSE 'missing' END AS side, name, CAST(abs(d) AS BIGINT) AS occurrences
FROM (
  SELECT source, area_code, name, sum(d) AS d FROM (
    SELECT source, area_code, name, 1 AS d FROM features
    UNION ALL SELECT b.source, b.area_code, p.province, -1 FROM region_bounds b CROSS JOIN provinces p) u
  GROUP BY source, area_code, name) g
WHERE d <> 0
