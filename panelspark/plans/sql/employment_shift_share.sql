-- uses: industry_fact
, span AS (SELECT source, min(date) AS base_date, max(date) AS end_date FROM industry_fact GROUP BY source),
pairs AS (
  SELECT s.*, b.sector, b.province, b.employed AS b, e.employed AS e
  FROM span s JOIN industry_fact b ON b.source = s.source AND b.date = s.base_date
  JOIN industry_fact e ON e.source = s.source AND e.date = s.end_date AND e.sector = b.sector AND e.province = b.province
  WHERE b.employed IS NOT NULL AND e.employed IS NOT NULL),
overall AS (SELECT source, (sum(e) - sum(b)) / nullif(sum(b), 0) AS g FROM pairs GROUP BY source),
sectors_grown AS (SELECT source, sector, (sum(e) - sum(b)) / nullif(sum(b), 0) AS g FROM pairs GROUP BY source, sector)
SELECT p.source, p.sector, p.province, p.base_date, p.end_date, p.b AS base_employed, p.e AS end_employed, p.e - p.b AS change,
  p.b * o.g AS overall_part, p.b * (s.g - o.g) AS sector_part, p.e - p.b * (1 + s.g) AS province_part
FROM pairs p JOIN overall o ON o.source = p.source JOIN sectors_grown s ON s.source = p.source AND s.sector = p.sector
