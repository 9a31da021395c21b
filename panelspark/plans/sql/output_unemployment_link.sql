-- uses: area_labour_gdp
, points AS (
  SELECT a.area_code, a.province, a.constant_price_growth_pct AS g, a.unemployment_rate - b.unemployment_rate AS r
  FROM area_labour_gdp a JOIN area_labour_gdp b ON b.area_code = a.area_code AND b.province = a.province AND b.year = a.year - 1
  WHERE a.constant_price_growth_pct IS NOT NULL AND a.unemployment_rate IS NOT NULL AND b.unemployment_rate IS NOT NULL),
centred AS (
  SELECT p.area_code, p.province, p.g - m.g AS x, p.r - m.r AS y
  FROM points p JOIN (SELECT area_code, province, avg(g) AS g, avg(r) AS r FROM points GROUP BY ALL HAVING count(*) >= 2) m
    ON m.area_code = p.area_code AND m.province = p.province),
slopes AS (
  SELECT area_code, count(DISTINCT province) AS provinces, count(*) AS points, sum(x * y) / nullif(sum(x * x), 0) AS effect, sum(x * x) AS xx
  FROM centred GROUP BY area_code)
SELECT s.area_code, s.provinces, s.points, s.effect,
  sqrt(sum((c.y - s.effect * c.x) ** 2) / nullif(s.points - s.provinces - 1, 0) / nullif(s.xx, 0)) AS standard_error,
  1 - sum((c.y - s.effect * c.x) ** 2) / nullif(sum(c.y ** 2), 0) AS r_squared
FROM slopes s JOIN centred c ON c.area_code = s.area_code
GROUP BY s.area_code, s.provinces, s.points, s.effect, s.xx
