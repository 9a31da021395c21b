-- uses: merged, pairing, provincial_gdp
area_labour_gdp AS (
  SELECT a.area_code, a.province, a.year, a.unemployment_rate, g.constant_price_growth_pct
  FROM (SELECT area_code, province, CAST(year(date) AS INTEGER) AS year, avg(unemployment_rate) AS unemployment_rate
    FROM merged GROUP BY area_code, province, year(date)) a
  JOIN output_pick o ON o.area_code = a.area_code
  JOIN provincial_gdp g ON g.source = o.output_source AND g.province = a.province AND g.year = a.year)
