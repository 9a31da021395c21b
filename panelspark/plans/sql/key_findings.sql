-- uses: labour_panel, national, youth_fact, gender_fact, industry_fact, sector_fact, summary
, means AS (SELECT source, province, avg(unemployment_rate) AS mean_rate FROM labour_panel GROUP BY ALL HAVING count(unemployment_rate) > 0),
gaps AS (
  SELECT y.source, y.date, y.unemployment_rate * 100 AS youth_rate, y.unemployment_rate * 100 - n.weighted_rate AS gap
  FROM youth_fact y JOIN national n ON n.source = y.source AND n.date = y.date),
sexes AS (
  SELECT source, date, max(unemployment_rate) FILTER (WHERE gender = 'Women') - max(unemployment_rate) FILTER (WHERE gender = 'Men') AS gap
  FROM gender_fact GROUP BY source, date)
SELECT s.source,
  (SELECT avg(unemployment_rate) FROM labour_panel l WHERE l.source = s.source) AS overall_mean,
  (SELECT max(mean_rate) - min(mean_rate) FROM means m WHERE m.source = s.source) AS spread,
  (SELECT province FROM means m WHERE m.source = s.source ORDER BY mean_rate DESC, province LIMIT 1) AS highest_province,
  (SELECT province FROM means m WHERE m.source = s.source ORDER BY mean_rate, province LIMIT 1) AS lowest_province,
  (SELECT avg(youth_rate) FROM gaps g WHERE g.source = s.source) AS youth_mean,
  (SELECT avg(gap) FROM gaps g WHERE g.source = s.source) AS youth_gap,
  (SELECT gap FROM gaps g WHERE g.source = s.source ORDER BY date DESC LIMIT 1)
    - (SELECT gap FROM gaps g WHERE g.source = s.source AND date = DATE '2012-01-01') AS youth_gap_change,
  (SELECT avg(gap) FROM sexes x WHERE x.source = s.source) AS women_gap,
  (SELECT avg(gap) FROM sexes x WHERE x.source = s.source AND year(date) IN (2009, 2020)) AS women_gap_contraction,
  CAST((SELECT count(*) FROM industry_fact a JOIN industry_fact b ON b.source = a.source AND b.sector = a.sector AND b.province = a.province
    WHERE a.source = s.source AND a.sector = 'Mining' AND a.date = DATE '2012-01-01' AND b.employed < a.employed
      AND b.date = (SELECT max(date) FROM industry_fact m WHERE m.source = a.source)) AS INTEGER) AS mining_declines,
  coalesce((SELECT list(a.sector ORDER BY a.sector) FROM sector_fact a JOIN sector_fact b ON b.source = a.source AND b.sector = a.sector
    WHERE a.source = s.source AND b.employed_thousands > a.employed_thousands
      AND a.date = (SELECT min(date) FROM sector_fact m WHERE m.source = a.source)
      AND b.date = (SELECT max(date) FROM sector_fact m WHERE m.source = a.source)), []) AS growing_sectors,
  coalesce((SELECT list(province ORDER BY projected_rate_2yrs DESC, province) FROM summary w
    WHERE w.source = s.source AND trend_direction = 'Worsening'), []) AS worsening_provinces
FROM (SELECT DISTINCT source FROM labour_panel) s
