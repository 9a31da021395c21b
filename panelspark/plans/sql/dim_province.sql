-- uses: labour_panel, industry_fact, neet_fact, provincial_gdp, projections, summary, provinces
SELECT u.province, u.province IN (SELECT province FROM provinces) AS is_official,
  (SELECT count(DISTINCT l.source) FROM labour_panel l WHERE l.province = u.province) AS sources
FROM (SELECT province FROM labour_panel UNION SELECT province FROM industry_fact UNION SELECT province FROM neet_fact
  UNION SELECT province FROM provincial_gdp UNION SELECT province FROM projections UNION SELECT province FROM summary) u
WHERE u.province IS NOT NULL
