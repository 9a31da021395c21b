-- uses: labour_fact, industry_fact, youth_fact, gender_fact, neet_fact, sector_fact, provincial_gdp, labour_gdp, projections, summary
SELECT table_name, row_count, row_count AS stored_rows FROM (
  SELECT 'fact_labour_status' AS table_name, (SELECT count(*) FROM labour_fact) AS row_count
  UNION ALL SELECT 'fact_industry_employment', (SELECT count(*) FROM industry_fact)
  UNION ALL SELECT 'fact_youth_national', (SELECT count(*) FROM youth_fact)
  UNION ALL SELECT 'fact_gender_unemployment', (SELECT count(*) FROM gender_fact)
  UNION ALL SELECT 'fact_neet_by_province', (SELECT count(*) FROM neet_fact)
  UNION ALL SELECT 'fact_national_sector_totals', (SELECT count(*) FROM sector_fact)
  UNION ALL SELECT 'fact_provincial_gdp', (SELECT count(*) FROM provincial_gdp)
  UNION ALL SELECT 'fact_unemployment_gdp_annual', (SELECT count(*) FROM labour_gdp)
  UNION ALL SELECT 'fact_projections', (SELECT count(*) FROM projections)
  UNION ALL SELECT 'fact_trend_summary', (SELECT count(*) FROM summary)
) t
