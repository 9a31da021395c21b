-- uses: labour_fact, industry_fact, youth_fact, gender_fact, neet_fact, sector_fact, projections, summary
, labour_measures AS (
  SELECT * FROM (SELECT * FROM labour_fact WHERE province IN ('Gauteng', 'Limpopo')) UNPIVOT INCLUDE NULLS (value FOR measure IN (
    working_age_population, labour_force, employed, unemployed, outside_labour_force, participation_rate, absorption_rate,
    inactivity_rate, unemployment_rate, unemployment_rate_qoq, unemployment_rate_yoy))),
youth_measures AS (
  SELECT * FROM youth_fact UNPIVOT INCLUDE NULLS (value FOR measure IN (population, labour_force, employed, unemployed, unemployment_rate))),
sector_measures AS (
  SELECT * FROM sector_fact UNPIVOT INCLUDE NULLS (value FOR measure IN (employed_thousands, employed_yoy_growth, sector_share_pct))),
projection_measures AS (
  SELECT * FROM (SELECT * FROM projections WHERE province IN ('Gauteng', 'Limpopo')) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (projected_rate, projected_rate_upper, projected_rate_lower))),
summary_measures AS (
  SELECT * FROM (SELECT * FROM summary WHERE province IN ('Gauteng', 'Limpopo')) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (current_rate, projected_rate_2yrs, change_in_2yrs, slope_per_quarter_pp, r_squared))),
dated AS (
  SELECT 'fact_labour_status' AS table_name, source, province, 'All' AS member, date, measure, value FROM labour_measures
  UNION ALL SELECT 'fact_industry_employment', source, province, sector, date, 'employed', employed FROM industry_fact WHERE province IN ('Gauteng', 'Limpopo')
  UNION ALL SELECT 'fact_neet_by_province', source, province, 'All', date, 'neet_thousands', neet_thousands FROM neet_fact WHERE province IN ('Gauteng', 'Limpopo')
  UNION ALL SELECT 'fact_projections', source, province, scenario, date, measure, value FROM projection_measures
  UNION ALL SELECT 'fact_youth_national', source, 'All', age_group, date, measure, value FROM youth_measures
  UNION ALL SELECT 'fact_gender_unemployment', source, 'All', gender, date, 'unemployment_rate', unemployment_rate FROM gender_fact
  UNION ALL SELECT 'fact_national_sector_totals', source, 'All', sector, date, measure, value FROM sector_measures)
SELECT table_name, source, province, member, CAST(year(date) * 4 + quarter(date) AS INTEGER) AS quarter_key, measure, value
FROM dated WHERE date BETWEEN DATE '2015-01-01' AND DATE '2027-10-01'
UNION ALL SELECT 'fact_trend_summary', source, province, 'All', 0, measure, value FROM summary_measures
