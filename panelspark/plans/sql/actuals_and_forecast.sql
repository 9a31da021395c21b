-- uses: labour_panel, projections
SELECT source, province, date, false AS is_projection, unemployment_rate AS rate, CAST(NULL AS DOUBLE) AS lower,
  CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS VARCHAR) AS scenario FROM labour_panel
UNION ALL
SELECT source, province, date, true, projected_rate, projected_rate_lower, projected_rate_upper, scenario
FROM projections WHERE scenario = 'Baseline'
