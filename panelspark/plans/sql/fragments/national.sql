-- uses: labour_panel
national AS (
  SELECT source, date, avg(unemployment_rate) AS mean_rate,
    100 * (sum(unemployed) FILTER (WHERE unemployed IS NOT NULL AND labour_force IS NOT NULL)
      / nullif(sum(labour_force) FILTER (WHERE unemployed IS NOT NULL AND labour_force IS NOT NULL), 0)) AS weighted_rate,
    count(unemployment_rate) AS provinces, sum(employed) AS employed
  FROM labour_panel GROUP BY source, date)
