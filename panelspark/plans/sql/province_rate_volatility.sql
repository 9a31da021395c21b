-- uses: labour_fact
SELECT source, province, count(unemployment_rate_qoq) AS changes, avg(unemployment_rate_qoq) AS mean_change,
  stddev_samp(unemployment_rate_qoq) AS change_sd, max(abs(unemployment_rate_qoq)) AS max_abs_change
FROM labour_fact GROUP BY source, province
