-- uses: backtest
SELECT step, count(*) AS forecasts, avg(abs_error) AS mean_abs_error, avg(error) AS mean_error,
  avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) AS band_coverage
FROM backtest GROUP BY step
