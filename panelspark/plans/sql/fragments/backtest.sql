-- uses: projections, labour_panel, releases
backtest AS (
  SELECT r.area_code, p.source, p.province, p.date, CAST(p.step AS INTEGER) AS step, p.projected_rate, p.projected_rate_lower,
    p.projected_rate_upper, ob.source AS observed_source, ob.unemployment_rate AS observed_rate,
    ob.unemployment_rate - p.projected_rate AS error, abs(ob.unemployment_rate - p.projected_rate) AS abs_error,
    ob.unemployment_rate BETWEEN p.projected_rate_lower AND p.projected_rate_upper AS inside_band
  FROM projections p JOIN releases r ON r.source = p.source
  JOIN (SELECT r2.area_code, l.province, l.date, l.source, l.unemployment_rate, r2.release_no
    FROM labour_panel l JOIN releases r2 ON r2.source = l.source WHERE l.unemployment_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r2.area_code, l.province, l.date ORDER BY r2.release_no DESC) = 1) ob
    ON ob.area_code = r.area_code AND ob.province = p.province AND ob.date = p.date AND ob.release_no > r.release_no
  WHERE p.scenario = 'Baseline')
