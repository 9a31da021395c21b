-- uses: summary, releases
SELECT r.area_code, r.previous_source AS older_source, r.source AS newer_source, n.province,
  o.slope_per_quarter_pp AS older_slope, n.slope_per_quarter_pp AS newer_slope, n.slope_per_quarter_pp - o.slope_per_quarter_pp AS slope_change,
  o.trend_direction AS older_direction, n.trend_direction AS newer_direction, o.trend_direction <> n.trend_direction AS direction_changed
FROM releases r JOIN summary n ON n.source = r.source JOIN summary o ON o.source = r.previous_source AND o.province = n.province
WHERE r.previous_source IS NOT NULL
