-- uses:
features AS (
  SELECT source, area_code, CAST(i AS INTEGER) AS position, features[i].properties.name AS name,
    CASE WHEN features[i].properties.name = 'KwaZulu Natal' THEN 'KwaZulu-Natal' ELSE features[i].properties.name END AS province,
    features[i].geometry AS geometry
  FROM (SELECT source, area_code, features, unnest(generate_series(1, len(features))) AS i FROM region_bounds WHERE len(features) > 0) t)
