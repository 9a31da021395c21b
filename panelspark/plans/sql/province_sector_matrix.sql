-- uses: industry_fact
SELECT source, province, date,
  max(employed) FILTER (WHERE sector = 'Agriculture') AS agriculture,
  max(employed) FILTER (WHERE sector = 'Mining') AS mining,
  max(employed) FILTER (WHERE sector = 'Manufacturing') AS manufacturing,
  max(employed) FILTER (WHERE sector = 'Utilities') AS utilities,
  max(employed) FILTER (WHERE sector = 'Construction') AS construction,
  max(employed) FILTER (WHERE sector = 'Trade') AS trade,
  max(employed) FILTER (WHERE sector = 'Transport') AS transport,
  max(employed) FILTER (WHERE sector = 'Finance') AS finance,
  max(employed) FILTER (WHERE sector = 'Community and social services') AS community_and_social_services,
  max(employed) FILTER (WHERE sector = 'Private households') AS private_households
FROM industry_fact i WHERE date = (SELECT max(m.date) FROM industry_fact m WHERE m.source = i.source)
GROUP BY source, province, date
