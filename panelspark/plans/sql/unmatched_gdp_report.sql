-- uses: annual_means, pairing, provincial_gdp
SELECT a.source, a.province, a.year, CASE WHEN p.output_source IS NULL THEN 'no_output_workbook' ELSE 'no_output_year' END AS reason
FROM annual_means a LEFT JOIN pairing p ON p.source = a.source
WHERE NOT EXISTS (SELECT 1 FROM provincial_gdp g WHERE g.source = p.output_source AND g.province = a.province AND g.year = a.year)
