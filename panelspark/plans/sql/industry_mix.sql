-- uses: industry_fact
SELECT source, sector, date, employed, 100 * (employed / nullif(sum(employed) OVER (PARTITION BY source), 0)) AS share_pct
FROM (SELECT i.source, i.sector, i.date, sum(i.employed) AS employed FROM industry_fact i
  WHERE i.date = (SELECT max(m.date) FROM industry_fact m WHERE m.source = i.source) GROUP BY i.source, i.sector, i.date) s
