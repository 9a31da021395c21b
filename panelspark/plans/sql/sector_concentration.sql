-- uses: industry_fact
SELECT source, province, date, count(employed) AS sectors, sum(employed) AS total_employed,
  sum(employed * employed) / nullif(sum(employed) * sum(employed), 0) AS hhi
FROM industry_fact GROUP BY source, province, date
