-- uses: industry_fact
SELECT source, sector, province, date, employed, province_total, 100 * (employed / nullif(province_total, 0)) AS share_pct
FROM (SELECT *, sum(employed) OVER (PARTITION BY source, province, date) AS province_total FROM industry_fact) t
