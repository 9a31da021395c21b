-- uses: neet_fact
SELECT source, province, max(date) AS latest_date, arg_max(neet_thousands, date) AS latest_neet,
  avg(neet_thousands) AS mean_neet, count(*) AS quarters
FROM neet_fact GROUP BY source, province
