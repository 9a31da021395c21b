-- uses: labour_panel
SELECT source, province, date, CAST(year(date) * 4 + quarter(date) AS INTEGER) AS quarter_key, unemployment_rate, employed, labour_force
FROM labour_panel WHERE province IN ('Gauteng', 'Limpopo') AND date BETWEEN DATE '2015-01-01' AND DATE '2019-10-01'
