-- uses: qhead
qcols AS (SELECT source, sheet, min(col) AS col, date FROM qhead WHERE date IS NOT NULL GROUP BY source, sheet, date)
