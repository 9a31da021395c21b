-- uses: qhead
SELECT DISTINCT source, sheet, col, label, date FROM qhead
