-- uses: positions
SELECT source, sheet, "row", col, text, reason FROM classified WHERE reason IS NOT NULL
