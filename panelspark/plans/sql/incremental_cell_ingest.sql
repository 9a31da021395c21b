-- uses: cells
SELECT source, sheet, "row", col, text, number FROM cells
