-- uses: ycols
SELECT source, metric, col, year FROM ycols
