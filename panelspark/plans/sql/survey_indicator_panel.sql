-- uses: parsed
SELECT v.source, v.sheet, v."row", h.date, l.text AS indicator, v.cleaned AS value
FROM (
  SELECT source, sheet, date, min(col) AS col FROM (
    SELECT source, sheet, col, make_date(
        CAST(regexp_extract(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) ([0-9]{4})', 2) AS INTEGER),
        CASE regexp_extract(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) ([0-9]{4})', 1)
          WHEN 'Jan-Mar' THEN 1 WHEN 'Apr-Jun' THEN 4 WHEN 'Jul-Sep' THEN 7 ELSE 10 END, 1) AS date
    FROM parsed WHERE "row" = 2 AND col >= 2
      AND regexp_matches(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) [0-9]{4}')) q
  GROUP BY source, sheet, date) h
JOIN parsed v ON v.source = h.source AND v.sheet = h.sheet AND v.col = h.col AND v."row" > 2 AND v.cleaned IS NOT NULL
LEFT JOIN parsed l ON l.source = v.source AND l.sheet = v.sheet AND l."row" = v."row" AND l.col = 1
