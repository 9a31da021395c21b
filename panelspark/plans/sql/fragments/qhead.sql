-- uses: cells
qhead AS (
  SELECT source, sheet, col, text AS label,
    CASE WHEN regexp_matches(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) [0-9]{4}')
      THEN make_date(
        CAST(regexp_extract(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) ([0-9]{4})', 2) AS INTEGER),
        CASE regexp_extract(text, '^[ \t\n\x0B\f\r\x{00A0}]*(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) ([0-9]{4})', 1)
          WHEN 'Jan-Mar' THEN 1 WHEN 'Apr-Jun' THEN 4 WHEN 'Jul-Sep' THEN 7 ELSE 10 END,
        1) END AS date
  FROM cells WHERE "row" = 2 AND col BETWEEN 2 AND 74)
