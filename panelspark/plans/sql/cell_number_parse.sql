-- uses: cells
SELECT source, sheet, "row", col, text,
  CASE WHEN regexp_full_match(replace(text, ' ', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(replace(text, ' ', '') AS DOUBLE) END AS cleaned,
  CASE WHEN regexp_full_match(regexp_replace(text, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(regexp_replace(text, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g') AS DOUBLE) END AS strict
FROM cells WHERE text IS NOT NULL
