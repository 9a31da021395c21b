-- uses: cells
gdp_sections AS (SELECT * FROM (VALUES ('current_price_rand', 3), ('current_price_pct', 16), ('constant_price_rand', 29),
  ('constant_price_growth_pct', 42)) t(metric, header_row)),
ycols AS (
  SELECT DISTINCT source, metric, col, year FROM (
    SELECT c.source, s.metric, c.col,
      CASE WHEN c.number IS NOT NULL AND c.number = floor(c.number) THEN TRY_CAST(c.number AS INTEGER)
        WHEN regexp_full_match(regexp_replace(c.text, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[0-9]+')
        THEN TRY_CAST(regexp_replace(c.text, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g') AS INTEGER) END AS year
    FROM cells c JOIN gdp_sections s ON c."row" = s.header_row
    WHERE c.sheet = 'Table 21' AND c.col BETWEEN 2 AND 13) h
  WHERE year IS NOT NULL)
