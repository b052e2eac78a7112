-- Reference statement of this query for DuckDB, over the source tables as views.
WITH headers AS (
  SELECT source_file, line_no AS header_line_no, line AS header_line FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM feed_lines) WHERE rn = 1
),
header_fields AS (
  SELECT h.source_file, h.header_line_no, u.pos AS column_position,
         CASE WHEN u.f LIKE '"%"' AND length(u.f) >= 2 THEN replace(u.f[2:length(u.f) - 1], '""', '"') ELSE u.f END AS header
  FROM headers h, LATERAL (SELECT unnest(regexp_extract_all(h.header_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)) AS f,
                                  generate_subscripts(regexp_extract_all(h.header_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), 1) AS pos) u
),
named AS (SELECT source_file, CAST(column_position AS INTEGER) AS column_position, header, regexp_replace(lower(header), '[^0-9a-zA-Z_]+', '', 'g') AS clean_name FROM header_fields)
SELECT source_file, column_position, header, clean_name,
       COUNT(*) OVER (PARTITION BY source_file, clean_name) > 1 AS collides
FROM named
