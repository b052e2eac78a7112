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
data AS (
  SELECT l.source_file, l.line_no, regexp_extract_all(l.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM feed_lines l JOIN headers h ON l.source_file = h.source_file WHERE l.line_no > h.header_line_no
),
cells AS (
  SELECT d.source_file, d.line_no, CAST(hf.column_position AS INTEGER) AS column_position, hf.header, d.fields[hf.column_position] AS f
  FROM data d JOIN header_fields hf ON d.source_file = hf.source_file
)
SELECT source_file, line_no, column_position, header,
       CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END AS value
FROM (SELECT *, CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END AS v FROM cells)
