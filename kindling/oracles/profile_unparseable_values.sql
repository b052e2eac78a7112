-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT 'exposurenumber' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "exposurenumber" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "exposurenumber" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "exposurenumber" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "exposurenumber" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'incidentdate' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CAST(string_split(t, '/')[1] AS INT), CAST(string_split(t, '/')[2] AS INT), CAST(string_split(t, '/')[3] AS INT)), '%Y-%m-%d') AS DATE) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "incidentdate" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "incidentdate" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "incidentdate" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "incidentdate" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'callnumber' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "callnumber" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "callnumber" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "callnumber" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "callnumber" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'alarmdttm' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]') AND CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) BETWEEN 1 AND 12 AND CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT) <= 59 AND CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT) <= 59 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_split_to_array(t, '[/:\s]+')[1] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[2] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[3] AS INT), (CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) % 12 + CASE WHEN upper(regexp_split_to_array(t, '[/:\s]+')[7]) = 'PM' THEN 12 ELSE 0 END), CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT)), '%Y-%m-%d %H:%M:%S') END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "alarmdttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "alarmdttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "alarmdttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "alarmdttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'arrivaldttm' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]') AND CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) BETWEEN 1 AND 12 AND CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT) <= 59 AND CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT) <= 59 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_split_to_array(t, '[/:\s]+')[1] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[2] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[3] AS INT), (CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) % 12 + CASE WHEN upper(regexp_split_to_array(t, '[/:\s]+')[7]) = 'PM' THEN 12 ELSE 0 END), CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT)), '%Y-%m-%d %H:%M:%S') END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "arrivaldttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "arrivaldttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "arrivaldttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "arrivaldttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'closedttm' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]') AND CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) BETWEEN 1 AND 12 AND CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT) <= 59 AND CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT) <= 59 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_split_to_array(t, '[/:\s]+')[1] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[2] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[3] AS INT), (CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) % 12 + CASE WHEN upper(regexp_split_to_array(t, '[/:\s]+')[7]) = 'PM' THEN 12 ELSE 0 END), CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT)), '%Y-%m-%d %H:%M:%S') END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "closedttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "closedttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "closedttm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "closedttm" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'suppressionunits' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "suppressionunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "suppressionunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "suppressionunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "suppressionunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'suppressionpersonnel' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "suppressionpersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "suppressionpersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "suppressionpersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "suppressionpersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'emsunits' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "emsunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "emsunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "emsunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "emsunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'emspersonnel' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "emspersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "emspersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "emspersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "emspersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'otherunits' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "otherunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "otherunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "otherunits" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "otherunits" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'otherpersonnel' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "otherpersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "otherpersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "otherpersonnel" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "otherpersonnel" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'estimatedpropertyloss' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN t ILIKE '%e%' THEN TRY_CAST(TRY_CAST(t AS DOUBLE) AS DECIMAL(38,9)) ELSE TRY_CAST(t AS DECIMAL(38,9)) END END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "estimatedpropertyloss" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "estimatedpropertyloss" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "estimatedpropertyloss" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "estimatedpropertyloss" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'estimatedcontentsloss' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN t ILIKE '%e%' THEN TRY_CAST(TRY_CAST(t AS DOUBLE) AS DECIMAL(38,9)) ELSE TRY_CAST(t AS DECIMAL(38,9)) END END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "estimatedcontentsloss" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "estimatedcontentsloss" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "estimatedcontentsloss" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "estimatedcontentsloss" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'firefatalities' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "firefatalities" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "firefatalities" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "firefatalities" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "firefatalities" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'fireinjuries' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "fireinjuries" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "fireinjuries" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "fireinjuries" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "fireinjuries" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'civilianfatalities' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "civilianfatalities" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "civilianfatalities" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "civilianfatalities" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "civilianfatalities" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'civilianinjuries' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "civilianinjuries" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "civilianinjuries" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "civilianinjuries" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "civilianinjuries" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberofalarms' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberofalarms" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberofalarms" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberofalarms" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberofalarms" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'noflamespread' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN t ILIKE '%e%' THEN TRY_CAST(TRY_CAST(t AS DOUBLE) AS DECIMAL(38,9)) ELSE TRY_CAST(t AS DECIMAL(38,9)) END END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "noflamespread" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "noflamespread" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "noflamespread" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "noflamespread" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberoffloorswithminimumdamage' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberoffloorswithminimumdamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithminimumdamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberoffloorswithminimumdamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithminimumdamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberoffloorswithsignificantdamage' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberoffloorswithsignificantdamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithsignificantdamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberoffloorswithsignificantdamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithsignificantdamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberoffloorswithheavydamage' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberoffloorswithheavydamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithheavydamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberoffloorswithheavydamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithheavydamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberoffloorswithextremedamage' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberoffloorswithextremedamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithextremedamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberoffloorswithextremedamage" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberoffloorswithextremedamage" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'numberofsprinklerheadsoperating' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t AS DOUBLE) % 1 = 0 AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "numberofsprinklerheadsoperating" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberofsprinklerheadsoperating" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "numberofsprinklerheadsoperating" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "numberofsprinklerheadsoperating" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
UNION ALL SELECT 'data_as_of' AS column_name, COUNT(*) FILTER (WHERE t IS NOT NULL) AS values_present, COUNT(*) FILTER (WHERE t IS NOT NULL AND CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]') AND CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) BETWEEN 1 AND 12 AND CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT) <= 59 AND CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT) <= 59 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_split_to_array(t, '[/:\s]+')[1] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[2] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[3] AS INT), (CAST(regexp_split_to_array(t, '[/:\s]+')[4] AS INT) % 12 + CASE WHEN upper(regexp_split_to_array(t, '[/:\s]+')[7]) = 'PM' THEN 12 ELSE 0 END), CAST(regexp_split_to_array(t, '[/:\s]+')[5] AS INT), CAST(regexp_split_to_array(t, '[/:\s]+')[6] AS INT)), '%Y-%m-%d %H:%M:%S') END IS NULL) AS values_unparseable FROM (SELECT CASE WHEN trim(CASE WHEN "data_as_of" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "data_as_of" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) IN ('', 'None', 'nan') THEN NULL ELSE trim(CASE WHEN "data_as_of" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "data_as_of" END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS t FROM incident_feed)
