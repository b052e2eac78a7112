-- Reference statement of this query for DuckDB, over the source tables as views.
WITH staging AS (
  SELECT incidentnumber AS incident_number, exposurenumber AS exposure_number, id AS incident_id,
         incidentdate AS incident_date, alarmdttm AS alarm_dttm, arrivaldttm AS arrival_dttm, closedttm AS close_dttm,
         city AS city_name, zipcode, battalion AS battalion_name, stationarea AS station_area,
         supervisordistrict AS district_name, neighborhood_district AS neighborhood_district_name, point AS geo_point,
         data_as_of AS data_as_of_dttm,
         CASE WHEN regexp_full_match(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]') AND CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[4] AS INT) BETWEEN 1 AND 12 AND CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[5] AS INT) <= 59 AND CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[6] AS INT) <= 59 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[1] AS INT), CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[2] AS INT), CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[3] AS INT), (CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[4] AS INT) % 12 + CASE WHEN upper(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[7]) = 'PM' THEN 12 ELSE 0 END), CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[5] AS INT), CAST(regexp_split_to_array(trim(data_loaded_at, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[/:\s]+')[6] AS INT)), '%Y-%m-%d %H:%M:%S') END AS data_loaded_at_dttm,
         suppressionunits AS suppression_units, emsunits AS ems_units, numberofalarms AS number_of_alarms,
         primarysituation AS primary_situation, propertyuse AS property_use
  FROM incident_raw
),
dim_time AS (
  SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS time_key, date_day,
         CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
         CAST(day(date_day) AS INTEGER) AS day, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
         CAST(dayofyear(date_day) AS INTEGER) AS day_of_year, CAST(weekofyear(date_day) AS INTEGER) AS week_of_year,
         CAST(quarter(date_day) AS INTEGER) AS quarter, TRUE AS is_weekday, rpad(dayname(date_day), 9, ' ') AS day_name
  FROM (SELECT DISTINCT incident_date AS date_day FROM staging WHERE incident_date IS NOT NULL)
),
dim_district AS (
  SELECT md5(district_name) AS district_key, district_name
  FROM (SELECT DISTINCT district_name FROM staging WHERE district_name IS NOT NULL)
),
dim_battalion AS (
  SELECT md5(battalion_name) AS battalion_key, battalion_name
  FROM (SELECT DISTINCT battalion_name FROM staging WHERE battalion_name IS NOT NULL)
),
fact AS (
  SELECT s.incident_number, s.exposure_number, t.time_key AS incident_time_key, d.district_key, b.battalion_key,
         s.number_of_alarms, s.primary_situation, s.property_use, s.suppression_units, s.ems_units, s.station_area,
         s.zipcode, s.city_name, s.geo_point, s.incident_date, s.alarm_dttm, s.arrival_dttm, s.close_dttm,
         s.data_as_of_dttm, s.data_loaded_at_dttm
  FROM staging s
  JOIN dim_time t ON s.incident_date = t.date_day
  JOIN dim_district d ON s.district_name = d.district_name
  JOIN dim_battalion b ON s.battalion_name = b.battalion_name
)
SELECT incident_number, exposure_number, COUNT(*) AS num_occurrences FROM fact GROUP BY incident_number, exposure_number HAVING COUNT(*) > 1
