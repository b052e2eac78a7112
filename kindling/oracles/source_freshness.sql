-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT MAX(data_loaded_at_dttm) AS max_loaded_at, CAST(date_diff('second', MAX(data_loaded_at_dttm), TIMESTAMP '2025-07-01 00:00:00') AS BIGINT) AS age_seconds FROM incident_raw
