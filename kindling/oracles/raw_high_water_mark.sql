-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT MAX(data_loaded_at_dttm) AS watermark FROM incident_raw
