-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT incidentnumber, exposurenumber,
       CASE WHEN incidentnumber IS NULL OR exposurenumber IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       COUNT(*) AS rows
FROM incident_raw GROUP BY incidentnumber, exposurenumber
HAVING incidentnumber IS NULL OR exposurenumber IS NULL OR COUNT(*) > 1
