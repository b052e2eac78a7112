-- Suppression units per exposure that reaches the fact, averaged by battalion.
SELECT battalion AS battalion_name, sum(CAST(suppressionunits AS DOUBLE)) / count(suppressionunits) AS average_suppression_units
FROM incident_raw
WHERE incidentdate IS NOT NULL AND supervisordistrict IS NOT NULL AND battalion IS NOT NULL AND suppressionunits IS NOT NULL
GROUP BY battalion
ORDER BY average_suppression_units DESC, battalion_name
