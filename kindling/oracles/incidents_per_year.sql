-- Exposures with a date, a district and a battalion, counted by the year of their date.
SELECT CAST(date_part('year', incidentdate) AS INTEGER) AS year, count(*) AS total_incidents
FROM incident_raw
WHERE incidentdate IS NOT NULL AND supervisordistrict IS NOT NULL AND battalion IS NOT NULL
GROUP BY ALL
ORDER BY year
