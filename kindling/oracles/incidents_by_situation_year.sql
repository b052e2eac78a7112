-- Exposures that reach the fact and name a situation, counted by year and situation.
SELECT CAST(date_part('year', incidentdate) AS INTEGER) AS year, primarysituation AS primary_situation, count(*) AS total_incidents
FROM incident_raw
WHERE incidentdate IS NOT NULL AND supervisordistrict IS NOT NULL AND battalion IS NOT NULL AND primarysituation IS NOT NULL
GROUP BY ALL
ORDER BY year, total_incidents DESC, primary_situation
