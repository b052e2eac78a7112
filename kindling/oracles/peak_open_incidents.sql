-- At each opening, count the battalion's incidents that have opened and not closed yet.
WITH events AS (
    SELECT battalion, incidentnumber, min(alarmdttm) AS opened, max(closedttm) AS closed
    FROM incident_raw
    WHERE incidentdate IS NOT NULL AND supervisordistrict IS NOT NULL AND battalion IS NOT NULL
      AND alarmdttm IS NOT NULL AND closedttm IS NOT NULL
    GROUP BY ALL
    HAVING max(closedttm) > min(alarmdttm)
), counted AS (
    SELECT openings.battalion, openings.opened AS moment, count(*) AS open_then
    FROM (SELECT DISTINCT battalion, opened FROM events) AS openings
    JOIN events ON events.battalion = openings.battalion AND events.opened <= openings.opened AND events.closed > openings.opened
    GROUP BY ALL
)
SELECT battalion AS battalion_name, CAST(date_part('year', moment) AS INTEGER) AS year, open_then AS peak_open, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY battalion, date_part('year', moment) ORDER BY open_then DESC, moment) = 1
