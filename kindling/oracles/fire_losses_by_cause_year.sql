-- Sums skip nulls; the two casualty columns are summed apart, then together unless both sums are null.
SELECT CAST(date_part('year', incidentdate) AS INTEGER) AS year, ignitioncause AS ignition_cause, count(*) AS fires,
       sum(estimatedpropertyloss) AS property_loss, sum(estimatedcontentsloss) AS contents_loss,
       CASE WHEN count(fireinjuries) + count(civilianinjuries) > 0
            THEN CAST(coalesce(sum(fireinjuries), 0) + coalesce(sum(civilianinjuries), 0) AS BIGINT) END AS injuries,
       CASE WHEN count(firefatalities) + count(civilianfatalities) > 0
            THEN CAST(coalesce(sum(firefatalities), 0) + coalesce(sum(civilianfatalities), 0) AS BIGINT) END AS fatalities
FROM incident_raw
WHERE incidentdate IS NOT NULL AND ignitioncause IS NOT NULL
GROUP BY ALL
