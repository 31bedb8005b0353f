-- First and last record date, record count and country count per species.
WITH d AS (SELECT DISTINCT * FROM occurrences WHERE species IS NOT NULL)
SELECT species, min(eventdate) AS first_seen, max(eventdate) AS last_seen,
       count(DISTINCT gbifid) AS n_records, count(DISTINCT countrycode) AS n_countries
FROM d GROUP BY species
