-- Newest six valid records since 2024-11-25 mentioning NP with any of the four default themes.
WITH d AS (SELECT DISTINCT * FROM news_index),
p AS (
  SELECT *, CASE WHEN "Date" BETWEEN 10000000000000 AND 99999999999999
                 THEN try_strptime(CAST("Date" AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
  FROM d
)
SELECT GKGRECORDID AS gkg_id, DocumentIdentifier AS url, ts AS event_timestamp
FROM p
WHERE ts IS NOT NULL AND CAST(ts AS DATE) >= DATE '2024-11-25'
  AND Locations LIKE '%NP%'
  AND (Themes LIKE '%ENV_WATER%' OR Themes LIKE '%ENV_POLLUTION%' OR Themes LIKE '%DEFORESTATION%'
       OR Themes LIKE '%ENV_MINING%')
ORDER BY "Date" DESC, GKGRECORDID
LIMIT 6
