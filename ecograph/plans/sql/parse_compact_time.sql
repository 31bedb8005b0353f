-- Parse each distinct record's 14-digit Date; invalid or missing values give nulls and valid = false.
WITH d AS (SELECT DISTINCT GKGRECORDID, "Date" FROM news_index),
p AS (
  SELECT GKGRECORDID,
         CASE WHEN "Date" BETWEEN 10000000000000 AND 99999999999999
              THEN try_strptime(CAST("Date" AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
  FROM d
)
SELECT GKGRECORDID, ts AS event_timestamp, CAST(ts AS DATE) AS event_date, ts IS NOT NULL AS valid FROM p
