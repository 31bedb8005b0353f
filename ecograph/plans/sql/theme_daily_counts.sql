-- Records per day and theme; a theme repeated within a record counts once.
WITH d AS (SELECT DISTINCT GKGRECORDID, "Date", Themes FROM news_index),
p AS (
  SELECT GKGRECORDID, Themes,
         CASE WHEN "Date" BETWEEN 10000000000000 AND 99999999999999
              THEN try_strptime(CAST("Date" AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
  FROM d
),
t AS (
  SELECT DISTINCT GKGRECORDID, CAST(ts AS DATE) AS event_date, unnest(string_split(Themes, ';')) AS theme
  FROM p WHERE ts IS NOT NULL
)
SELECT event_date, theme, count(*) AS n_records FROM t WHERE theme <> '' GROUP BY event_date, theme
