-- Longest gap in days between successive scenes of each exact footprint.
WITH s AS (
  SELECT west, south, east, north, start_time,
         lag(start_time) OVER (PARTITION BY west, south, east, north ORDER BY start_time, scene_id) AS prev
  FROM scenes
)
SELECT west, south, east, north, count(*) AS n_scenes, min(start_time) AS first_start, max(start_time) AS last_start,
       coalesce(max(epoch_us(start_time) - epoch_us(prev)) / 86400000000.0, 0.0) AS max_gap_days
FROM s GROUP BY west, south, east, north
