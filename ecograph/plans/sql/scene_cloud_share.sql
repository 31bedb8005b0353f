-- Share of fully masked pixels per scene.
WITH a AS (
  SELECT scene_id, count(*) AS n_pixels,
         count(*) FILTER (WHERE label IS NULL AND water IS NULL AND trees IS NULL AND grass IS NULL
                           AND flooded_vegetation IS NULL AND crops IS NULL AND shrub_and_scrub IS NULL
                           AND built IS NULL AND bare IS NULL AND snow_and_ice IS NULL) AS n_masked
  FROM pixels GROUP BY scene_id
)
SELECT s.scene_id, s.start_time, coalesce(a.n_pixels, 0) AS n_pixels, coalesce(a.n_masked, 0) AS n_masked,
       CASE WHEN coalesce(a.n_pixels, 0) > 0 THEN a.n_masked / a.n_pixels END AS masked_share
FROM scenes s LEFT JOIN a ON a.scene_id = s.scene_id
