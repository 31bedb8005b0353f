-- Monthly land-cover map: the class with the highest mean over all scenes of a month, by name where means are equal.
WITH probabilities AS (
    SELECT scene_id, latitude, longitude, class, probability
    FROM pixels UNPIVOT INCLUDE NULLS (probability FOR class IN (
        water, trees, grass, flooded_vegetation, crops, shrub_and_scrub, built, bare, snow_and_ice))
), means AS (
    SELECT date_trunc('month', start_time)::DATE AS month, latitude, longitude, class,
           round(avg(probability), 9) AS mean
    FROM probabilities JOIN scenes USING (scene_id)
    GROUP BY ALL
), seen AS (
    SELECT date_trunc('month', start_time)::DATE AS month, latitude, longitude, count(DISTINCT scene_id) AS n_scenes,
           count(DISTINCT scene_id) FILTER (probability IS NOT NULL) AS n_clear
    FROM probabilities JOIN scenes USING (scene_id)
    GROUP BY ALL
)
SELECT month, latitude, longitude, n_scenes, n_clear,
       coalesce(first(class ORDER BY mean DESC, class) FILTER (mean IS NOT NULL), 'no_data') AS dominant_land_cover
FROM seen JOIN means USING (month, latitude, longitude)
GROUP BY ALL
