-- Brute force: every place against every occurrence, haversine on a 6,371,008.8 m sphere, 1,000 m inclusive.
WITH g AS (SELECT place_id, latitude, longitude FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
o AS (
  SELECT species, decimallatitude AS la, decimallongitude AS lo FROM occurrences
  WHERE decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL
),
pairs AS (
  SELECT g.place_id, o.species
  FROM g CROSS JOIN o
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
          pow(sin((radians(o.la) - radians(g.latitude)) / 2), 2)
          + cos(radians(g.latitude)) * cos(radians(o.la)) * pow(sin((radians(o.lo) - radians(g.longitude)) / 2), 2)))) <= 1000
)
SELECT g.place_id, count(DISTINCT p.species) AS gbif_species_richness, count(p.place_id) AS n_occurrences
FROM g LEFT JOIN pairs p ON p.place_id = g.place_id
GROUP BY g.place_id
