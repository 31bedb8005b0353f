-- Records, species and datasets per 0.01-degree cell over distinct records with coordinates.
WITH d AS (SELECT DISTINCT * FROM occurrences WHERE decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL)
SELECT CAST(floor(decimallatitude * 100) AS INTEGER) AS cell_lat, CAST(floor(decimallongitude * 100) AS INTEGER) AS cell_lon,
       count(DISTINCT gbifid) AS n_records, count(DISTINCT species) AS n_species, count(DISTINCT datasetkey) AS n_datasets
FROM d GROUP BY 1, 2
