-- Per outline box and year with a tile in both that year and the previous one: scaled NPP and its change.
WITH t AS (
  SELECT tile_id, year, npp,
         list_min([p.lon FOR p IN geography_polygon[1]]) AS west, list_min([p.lat FOR p IN geography_polygon[1]]) AS south,
         list_max([p.lon FOR p IN geography_polygon[1]]) AS east, list_max([p.lat FOR p IN geography_polygon[1]]) AS north
  FROM npp_tiles
),
c AS (SELECT west, south, east, north, year, arg_min(npp, tile_id) * 1e-4 AS npp FROM t GROUP BY ALL)
SELECT a.west, a.south, a.east, a.north, a.year, b.npp AS npp_prev, a.npp AS npp_curr, a.npp - b.npp AS change
FROM c a JOIN c b ON a.west = b.west AND a.south = b.south AND a.east = b.east AND a.north = b.north AND b.year = a.year - 1
