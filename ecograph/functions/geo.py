"""Geometry as column expressions: great-circle distance, Earth-centred coordinates,
buffer boxes, grid cells and point-in-polygon tests.

Spark has no spatial predicates, so every spatial join in this package is an
equi-join on grid cells followed by one of these exact tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances and buffers.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius EARTH_RADIUS_M."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres on the same sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def buffer_box(lat: Column, lon: Column, buffer_m: float) -> dict[str, Column]:
    """Closed box of a point buffered by ``buffer_m`` ground metres.

    Half-height is degrees(buffer_m / R); half-width is that over cos(latitude).
    """
    h = F.degrees(F.lit(buffer_m / EARTH_RADIUS_M))
    w = h / F.cos(F.radians(lat))
    return {"west": lon - w, "south": lat - h, "east": lon + w, "north": lat + h}


def cell_index(coord: Column, cell_deg: float) -> Column:
    return F.floor(coord / F.lit(cell_deg)).cast("long")


def covering_cells(west: Column, south: Column, east: Column, north: Column, cell_deg: float) -> Column:
    """Array of struct(cx, cy) of every grid cell touched by a closed box.

    Only cells on the globe count: at the poles a box of some metres spans all longitudes many times over.
    """
    def index(degrees, limit):
        return cell_index(F.greatest(F.lit(-limit), F.least(F.lit(limit), degrees)), cell_deg)

    xs = F.sequence(index(west, 180.0), index(east, 180.0))
    ys = F.sequence(index(south, 90.0), index(north, 90.0))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def _ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Number of ring edges crossed by a ray from the point towards +longitude."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)

    def crosses(i):
        a, b = ring[i], ring[i + 1]
        x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
        straddles = (y1 > py) != (y2 > py)
        x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
        return straddles & (px < x_at)

    return F.when(F.size(ring) >= 2, F.size(F.filter(idx, crosses))).otherwise(F.lit(0))


def _on_ring_edge(ring: Column, px: Column, py: Column) -> Column:
    """True when the point lies on an edge or vertex of the ring."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)

    def on_edge(i):
        a, b = ring[i], ring[i + 1]
        x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
        collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
        within = px.between(F.least(x1, x2), F.greatest(x1, x2)) & py.between(F.least(y1, y2), F.greatest(y1, y2))
        return collinear & within

    return F.when(F.size(ring) >= 2, F.exists(idx, on_edge)).otherwise(F.lit(False))


def polygon_strictly_contains(polygon: Column, lon: Column, lat: Column) -> Column:
    """Strict containment in a polygon given as rings of struct(lon, lat).

    The first ring is the outline and the others are holes. Edges are straight in
    longitude and latitude. A point on any edge or vertex, or inside a hole, is not
    contained.
    """
    outline = polygon[0]
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(1)))
    holes = F.when(F.size(polygon) > 1, holes).otherwise(F.array().cast("array<array<struct<lon:double,lat:double>>>"))
    in_outline = _ring_crossings(outline, lon, lat) % 2 == 1
    in_hole = F.exists(holes, lambda r: _ring_crossings(r, lon, lat) % 2 == 1)
    on_edge = F.exists(polygon, lambda r: _on_ring_edge(r, lon, lat))
    return in_outline & ~in_hole & ~on_edge


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of one ring."""
    lons = F.transform(ring, lambda p: p["lon"])
    lats = F.transform(ring, lambda p: p["lat"])
    return {"west": F.array_min(lons), "south": F.array_min(lats), "east": F.array_max(lons), "north": F.array_max(lats)}


def _edges_near(polygon: Column, west: Column, south: Column, east: Column, north: Column) -> Column:
    """True if the box of any edge of the polygon reaches the given closed box."""
    def near(ring):
        def reaches(i):
            a, b = ring[i], ring[i + 1]
            return ((F.least(a["lon"], b["lon"]) <= east) & (F.greatest(a["lon"], b["lon"]) >= west)
                    & (F.least(a["lat"], b["lat"]) <= north) & (F.greatest(a["lat"], b["lat"]) >= south))

        return F.when(F.size(ring) >= 2, F.exists(F.sequence(F.lit(0), F.size(ring) - 2), reaches)).otherwise(F.lit(False))

    return F.exists(polygon, near)


def cell_level(bounds: dict[str, Column], cell_deg: float) -> Column:
    """The level whose cells are at least as large as the box. Cells of level n are 2^n times ``cell_deg`` wide."""
    extent = F.greatest(bounds["east"] - bounds["west"], bounds["north"] - bounds["south"]) / F.lit(cell_deg)
    return F.when(extent <= 1, F.lit(0)).otherwise(F.ceil(F.log2(F.least(extent, F.lit(360 / cell_deg))))).cast("int")


def polygon_cells(polygon: Column, cell_deg: float) -> Column:
    """Array of struct(level, cx, cy, inner) of cells of several sizes that cover a polygon without overlapping.

    It begins with the few large cells that the polygon's box touches. Those that an edge may cross are quartered, down to
    level 0; those wholly outside are dropped. Every point of an ``inner`` cell is strictly inside the polygon.
    """
    bounds = ring_bounds(polygon[0])
    top = cell_level(bounds, cell_deg)

    def index(degrees, limit):
        return F.floor(cell_index(F.greatest(F.lit(-limit), F.least(F.lit(limit), degrees)), cell_deg) / F.pow(F.lit(2), top))

    def cell(level, cx, cy, inner):
        return F.struct(level.cast("int").alias("level"), cx.cast("long").alias("cx"), cy.cast("long").alias("cy"),
                        inner.alias("inner"))

    first = F.flatten(F.transform(F.sequence(index(bounds["west"], 180.0), index(bounds["east"], 180.0)), lambda x: F.transform(
        F.sequence(index(bounds["south"], 90.0), index(bounds["north"], 90.0)), lambda y: cell(top, x, y, F.lit(False)))))

    def judged(level, cx, cy):
        """The cell in an array of its own, or an empty array if it is wholly outside."""
        side = F.pow(F.lit(2), level) * F.lit(cell_deg)
        west, south = cx * side, cy * side
        slack = side * 1e-9  # a border cell too many costs one exact test
        border = _edges_near(polygon, west - slack, south - slack, west + side + slack, south + side + slack)
        inside = polygon_strictly_contains(polygon, west + side / 2, south + side / 2)
        return F.when(border, F.array(cell(level, cx, cy, F.lit(False)))).when(
            inside, F.array(cell(level, cx, cy, F.lit(True)))).otherwise(F.array().cast(
                "array<struct<level:int,cx:bigint,cy:bigint,inner:boolean>>"))

    def quartered(c):
        quarters = F.array(*(F.struct((c["cx"] * 2 + dx).alias("cx"), (c["cy"] * 2 + dy).alias("cy"))
                             for dx in (0, 1) for dy in (0, 1)))
        return F.flatten(F.transform(quarters, lambda q: judged(c["level"] - 1, q["cx"], q["cy"])))

    def finer(cells, _):
        return F.flatten(F.transform(cells, lambda c: F.when(c["inner"], F.array(c)).otherwise(quartered(c))))

    return F.when(top == 0, first).otherwise(F.aggregate(F.sequence(F.lit(1), F.greatest(top, F.lit(1))), first, finer))
