"""Distributed spatial joins expressed as grid equi-joins plus exact tests.

* Distance join: points and occurrences are placed in Earth-centred cubes of side
  2r. An occurrence falls in one cube; a point probes the cubes its +-r range touches
  (at most eight). A chord is never longer than its arc, so no pair within r is
  missed and no pair appears twice. The exact haversine test follows.
* Species near points: points and records meet once in each area. There, a record that
  is near all points of a small cube settles its species for them at once.
* Point in polygon: tiles are covered with longitude-latitude cells, large ones inside
  and small ones along the border; a point joins the tiles of its own cells and year, and
  in border cells ray casting decides strict containment.
* Box overlap: both boxes are exploded to cells; duplicates from shared cells are
  dropped when the matches of a place are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ecograph.functions.geo import (
    cell_index,
    cell_level,
    ecef,
    haversine_m,
    polygon_cells,
    polygon_strictly_contains,
    ring_bounds,
)
from ecograph.functions.nearby import species_by_cube
from ecograph.operators.skew import salted_join


def _cube(v, side: float):
    return F.floor(v / F.lit(side)).cast("long")


def occurrences_in_cubes(occ: DataFrame, radius_m: float, lat: str = "decimallatitude", lon: str = "decimallongitude") -> DataFrame:
    side = 2.0 * radius_m
    x, y, z = ecef(F.col(lat), F.col(lon))
    return (
        occ.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)
        .withColumn("kx", _cube(F.col("_x"), side)).withColumn("ky", _cube(F.col("_y"), side))
        .withColumn("kz", _cube(F.col("_z"), side))
        .drop("_x", "_y", "_z")
    )


def points_probing_cubes(points: DataFrame, radius_m: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    side = 2.0 * radius_m
    reach = radius_m + 1.0  # one metre of slack; the exact test decides
    x, y, z = ecef(F.col(lat), F.col(lon))

    def rng(v):
        return F.sequence(_cube(v - reach, side), _cube(v + reach, side))

    cubes = F.flatten(F.transform(rng(x), lambda a: F.flatten(F.transform(rng(y), lambda b: F.transform(
        rng(z), lambda c: F.struct(a.alias("kx"), b.alias("ky"), c.alias("kz")))))))
    return points.withColumn("_k", F.explode(cubes)).select("*", "_k.kx", "_k.ky", "_k.kz").drop("_k")


def pairs_within_distance(
    points: DataFrame,
    occurrences: DataFrame,
    radius_m: float = 1000.0,
    rows_per_split: int = 2_000_000,
) -> DataFrame:
    """(point columns..., species) for every occurrence within ``radius_m`` of a point.

    ``points`` needs non-null ``latitude`` and ``longitude``; occurrences need
    ``decimallatitude``, ``decimallongitude`` and ``species``. Hot cubes are split.
    """
    occ = occurrences_in_cubes(occurrences.select("species", "decimallatitude", "decimallongitude"), radius_m)
    pts = points_probing_cubes(points, radius_m)
    # Hot cubes are counted, split and joined only among those that a point touches.
    occ = occ.join(pts.select("kx", "ky", "kz").distinct(), ["kx", "ky", "kz"], "left_semi")
    j = salted_join(occ, pts, ["kx", "ky", "kz"], ["decimallatitude", "decimallongitude", "species"], rows_per_split)
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("decimallatitude"), F.col("decimallongitude"))
    return j.filter(d <= F.lit(radius_m)).drop("kx", "ky", "kz", "decimallatitude", "decimallongitude")


PLACE = ["latitude", "longitude"]
# Indexes of small cubes of places, of regions and of areas. A region has REGION_PARTS small cubes along each edge, and an
# area AREA_PARTS regions.
POINT_CUBE, REGION, RECORD_REGION, AREA = ["px", "py", "pz"], ["kx", "ky", "kz"], ["rx", "ry", "rz"], ["ax", "ay", "az"]
CUBE_PARTS, REGION_PARTS, AREA_PARTS = 8, 16, 8


class NearSpecies(NamedTuple):
    """Species near places: those that every place of a small cube has, and what single places have besides."""

    places: DataFrame  # latitude, longitude and POINT_CUBE
    shared: DataFrame  # POINT_CUBE and species
    single: DataFrame  # latitude, longitude and species


def _places_in_cubes(points: DataFrame, radius_m: float) -> DataFrame:
    """The distinct places of ``points`` with their small cube and region, stored."""
    side = 2.0 * radius_m / CUBE_PARTS
    places = points.select(*PLACE).dropna().distinct()
    places = places.withColumns({name: _cube(v, side) for name, v in zip(POINT_CUBE, ecef(*map(F.col, PLACE)))})
    return places.withColumns({k: F.floor(F.col(p) / REGION_PARTS) for k, p in zip(REGION, POINT_CUBE)}).checkpoint()


def _sent_if_small(rows: DataFrame, most: int = 300_000) -> DataFrame:
    """Stored ``rows``, sent to every task by a join if there are at most ``most``. Spark doesn't know the size of stored rows."""
    return F.broadcast(rows) if rows.count() <= most else rows


def _by_area(places: DataFrame, occurrences: DataFrame, radius_m: float, rows_per_split: int) -> PandasCogroupedOps:
    """Places and records in the groups in which they meet.

    A record goes to each area with a place that it may be near; regions tell which records those are. An area joins many
    regions, because most hold few places and each group costs some time of its own. Areas with very many records are parted
    by species, so what is found in the parts adds up.
    """
    side, reach = 2.0 * radius_m / CUBE_PARTS * REGION_PARTS, radius_m + 1.0
    records = occurrences.select("species", "decimallatitude", "decimallongitude").dropna()
    xyz = dict(zip(RECORD_REGION, ecef(F.col("decimallatitude"), F.col("decimallongitude"))))
    numbers = records.groupBy(*[_cube(v, side).alias(r) for r, v in xyz.items()]).agg(F.count("*").alias("_n"))
    at = dict(zip(REGION, ecef(*map(F.col, PLACE))))
    places = places.withColumns({a: F.floor(F.col(k) / AREA_PARTS) for a, k in zip(AREA, REGION)})
    boxes = places.groupBy(*REGION, *AREA).agg(*[F.min(v - reach).alias(f"{k}_from") for k, v in at.items()],
                                        *[F.max(v + reach).alias(f"{k}_to") for k, v in at.items()])
    meet = boxes
    for r, k in zip(RECORD_REGION, REGION):
        meet = meet.withColumn(r, F.explode(F.sequence(_cube(F.col(f"{k}_from"), side), _cube(F.col(f"{k}_to"), side))))
    meet = meet.join(numbers, RECORD_REGION).groupBy(*RECORD_REGION, *AREA).agg(
        F.max("_n").alias("_n"), *[F.min(f"{k}_from").alias(f"{k}_from") for k in REGION],
        *[F.max(f"{k}_to").alias(f"{k}_to") for k in REGION]).checkpoint()
    parts = meet.groupBy(*AREA).agg(F.ceil(F.sum("_n") / rows_per_split).alias("_parts"))
    meet = _sent_if_small(meet.drop("_n").join(parts, AREA).checkpoint())
    records = records.withColumns({f"{r}_m": v for r, v in xyz.items()}).withColumns(
        {r: _cube(F.col(f"{r}_m"), side) for r in RECORD_REGION}).join(meet, RECORD_REGION)
    for r, k in zip(RECORD_REGION, REGION):
        records = records.where(F.col(f"{r}_m").between(F.col(f"{k}_from"), F.col(f"{k}_to")))
    # New names for the area, which both sides have from the same table.
    records = records.select(*[F.col(a).alias(r) for r, a in zip(RECORD_REGION, AREA)], "species", "decimallatitude",
                             "decimallongitude", F.pmod(F.xxhash64("species"), F.col("_parts")).alias("part"))
    last = F.coalesce("_parts", F.lit(1)) - 1
    places = places.join(parts, AREA, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return places.drop("_parts").groupBy(*AREA, "part").cogroup(records.groupBy(*RECORD_REGION, "part"))


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The number of each value, and the distinct values in that order."""
    values = column.combine_chunks().dictionary_encode()
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks() if values.num_chunks != 1 else values.chunk(0)
    return values.indices.to_numpy(zero_copy_only=False).astype(np.int64), values.dictionary


def _found_in_area(places: pa.Table, records: pa.Table, radius_m: float) -> tuple[Iterator, np.ndarray, np.ndarray, pa.Array]:
    """``species_by_cube`` of an area's places and records, each place's cube, a place of each cube, and the species' names."""
    species, names = _numbered(records["species"])
    _, first, cubes = np.unique(np.stack([places[c].to_numpy() for c in POINT_CUBE]), axis=1, return_index=True,
                                return_inverse=True)
    found = species_by_cube(np.stack([places[c].to_numpy() for c in PLACE]), cubes.ravel(),
                            np.stack([records[c].to_numpy() for c in ("decimallatitude", "decimallongitude")]),
                            species, len(names), radius_m)
    return found, cubes.ravel(), first, names


def near_species(points: DataFrame, occurrences: DataFrame, radius_m: float = 1000.0,
                 rows_per_split: int = 500_000) -> NearSpecies:
    """Which species have a record within ``radius_m`` of the distinct places of ``points``.

    Around a busy place, testing every point against every record would cost the product of their numbers. Here records
    that lie wholly within reach of a small cube settle most species for all of its places at once. Single places are
    tested only for species that are still open.
    """
    places = _places_in_cubes(points, radius_m)

    def found(p: pa.Table, r: pa.Table) -> pa.Table:
        if not p.num_rows or not r.num_rows:
            return schema.empty_table()
        by_cube, _, first, names = _found_in_area(p, r, radius_m)
        tables = [schema.empty_table()]
        for cube, shared, place, species in by_cube:
            rows = pa.array(np.concatenate([first[cube], place]))
            single = pa.array(np.arange(len(rows)) >= len(shared))
            columns = [pc.if_else(single, p[c].take(rows), None) for c in PLACE] + [p[c].take(rows) for c in POINT_CUBE]
            tables.append(pa.table([*columns, names.take(pa.array(np.concatenate([shared, species])))], schema=schema))
        return pa.concat_tables(tables)

    schema = pa.schema([*[(c, pa.float64()) for c in PLACE], *[(c, pa.int64()) for c in POINT_CUBE], ("species", pa.string())])
    rows = _by_area(places, occurrences, radius_m, rows_per_split).applyInArrow(
        found, "latitude double, longitude double, px long, py long, pz long, species string").checkpoint()
    return NearSpecies(places.select(*PLACE, *POINT_CUBE), rows.where("latitude IS NULL").select(*POINT_CUBE, "species"),
                       rows.where("latitude IS NOT NULL").select(*PLACE, "species"))


def species_near_places(points: DataFrame, occurrences: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """latitude, longitude and species, once for each distinct place and species recorded within the radius."""
    near = near_species(points, occurrences, radius_m)
    return near.places.join(near.shared, POINT_CUBE).select(*PLACE, "species").unionByName(near.single)


def species_count_near_places(points: DataFrame, occurrences: DataFrame, radius_m: float = 1000.0,
                              rows_per_split: int = 500_000) -> DataFrame:
    """latitude, longitude and n_species, the number of species within the radius, for every distinct place.

    Places are compared with records as in ``near_species``, but only numbers leave the tasks.
    """
    def counted(p: pa.Table, r: pa.Table) -> pa.Table:
        n = np.zeros(p.num_rows, np.int64)
        if p.num_rows and r.num_rows:
            by_cube, cubes, first, _ = _found_in_area(p, r, radius_m)
            for cube, _, place, _ in by_cube:
                n += np.bincount(cube, minlength=len(first))[cubes] + np.bincount(place, minlength=len(n))
        return pa.table({**{c: p[c] for c in PLACE}, "n": pa.array(n)})

    counts = _by_area(_places_in_cubes(points, radius_m), occurrences, radius_m, rows_per_split).applyInArrow(
        counted, "latitude double, longitude double, n long")
    return counts.groupBy(*PLACE).agg(F.sum("n").alias("n_species"))


def species_richness(
    points: DataFrame,
    occurrences: DataFrame,
    key: list[str],
    radius_m: float = 1000.0,
    approximate: bool = False,
    rows_per_split: int = 2_000_000,
) -> DataFrame:
    """Per point key: distinct non-null species within the radius (0 when none) and the
    number of matching occurrence rows. Points must carry ``latitude``/``longitude``.

    The exact count is a two-level aggregate (point and species, then point); the
    approximate one keeps a HyperLogLog++ sketch per point instead.
    """
    pts = points.select(*dict.fromkeys(key + ["latitude", "longitude"])).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    pairs = pairs_within_distance(pts, occurrences, radius_m, rows_per_split)
    if approximate:
        agg = pairs.groupBy(*key).agg(
            F.approx_count_distinct("species", 0.01).alias("gbif_species_richness"),
            F.count(F.lit(1)).alias("n_occurrences"),
        )
    else:
        per_species = pairs.groupBy(*key, "species").agg(F.count(F.lit(1)).alias("_n"))
        agg = per_species.groupBy(*key).agg(
            F.count("species").alias("gbif_species_richness"), F.sum("_n").alias("n_occurrences")
        )
    out = pts.select(*key).join(agg, key, "left")
    return out.select(
        *key,
        F.coalesce(F.col("gbif_species_richness"), F.lit(0)).cast("long").alias("gbif_species_richness"),
        F.coalesce(F.col("n_occurrences"), F.lit(0)).cast("long").alias("n_occurrences"),
    )


def tiles_in_cells(tiles: DataFrame, cell_deg: float) -> DataFrame:
    """One row for each cell of a tile: ``level``, ``cx``, ``cy`` and ``polygon``, null where the cell lies wholly inside."""
    cells = tiles.withColumn("_c", F.explode(polygon_cells(F.col("geography_polygon"), cell_deg)))
    return cells.select("tile_id", "year", "npp", F.when(~F.col("_c.inner"), F.col("geography_polygon")).alias("polygon"),
                        "_c.level", "_c.cx", "_c.cy")


def containing_tile(points: DataFrame, tiles: DataFrame, key: list[str], cell_deg: float = 0.1) -> DataFrame:
    """Per (point key, year): the lowest-id tile of that year strictly containing the point.

    ``points`` carries ``key``, ``latitude``, ``longitude`` and ``year``; the result
    has ``tile_id`` and ``npp`` of the winning tile (rows only where one exists). A point looks for tiles in one cell of
    each size up to that of the largest tile. Only cells on a tile's border need the exact test.
    """
    largest = tiles.agg(F.max(cell_level(ring_bounds(F.col("geography_polygon")[0]), cell_deg))).first()[0] or 0
    levels = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright(cell_index(F.col("longitude"), cell_deg), n).alias("cx"),
                                F.shiftright(cell_index(F.col("latitude"), cell_deg), n).alias("cy"))
                       for n in range(largest + 1)])
    p = points.select(*dict.fromkeys(key + ["year", "latitude", "longitude"]), F.explode(levels).alias("_c")).select(
        "*", "_c.*").drop("_c")
    j = p.join(tiles_in_cells(tiles, cell_deg), ["level", "cx", "cy", "year"]).filter(
        F.col("polygon").isNull() | polygon_strictly_contains(F.col("polygon"), F.col("longitude"), F.col("latitude")))
    best = j.groupBy(*key, "year").agg(F.min(F.struct("tile_id", "npp")).alias("t"))
    return best.select(*key, "year", F.col("t.tile_id").alias("tile_id"), F.col("t.npp").alias("npp"))
