"""Polygons are covered with few cells, and points find the same tile as with a test of every polygon."""

import math
import random

from pyspark.sql import functions as F

from ecograph.functions.geo import polygon_cells, polygon_strictly_contains
from ecograph.operators import spatial

TILES = "tile_id long, year int, npp long, geography_polygon array<array<struct<lon:double,lat:double>>>"


def _ring(corners):
    return [{"lon": float(x), "lat": float(y)} for x, y in [*corners, corners[0]]]


def _star(x, y, inner, outer, points=9):
    """A closed ring that changes between two distances from its centre."""
    turns = [(i * math.pi / points, outer if i % 2 else inner) for i in range(2 * points)]
    return _ring([(x + r * math.cos(a), y + r * math.sin(a)) for a, r in turns])


def test_tiles_of_all_sizes_are_found(spark):
    tiles = spark.createDataFrame([
        (1, 2023, 1, [_star(84.0, 28.0, 4.0, 6.0), _star(84.5, 28.5, 0.7, 1.1)]),  # a country with a lake
        (2, 2023, 2, [_star(80.0, 27.0, 0.3, 0.9)]),
        (3, 2023, 3, [_ring([(84.5, 28.5), (84.55, 28.5), (84.55, 28.55), (84.5, 28.55)])]),
        (4, 2023, 4, [_ring([(-180, -90), (-100, -90), (-100, 0), (-180, 0)])]),
        (5, 2024, 5, [_ring([(80, 24), (88, 24), (88, 32), (80, 32)])]),
        (6, 2023, 6, None)], TILES)
    rnd = random.Random(5)
    rows = [(i, rnd.uniform(21, 35), rnd.uniform(77, 91), 2023 + i % 2) for i in range(1500)]
    rows += [(2000 + i, rnd.uniform(28.4, 28.6), rnd.uniform(84.4, 84.6), 2023) for i in range(200)]
    rows += [(3000, -90.0, -150.0, 2023), (3001, -89.99, -179.99, 2023), (3002, 24.0, 84.0, 2024), (3003, 24.8, 80.0, 2024),
             (3004, 25.6, 83.2, 2024)]
    points = spark.createDataFrame(rows, "pid long, latitude double, longitude double, year int")
    every = points.join(F.broadcast(tiles), "year").where(
        polygon_strictly_contains(F.col("geography_polygon"), F.col("longitude"), F.col("latitude")))
    expected = {r.pid: r.tile_id for r in every.groupBy("pid").agg(F.min("tile_id").alias("tile_id")).collect()}
    got = {r.pid: r.tile_id for r in spatial.containing_tile(points, tiles, ["pid"]).collect()}
    assert got == expected
    assert set(expected.values()) == {1, 2, 3, 4, 5}


def test_a_country_takes_few_cells(spark):
    square = spark.createDataFrame([(1, 2023, 1, [_ring([(80.01, 24.01), (89.99, 24.01), (89.99, 33.99), (80.01, 33.99)])])],
                                   TILES)
    cells = square.select(F.explode(polygon_cells(F.col("geography_polygon"), 0.1)).alias("c")).select("c.*")
    n, inner, area = cells.agg(F.count("*"), F.count_if("inner"), F.sum(F.pow(F.lit(4.0), "level"))).first()
    assert area == 100 * 100  # together they cover what 10,000 of the smallest cells would
    assert n - inner == 396  # the border
    assert inner < 2 * 396  # inner cells grow with the border too, not with the area
