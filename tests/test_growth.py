"""Work and memory that must not grow faster than the input, on rows made up for these tests."""

import datetime as dt
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ecograph.functions.geo import EARTH_RADIUS_M
from ecograph.functions.nearby import species_by_cube
from ecograph.functions.text import like_contains
from ecograph.operators import extraction, landcover, spatial
from ecograph.operators.models import generate_replies
from ecograph.sources.schemas import CLASS_NAMES, RAW_TABLES

POINTS = "latitude double, longitude double"
RECORDS = "species string, decimallatitude double, decimallongitude double"


def test_species_near_a_busy_place_are_settled_for_many_points_at_once(spark):
    rnd = random.Random(5)
    near = lambda spread: (27.5 + rnd.gauss(0, spread), 85.0 + rnd.gauss(0, spread))
    points = [near(0.01) for _ in range(300)] + [(0.0, 179.999), (89.999, 0.0), (None, 85.0)]
    records = [(f"s{int(rnd.paretovariate(0.7)) % 40}", *near(0.004)) for _ in range(3000)]
    records += [("line", 0.0, -179.999), ("pole", 89.999, 180.0), (None, 27.5, 85.0), ("nowhere", None, 85.0)]
    p, o = spark.createDataFrame(points, POINTS), spark.createDataFrame(records, RECORDS)

    pairs = spatial.pairs_within_distance(p.dropna(), o).where("species IS NOT NULL").distinct()
    expected = {tuple(r) for r in pairs.select("latitude", "longitude", "species").collect()}
    found = [tuple(r) for r in spatial.species_near_places(p, o).collect()]
    assert len(found) == len(expected) and set(found) == expected
    counts = {(r.latitude, r.longitude): r.n_species for r in spatial.species_count_near_places(p, o).collect()}
    assert counts == {at: sum(e[:2] == at for e in expected) for at in points[:-1]}
    assert spatial.near_species(p, o).single.count() < len(expected) / 2


def test_species_counts_add_up_over_parts_and_leave_the_tasks_only_as_numbers(spark):
    rnd = random.Random(8)
    at = lambda: (27.5 + rnd.uniform(-0.02, 0.02), 85.0 + rnd.uniform(-0.02, 0.02))
    p = spark.createDataFrame([at() for _ in range(200)], POINTS)
    o = spark.createDataFrame([(f"s{rnd.randrange(90)}", *at()) for _ in range(2000)], RECORDS)
    pairs = spatial.pairs_within_distance(p, o).distinct()
    expected = {tuple(r) for r in pairs.groupBy("latitude", "longitude").count().collect()}
    counts = spatial.species_count_near_places(p, o, rows_per_split=150)
    assert {tuple(r) for r in counts.where("n_species > 0").collect()} == expected
    assert not re.search(r"Aggregate \[.*\bspecies#", counts._jdf.queryExecution().optimizedPlan().toString())
    near = spatial.near_species(p, o, rows_per_split=150)
    assert near.shared.distinct().count() == near.shared.count() and near.single.distinct().count() == near.single.count()


def test_composite_counts_scenes_without_multiplying_pixels(spark):
    scenes = spark.createDataFrame([(1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 3, 31))], "scene_id long, start_time timestamp_ntz")
    columns = f"scene_id long, {POINTS}, {', '.join(f'{c} double' for c in CLASS_NAMES)}"
    masked, clear = [None] * 9, [0.1, 0.9, *[0.0] * 7]
    pixels = spark.createDataFrame([(1, 28.0, 84.0, *masked), (2, 28.0, 84.0, *clear), (2, 28.0, 84.0, *clear), (1, 28.0, 84.1, *masked)], columns)
    composite = landcover.monthly_composite(scenes, pixels)
    assert sorted(tuple(r)[2:] for r in composite.collect()) == [(84.0, 2, 1, "trees"), (84.1, 1, 0, "no_data")]
    assert "Expand" not in composite._jdf.queryExecution().toString()


def _memory_model():
    import resource

    used = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
    start = used()
    return lambda prompts: [str(used() - start) for _ in prompts]


def test_prompts_reach_a_model_a_few_at_a_time(spark):
    prompts = spark.range(0, 10_000, 1, 1).select(
        F.col("id").cast("string").alias("gkg_id"), F.lit(0).alias("part"), F.repeat(F.lit("é"), 8000).alias("prompt"))
    found = generate_replies(prompts, _memory_model).agg(F.count("*"), F.max(F.col("reply").cast("int"))).first()
    assert found[0] == 10_000
    assert found[1] < 60  # MB; all prompts together take 160


def test_replies_are_parsed_once_and_python_sees_each_place_name_once(spark):
    replies = spark.createDataFrame([], RAW_TABLES["replies"])
    parsed = extraction.parse_replies(replies)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    places = spark.createDataFrame([], RAW_TABLES["gazetteer"])
    plan = extraction.ground_locations(parsed.checkpoint(), places)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # names in replies, and names of the gazetteer


def test_records_far_from_all_places_are_not_shuffled(spark):
    p = spark.createDataFrame([(27.5, 85.0)], POINTS)
    o = spark.createDataFrame([("near", 27.501, 85.0), ("far", 12.0, 77.0)], RECORDS)
    counts = spatial.species_count_near_places(p, o)
    assert [tuple(r) for r in counts.collect()] == [(27.5, 85.0, 1)]
    assert "BroadcastHashJoin [rx" in counts._jdf.queryExecution().sparkPlan().toString()


def test_a_pattern_is_tried_only_on_texts_with_its_plain_part(spark):
    rows = spark.createDataFrame([("XENV_WATERX",), ("ENV-WATER",), ("ENVWATER",), ("env_water",), ("100%",), (None,)], "t string")
    found = rows.select(like_contains(F.col("t"), "ENV_WATER"), like_contains(F.col("t"), "0%"), like_contains(F.col("t"), "_"))
    assert [tuple(r) for r in found.collect()] == [(True, False, True), (True, False, True), (False, False, True),
                                                   (False, False, True), (False, True, True), (None, None, None)]
    assert "Contains" in rows.where(like_contains(F.col("t"), "ENV_WATER"))._jdf.queryExecution().optimizedPlan().toString()


def test_species_of_many_quiet_places_are_found_together():
    rnd = np.random.default_rng(3)
    places, records = (np.stack([27 + rnd.uniform(0, 0.3, n), 85 + rnd.uniform(0, 0.3, n)]) for n in (400, 3000))
    species = rnd.integers(0, 25, 3000)
    results = list(species_by_cube(places, np.arange(400) // 2, records, species, 25, 1000.0))
    found = {(int(p), int(s)) for _, _, place, near in results for p, s in zip(place, near)}
    found |= {(2 * int(c) + i, int(s)) for cube, shared, _, _ in results for c, s in zip(cube, shared) for i in (0, 1)}
    lat, lon = np.radians(places)[:, :, None], np.radians(records)[:, None]
    (lat1, lon1), (lat2, lon2) = lat, lon
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    near = np.argwhere(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a)) <= 1000)
    assert found == {(int(p), int(species[r])) for p, r in near} and len(found) > 400
    assert len(results) == 1
