"""What happened where: events grouped into incidents, and the species recorded near events.

Many events share a place and a day, so both work on distinct places and days and count events only at the end. A busy
place then costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.functions.geo import ecef, haversine_m
from ecograph.operators.graph import connected_components
from ecograph.operators.skew import salted_join
from ecograph.operators.spatial import occurrences_in_cubes, points_probing_cubes, species_near_places

POINT = ["latitude", "longitude"]
CUBE = ["cx", "cy", "cz"]


def _with_stretch(rows: DataFrame, place: list[str], days: int) -> DataFrame:
    """Add the number of the stretch of days at a place, where gaps of more than ``days`` part the stretches."""
    order = Window.partitionBy(*place).orderBy("publish_date")
    gap = F.datediff("publish_date", F.lag("publish_date").over(order)) > days
    return rows.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn(
        "stretch", F.sum("_new").over(order)).drop("_new")


def group_incidents(events: DataFrame, radius_m: float = 1000.0, days: int = 5, rows_per_split: int = 100_000) -> DataFrame:
    """Per incident: its smallest event_id, numbers of events and articles, first and last date.

    Two events belong together if they are at most ``radius_m`` and ``days`` apart, and so do all that such links connect.
    An event without a place or a date is an incident of its own.

    Cubes are so small that all their points are within the radius of each other. There, only the dates part events, so
    every stretch of days in a cube is one group from the start. Links are sought between such groups.
    """
    cube = [F.floor(v / F.lit(radius_m / 2)).alias(name) for v, name in zip(ecef(*map(F.col, POINT)), CUBE, strict=True)]
    events = events.select("event_id", "article_id", "publish_date", *POINT, *cube)
    by_day = events.dropna(subset=[*CUBE, "publish_date"]).groupBy(*CUBE, "publish_date").agg(F.min("event_id").alias("first"))
    groups = _with_stretch(by_day, CUBE, days).withColumn("group", F.min("first").over(Window.partitionBy(*CUBE, "stretch")))
    events = events.join(groups.select(*CUBE, "publish_date", "group"), [*CUBE, "publish_date"], "left").checkpoint()

    visits = events.dropna(subset=["group"]).select(*POINT, "group", "publish_date").distinct()
    visits = _with_stretch(visits, POINT, days).groupBy(*POINT, "group", "stretch").agg(
        F.min("publish_date").alias("since"), F.max("publish_date").alias("until")).drop("stretch").checkpoint()
    others = visits.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("group").alias("other"),
                           F.col("since").alias("other_since"), F.col("until").alias("other_until"))
    keys = ["kx", "ky", "kz"]
    pairs = salted_join(occurrences_in_cubes(others, radius_m, "lat", "lon"), points_probing_cubes(visits, radius_m), keys,
                        ["lat", "lon", "other_since"], rows_per_split)
    near = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius_m
    meet = (F.datediff("since", "other_until") <= days) & (F.datediff("other_since", "until") <= days)
    links = pairs.where((F.col("group") < F.col("other")) & meet & near).select(
        F.col("group").alias("src"), F.col("other").alias("dst")).distinct()

    incidents = connected_components(visits.select(F.col("group").alias("id")), links)
    named = events.join(incidents.withColumnRenamed("id", "group"), "group", "left").withColumn(
        "incident_id", F.coalesce("label", "event_id"))
    by_article = named.groupBy("incident_id", "article_id").agg(
        F.count("*").alias("n"), F.min("publish_date").alias("first"), F.max("publish_date").alias("last"))
    return by_article.groupBy("incident_id").agg(
        F.sum("n").alias("n_events"), F.count("article_id").alias("n_articles"), F.min("first").alias("first_date"),
        F.max("last").alias("last_date"))


def species_near_events(events: DataFrame, occurrences: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Per species recorded within ``radius_m`` of an event: numbers of such events, their articles and places, last date.

    Events, articles and places count once however many records are near. Articles that name the same places are counted
    together before the species are looked up.
    """
    events = events.dropna(subset=POINT)
    places = events.groupBy(*POINT).agg(F.count_distinct("event_id").alias("n"), F.max("publish_date").alias("last"))
    near = species_near_places(places, occurrences, radius_m).checkpoint()
    by_place = near.join(places, POINT).groupBy("species").agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_places"), F.max("last").alias("last_date"))
    named = events.dropna(subset=["article_id"]).groupBy("article_id").agg(
        F.sort_array(F.collect_set(F.struct(*POINT))).alias("places"))
    # One article stands for all that name the same places, so that long lists of places need not be compared again.
    named = named.groupBy("places").agg(F.count("*").alias("n"), F.min("article_id").alias("article")).select(
        "article", "n", F.explode("places").alias("p"))
    by_article = near.join(named.select("article", "n", "p.*"), POINT).select("species", "article", "n").distinct().groupBy(
        "species").agg(F.sum("n").alias("n_articles"))
    return by_place.join(by_article, "species", "left").select(
        "species", "n_events", F.coalesce("n_articles", F.lit(0).cast("long")).alias("n_articles"), "n_places", "last_date")
