"""Jobs that correct stored events: when newer measurements arrive, and where a model swapped latitude and longitude.

Both compute new values only for the events concerned, by the build job's own rules, and write only events whose values
change. One commit covers kg_enriched and kg_embedded, so a stop leaves both as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.functions.geo import haversine_m
from ecograph.functions.text import place_name_key
from ecograph.operators import ecology, landcover, spatial
from ecograph.sources.store import GraphStore, Write
from ecograph.sources.tables import Tables

MEASURES = ["net_primary_production", "gbif_species_richness", "dominant_land_cover"]
PLACE_AND_TIME = ["latitude", "longitude", "event_timestamp"]


def near_new_tiles(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """event_id of events that one of ``tiles`` contains in the event's year."""
    points = events.select("latitude", "longitude", F.year("event_timestamp").alias("year")).distinct()
    found = spatial.containing_tile(points, tiles, ["latitude", "longitude"]).select("latitude", "longitude", "year")
    return events.withColumn("year", F.year("event_timestamp")).join(
        found, ["latitude", "longitude", "year"], "left_semi").select("event_id")


def near_new_records(events: DataFrame, occurrences: DataFrame) -> DataFrame:
    """event_id of events within the richness radius of one of the ``occurrences``."""
    # Which species it is doesn't matter, and records without one count too.
    named = occurrences.withColumn("species", F.coalesce("species", F.lit("")))
    found = spatial.species_count_near_places(events, named, ecology.RADIUS_M).where("n_species > 0")
    return events.join(found, ["latitude", "longitude"], "left_semi").select("event_id")


def near_new_scenes(events: DataFrame, scenes: DataFrame) -> DataFrame:
    """event_id of events for whose place and time one of ``scenes`` can be chosen."""
    found = landcover.scene_for_points(events, scenes).where("scene_id IS NOT NULL")
    return events.join(found.select(*PLACE_AND_TIME), PLACE_AND_TIME, "left_semi").select("event_id")


def changed_measures(events: DataFrame, tables: Tables) -> DataFrame:
    """Of ``events``, those whose measures differ from what the tables give now: event_id, old_ and new_ values."""
    now = events.drop(*MEASURES)
    now = ecology.enrich_ecology(now, tables.npp_tiles, tables.occurrences)
    now = landcover.enrich_land_cover(now, tables.scenes, tables.pixels)
    old = events.select("event_id", *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    both = now.select("event_id", *[F.col(m).alias(f"new_{m}") for m in MEASURES]).join(old, "event_id")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
    return both.where(~same).select("event_id", *[f"{age}_{m}" for m in MEASURES for age in ("old", "new")])


def backfill_enrichment(store: GraphStore, tables: Tables, tiles: DataFrame | None = None,
                        occurrences: DataFrame | None = None, scenes: DataFrame | None = None) -> DataFrame:
    """Bring stored events up to date after ``tables`` grew by the given rows; returns the changed events.

    ``tiles``, ``occurrences`` and ``scenes`` are the rows that arrived, with scenes' pixels in ``tables``. Only events
    that one of them can affect are computed again. Running it again with the same rows changes nothing.
    """
    events = store.enriched().select("event_id", *PLACE_AND_TIME, *MEASURES).checkpoint()
    found = [near(events, new) for near, new in ((near_new_tiles, tiles), (near_new_records, occurrences),
                                                 (near_new_scenes, scenes)) if new is not None]
    concerned = events.select("event_id").limit(0)
    for ids in found:
        concerned = concerned.unionByName(ids)
    concerned = events.join(concerned.distinct(), "event_id", "left_semi").checkpoint()
    changes = changed_measures(concerned, tables).checkpoint()
    if not changes.isEmpty():
        store.update_events(changes.select("event_id", *[F.col(f"new_{m}").alias(m) for m in MEASURES]))
    return changes


def swapped_places(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """event_id of events that lie nearer to a place of their name once latitude and longitude are exchanged.

    ``events`` has event_id, location_context, latitude and longitude. Of several places with the name the nearest
    counts, before and after. Events without such a place, or whose longitude can't be a latitude, are not swapped.
    """
    spots = events.select("location_context", "latitude", "longitude").where(
        F.col("longitude").between(-90.0, 90.0)).distinct()
    # Name keys are computed once per distinct name, and distances once per distinct name and point.
    names = spots.select("location_context").distinct().withColumn("key", place_name_key(F.col("location_context")))
    places = gazetteer.select(place_name_key(F.col("name")).alias("key"), F.col("latitude").alias("p_lat"),
                              F.col("longitude").alias("p_lon"))
    near = spots.join(names.join(places, "key"), "location_context")
    given = haversine_m(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"))
    exchanged = haversine_m(F.col("longitude"), F.col("latitude"), F.col("p_lat"), F.col("p_lon"))
    key = ["location_context", "latitude", "longitude"]
    wrong = near.groupBy(*key).agg(F.min(given).alias("given"), F.min(exchanged).alias("exchanged")).where(
        "exchanged < given")
    return events.join(wrong, key, "left_semi").select("event_id")


def repair_swapped_places(store: GraphStore, tables: Tables) -> DataFrame:
    """Exchange latitude and longitude of stored events where that brings them nearer to their place.

    Repaired events get the measures of the right point. Old and new coordinates are added to the store's table of
    repairs in the same commit. Returns event_id of the repaired events; a second run repairs nothing.
    """
    events = store.enriched().select("event_id", "location_context", *PLACE_AND_TIME, *MEASURES).checkpoint()
    wrong = events.join(swapped_places(events, tables.gazetteer), "event_id", "left_semi")
    right = wrong.drop(*MEASURES).withColumns({"latitude": F.col("longitude"), "longitude": F.col("latitude")})
    right = ecology.enrich_ecology(right.checkpoint(), tables.npp_tiles, tables.occurrences)
    right = landcover.enrich_land_cover(right, tables.scenes, tables.pixels)
    right = right.select("event_id", "latitude", "longitude", *MEASURES).checkpoint()
    if not right.isEmpty():
        moved = right.select("event_id", F.col("longitude").alias("old_latitude"), F.col("latitude").alias("old_longitude"),
                             "latitude", "longitude", F.lit(dt.datetime.now(dt.timezone.utc)).alias("repaired_at"))
        store.update_events(right, Write(store.repairs_table, moved))
    return right.select("event_id")
