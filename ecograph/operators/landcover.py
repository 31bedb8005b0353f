"""Land cover from scene catalogues and their pixels.

Two lookups exist:

* by probability: the newest scene whose footprint overlaps the point's 500 m box
  within [t - 60 days, t + 1 day); the nine class probabilities are averaged over
  the scene's pixels in the box and the highest mean wins;
* by label: the newest scene covering the point from a fixed start up to the start
  of the event's day; the most frequent label of the pixel under the point.

Scenes are joined with distinct places by grid cell, which gives each place one
timeline of the scenes over it. Events then search the timeline of their place, once
for each distinct time or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.functions.geo import buffer_box, cell_index, covering_cells
from ecograph.functions.landcover import NO_DATA, NO_IMAGE, dominant_class, label_name_safe
from ecograph.sources.schemas import CLASS_NAMES

BUFFER_M = 500.0
DAYS_BEFORE = 60
DAYS_AFTER = 1
SCENE_CELL_DEG = 0.1
PIXEL_CELL_DEG = 0.01
LABEL_SINCE = dt.datetime(2023, 1, 1)

PLACE = ["latitude", "longitude"]
POINT = [*PLACE, "event_timestamp"]


def with_box(points: DataFrame, buffer_m: float = BUFFER_M) -> DataFrame:
    b = buffer_box(F.col("latitude"), F.col("longitude"), buffer_m)
    return points.select("*", *[v.alias(k) for k, v in b.items()])


def _scene_cells(scenes: DataFrame, cell_deg: float) -> DataFrame:
    return scenes.withColumn(
        "_c", F.explode(covering_cells(F.col("west"), F.col("south"), F.col("east"), F.col("north"), cell_deg))
    ).select(
        "scene_id", "start_time", F.col("west").alias("s_west"), F.col("south").alias("s_south"),
        F.col("east").alias("s_east"), F.col("north").alias("s_north"), "pixel_deg",
        F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"),
    )


def scene_timelines(places: DataFrame, scenes: DataFrame, covers: F.Column) -> DataFrame:
    """Per distinct place (latitude, longitude and its box): ``timeline``, the start and id of every scene that ``covers`` it.

    Scenes are joined with places, not with events, so a place with very many events costs no more than any other.
    """
    cells = covering_cells(F.col("west"), F.col("south"), F.col("east"), F.col("north"), SCENE_CELL_DEG)
    probes = places.withColumn("_c", F.explode(cells)).select(
        "*", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).drop("_c")
    found = probes.join(_scene_cells(scenes, SCENE_CELL_DEG), ["cx", "cy"]).where(covers)
    # A set, because a place and a scene can meet in several cells.
    return found.groupBy(*PLACE).agg(
        F.collect_set(F.struct("start_time", (-F.col("scene_id")).alias("neg_id"))).alias("timeline"))


def newest_scene(in_time) -> F.Column:
    """Id of the timeline's newest scene whose start is ``in_time``, of several the lowest; null if there is none."""
    return -F.array_max(F.filter("timeline", lambda scene: in_time(scene["start_time"])))["neg_id"]


def scene_for_points(
    points: DataFrame,
    scenes: DataFrame,
    key: list[str] = POINT,
    time_col: str = "event_timestamp",
    buffer_m: float = BUFFER_M,
    days_before: int = DAYS_BEFORE,
    days_after: int = DAYS_AFTER,
) -> DataFrame:
    """Per distinct point key: the box and the newest scene overlapping it in the window (null if none)."""
    cols = list(dict.fromkeys(key + ["latitude", "longitude", time_col]))
    pts = with_box(points.select(*cols).distinct(), buffer_m)
    overlap = ((F.col("west") <= F.col("s_east")) & (F.col("east") >= F.col("s_west"))
               & (F.col("south") <= F.col("s_north")) & (F.col("north") >= F.col("s_south")))
    timelines = scene_timelines(pts.select(*PLACE, "west", "south", "east", "north").distinct(), scenes, overlap)
    t = F.col(time_col)
    newest = newest_scene(lambda start: (start >= t - F.make_dt_interval(F.lit(days_before)))
                          & (start < t + F.make_dt_interval(F.lit(days_after))))
    return pts.join(timelines, PLACE, "left").select(*cols, newest.alias("scene_id"), "west", "south", "east", "north")


def _pixels_in_cells(pixels: DataFrame, cell_deg: float, cols: list[str]) -> DataFrame:
    return pixels.select("scene_id", "latitude", "longitude", *cols).withColumn(
        "cx", cell_index(F.col("longitude"), cell_deg)
    ).withColumn("cy", cell_index(F.col("latitude"), cell_deg)).withColumnRenamed(
        "latitude", "p_lat").withColumnRenamed("longitude", "p_lon")


def zonal_means(regions: DataFrame, pixels: DataFrame) -> DataFrame:
    """Per distinct (scene_id, box): pixel count in the closed box and the mean of each band.

    ``regions`` has scene_id, west, south, east, north. Means skip null values and are
    null when the box has no value for that band.
    """
    boxes = regions.select("scene_id", "west", "south", "east", "north").distinct()
    probes = boxes.withColumn(
        "_c", F.explode(covering_cells(F.col("west"), F.col("south"), F.col("east"), F.col("north"), PIXEL_CELL_DEG))
    ).select("*", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).drop("_c")
    px = _pixels_in_cells(pixels, PIXEL_CELL_DEG, CLASS_NAMES)
    j = probes.join(px, ["scene_id", "cx", "cy"]).filter(
        F.col("p_lon").between(F.col("west"), F.col("east")) & F.col("p_lat").between(F.col("south"), F.col("north"))
    )
    agg = j.groupBy("scene_id", "west", "south", "east", "north").agg(
        F.count(F.lit(1)).alias("n_pixels"), *[F.avg(c).alias(c) for c in CLASS_NAMES]
    )
    return boxes.join(agg, ["scene_id", "west", "south", "east", "north"], "left").select(
        "scene_id", "west", "south", "east", "north",
        F.coalesce(F.col("n_pixels"), F.lit(0)).cast("long").alias("n_pixels"), *CLASS_NAMES,
    )


def zonal_class_means(chosen: DataFrame, pixels: DataFrame, key: list[str] = POINT) -> DataFrame:
    """Per chosen point (non-null scene): pixel count and nine class means over its box."""
    with_scene = chosen.filter(F.col("scene_id").isNotNull())
    means = zonal_means(with_scene, pixels)
    return with_scene.join(means, ["scene_id", "west", "south", "east", "north"], "left").select(
        *key, "scene_id", "n_pixels", *CLASS_NAMES
    )


def land_cover_class(scene_id_col, means: dict) -> F.Column:
    dom = dominant_class(means)
    return F.when(scene_id_col.isNull(), F.lit(NO_IMAGE)).when(dom.isNull(), F.lit(NO_DATA)).otherwise(dom)


def dominant_land_cover(points: DataFrame, scenes: DataFrame, pixels: DataFrame, key: list[str] = POINT,
                        time_col: str = "event_timestamp") -> DataFrame:
    """Per distinct point key: scene_id and dominant_land_cover ('no_image' / 'no_data' sentinels)."""
    chosen = scene_for_points(points, scenes, key, time_col)
    means = zonal_means(chosen.filter(F.col("scene_id").isNotNull()), pixels)
    j = chosen.join(means, ["scene_id", "west", "south", "east", "north"], "left")
    return j.select(*key, "scene_id", land_cover_class(F.col("scene_id"), {c: F.col(c) for c in CLASS_NAMES})
                    .alias("dominant_land_cover"))


def enrich_land_cover(rows: DataFrame, scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Add dominant_land_cover by (latitude, longitude, event_timestamp); keeps every row once."""
    cover = dominant_land_cover(rows.select(*POINT), scenes, pixels).select(*POINT, "dominant_land_cover")
    return rows.join(cover, POINT, "left")


def label_at_points(
    points: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    key: list[str],
    time_col: str,
    since: dt.datetime = LABEL_SINCE,
) -> DataFrame:
    """Per point key with a qualifying scene: scene_id, label_id and its class name.

    A scene qualifies when west <= lon < east, south <= lat < north and its start is
    in [since, start of the day of ``time_col``). The newest wins, then the lowest id. The label
    is the most frequent non-null label of pixels whose half-open extent holds the point.
    """
    keyed = points.select(*dict.fromkeys([*key, *PLACE]), F.to_date(time_col).alias("_day")).distinct()
    days = keyed.select(*PLACE, "_day").distinct()
    places = days.select(*PLACE).distinct().select(
        *PLACE, F.col("longitude").alias("west"), F.col("latitude").alias("south"), F.col("longitude").alias("east"),
        F.col("latitude").alias("north"))
    inside = ((F.col("s_west") <= F.col("longitude")) & (F.col("longitude") < F.col("s_east"))
              & (F.col("s_south") <= F.col("latitude")) & (F.col("latitude") < F.col("s_north")))
    timelines = scene_timelines(places, scenes.where(F.col("start_time") >= F.lit(since)), inside)
    # One search for each distinct place and day, and one look at the pixels for each distinct place and scene.
    before = newest_scene(lambda start: start < F.col("_day").cast("timestamp_ntz"))
    chosen = days.join(timelines, PLACE).select(*PLACE, "_day", before.alias("scene_id"))
    chosen = chosen.where("scene_id IS NOT NULL")
    spots = chosen.select(*PLACE, "scene_id").distinct().join(scenes.select("scene_id", "pixel_deg"), "scene_id")
    # Pixels whose centre c satisfies p - d/2 < c <= p + d/2 hold the point.
    half = F.col("pixel_deg") / 2
    probes = spots.withColumn(
        "_c", F.explode(covering_cells(F.col("longitude") - half, F.col("latitude") - half,
                                       F.col("longitude") + half, F.col("latitude") + half, PIXEL_CELL_DEG))
    ).select("*", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).drop("_c")
    px = _pixels_in_cells(pixels, PIXEL_CELL_DEG, ["label"])
    jp = probes.join(px, ["scene_id", "cx", "cy"]).filter(
        (F.col("p_lon") - half <= F.col("longitude")) & (F.col("longitude") < F.col("p_lon") + half)
        & (F.col("p_lat") - half <= F.col("latitude")) & (F.col("latitude") < F.col("p_lat") + half)
    )
    modes = jp.groupBy(*PLACE, "scene_id").agg(F.mode("label", True).alias("label_id"))
    found = chosen.join(modes, [*PLACE, "scene_id"], "left")
    out = keyed.join(found, [*PLACE, "_day"])
    return out.select(*key, "scene_id", F.col("label_id").cast("int").alias("label_id"),
                      label_name_safe(F.col("label_id")).alias("dominant_land_cover"))


def scene_classes_for_places(places: DataFrame, scenes: DataFrame, pixels: DataFrame, key: list[str],
                             buffer_m: float = BUFFER_M) -> DataFrame:
    """Every (place, scene) whose closed footprint overlaps the place's box, with the
    scene's class over that box and whether any pixel in it has a non-null band."""
    pts = with_box(places.select(*key, "latitude", "longitude"), buffer_m)
    probes = pts.withColumn(
        "_c", F.explode(covering_cells(F.col("west"), F.col("south"), F.col("east"), F.col("north"), SCENE_CELL_DEG))
    ).select("*", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).drop("_c")
    sc = _scene_cells(scenes, SCENE_CELL_DEG)
    pairs = probes.join(sc, ["cx", "cy"]).filter(
        (F.col("west") <= F.col("s_east")) & (F.col("east") >= F.col("s_west"))
        & (F.col("south") <= F.col("s_north")) & (F.col("north") >= F.col("s_south"))
    ).select(*key, "scene_id", "start_time", "west", "south", "east", "north").distinct()
    means = zonal_means(pairs, pixels)
    j = pairs.join(means, ["scene_id", "west", "south", "east", "north"], "left")
    any_value = F.greatest(*[F.col(c).isNotNull() for c in CLASS_NAMES])
    return j.select(*key, "scene_id", "start_time", any_value.alias("has_value"),
                    land_cover_class(F.col("scene_id"), {c: F.col(c) for c in CLASS_NAMES}).alias("land_cover"))


def monthly_composite(scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """One land-cover map a month from all of its scenes, so that a patch masked in one is filled from another.

    Per month and pixel centre: how many scenes have a pixel there, how many of them an unmasked one, and the class with
    the highest mean probability over all unmasked values ('no_data' if there are none).
    """
    month = scenes.select("scene_id", F.trunc(F.to_date("start_time"), "month").alias("month"))
    clear = F.greatest(*[F.col(c).isNotNull() for c in CLASS_NAMES])
    # All pixels of a place come together first. Grouping them before that would fill each task's memory with groups of one.
    found = pixels.join(month, "scene_id").repartition("latitude", "longitude")
    by_scene = found.groupBy("month", "latitude", "longitude", "scene_id").agg(
        F.max(clear).alias("clear"), *[F.sum(c).alias(c) for c in CLASS_NAMES], *[F.count(c).alias(f"n_{c}") for c in CLASS_NAMES])
    found = by_scene.groupBy("month", "latitude", "longitude").agg(
        F.count("*").alias("n_scenes"), F.count_if("clear").alias("n_clear"),
        *[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(c) for c in CLASS_NAMES])
    dominant = F.coalesce(dominant_class({c: F.col(c) for c in CLASS_NAMES}), F.lit(NO_DATA))
    return found.select("month", "latitude", "longitude", "n_scenes", "n_clear", dominant.alias("dominant_land_cover"))
