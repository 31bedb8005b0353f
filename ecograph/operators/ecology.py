"""Ecological enrichment: vegetation productivity (NPP) and species richness at points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.operators.spatial import containing_tile, species_count_near_places, species_richness

# Raw NPP values are kg C per square metre per year times 10,000.
NPP_SCALE = 1e-4
RADIUS_M = 1000.0
YEARS = (2022, 2023, 2024)


def scaled_npp(npp_col) -> F.Column:
    return npp_col * F.lit(NPP_SCALE)


def npp_at_points(points: DataFrame, tiles: DataFrame, key: list[str]) -> DataFrame:
    """Per (key, year) of ``points`` (which carry latitude, longitude, year): tile_id and
    net_primary_production of the lowest-id containing tile, nulls when none."""
    pts = points.select(*dict.fromkeys(key + ["year", "latitude", "longitude"])).distinct()
    hits = containing_tile(pts, tiles, key)
    return pts.join(hits, key + ["year"], "left").select(
        *dict.fromkeys(key + ["year"]), "tile_id", scaled_npp(F.col("npp")).alias("net_primary_production")
    )


def npp_at_places(gazetteer: DataFrame, tiles: DataFrame, years=YEARS) -> DataFrame:
    places = gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", "latitude", "longitude"
    )
    pts = places.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    return npp_at_points(pts, tiles, ["place_id"]).select("place_id", "year", "tile_id", "net_primary_production")


def species_richness_at_places(gazetteer: DataFrame, occurrences: DataFrame, radius_m: float = RADIUS_M,
                               approximate: bool = False) -> DataFrame:
    places = gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", "latitude", "longitude"
    )
    return species_richness(places, occurrences, ["place_id"], radius_m, approximate)


def with_productivity(triples: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add net_primary_production of the tile that contains the point in the event's year.

    Computed once for each distinct point and year and joined back on both, so no triple is added or dropped.
    """
    t = triples.withColumn("year", F.year("event_timestamp"))
    npp = npp_at_points(t.select("latitude", "longitude", "year").distinct(), tiles, ["latitude", "longitude"]).select(
        "latitude", "longitude", "year", "net_primary_production")
    return t.join(npp, ["latitude", "longitude", "year"], "left").drop("year")


def with_richness(triples: DataFrame, occurrences: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Add gbif_species_richness, the distinct species within the radius of the point, 0 when none.

    Computed once for each distinct point and joined back on it, so no triple is added or dropped.
    """
    rich = species_count_near_places(triples, occurrences, radius_m)
    return triples.join(rich, ["latitude", "longitude"], "left").withColumn(
        "gbif_species_richness", F.coalesce(F.col("n_species"), F.lit(0)).cast("long")).drop("n_species")


def enrich_ecology(triples: DataFrame, tiles: DataFrame, occurrences: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Add both measures of the surroundings."""
    return with_richness(with_productivity(triples, tiles), occurrences, radius_m)
