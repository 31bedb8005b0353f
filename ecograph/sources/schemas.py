"""Declared schemas of the raw input tables and of the two stored graph tables.

Every reader uses these schemas; nothing is inferred at load time.
"""

from pyspark.sql import types as T

NEWS_INDEX = T.StructType([
    T.StructField("GKGRECORDID", T.StringType()),
    T.StructField("DocumentIdentifier", T.StringType()),
    T.StructField("Date", T.LongType()),
    T.StructField("Themes", T.StringType()),
    T.StructField("Locations", T.StringType()),
])

CRAWL = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

REPLIES = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("gkg_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("feature_class", T.StringType()),
    T.StructField("admin1", T.StringType()),
    T.StructField("population", T.LongType()),
])

LON_LAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

NPP_TILES = T.StructType([
    T.StructField("tile_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("npp", T.LongType()),
    T.StructField("geography_polygon", T.ArrayType(T.ArrayType(LON_LAT))),
])

OCCURRENCES = T.StructType([
    T.StructField("gbifid", T.LongType()),
    T.StructField("datasetkey", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("decimallatitude", T.DoubleType()),
    T.StructField("decimallongitude", T.DoubleType()),
    T.StructField("coordinateuncertaintyinmeters", T.DoubleType()),
    T.StructField("eventdate", T.DateType()),
    T.StructField("countrycode", T.StringType()),
    T.StructField("basisofrecord", T.StringType()),
    T.StructField("individualcount", T.IntegerType()),
])

SCENES = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("pixel_deg", T.DoubleType()),
])

# Land-cover class names, in the order of the label values 0-8.
CLASS_NAMES = [
    "water", "trees", "grass", "flooded_vegetation", "crops",
    "shrub_and_scrub", "built", "bare", "snow_and_ice",
]

PIXELS = T.StructType(
    [
        T.StructField("scene_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in CLASS_NAMES]
)

RAW_TABLES = {
    "news_index": NEWS_INDEX,
    "crawl": CRAWL,
    "replies": REPLIES,
    "gazetteer": GAZETTEER,
    "npp_tiles": NPP_TILES,
    "occurrences": OCCURRENCES,
    "scenes": SCENES,
    "pixels": PIXELS,
}

# The twelve graph columns shared by kg_enriched and kg_embedded, in stored order.
GRAPH_COLUMNS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("subject_entity", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("object_entity", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("net_primary_production", T.DoubleType()),
    T.StructField("dominant_land_cover", T.StringType()),
    T.StructField("gbif_species_richness", T.LongType()),
])

# kg_enriched keeps the provenance and typing fields of each triple after the graph columns.
KG_ENRICHED = T.StructType(
    list(GRAPH_COLUMNS.fields)
    + [
        T.StructField("article_id", T.StringType()),
        T.StructField("subject_type", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("location_context", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

KG_EMBEDDED = T.StructType(
    list(GRAPH_COLUMNS.fields)
    + [
        T.StructField("subject_embedding", T.ArrayType(T.DoubleType())),
        T.StructField("object_embedding", T.ArrayType(T.DoubleType())),
    ]
)

REJECTS = T.StructType([
    T.StructField("gkg_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("call_id", T.LongType()),
])
