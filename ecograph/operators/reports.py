"""Reports over the graph and over the raw tables: filters, group-bys and top-k lists."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.functions.text import is_http_url, url_host, url_key
from ecograph.operators.ecology import NPP_SCALE
from ecograph.functions.geo import ring_bounds

# ---------------------------------------------------------------- graph reports


def low_npp_events(g: DataFrame, threshold: float = 0.2) -> DataFrame:
    return g.filter(F.col("net_primary_production") < F.lit(threshold)).select(
        "event_id", "subject_entity", "relationship", "object_entity", "country_code", "net_primary_production")


def topic_match(terms: list[str]) -> F.Column:
    fields = [F.lower(F.col(c)) for c in ("subject_entity", "relationship", "object_entity")]
    conds = [F.coalesce(f.contains(t.lower()), F.lit(False)) for f in fields for t in terms]
    return functools.reduce(lambda a, b: a | b, conds)


def avg_richness_by_topic(g: DataFrame, terms: list[str] | None = None) -> DataFrame:
    terms = ["pollut"] if terms is None else terms
    m = g.filter(topic_match(terms))
    return m.agg(F.count(F.lit(1)).alias("n_events"), F.avg("gbif_species_richness").alias("avg_richness"))


def events_by_land_cover(g: DataFrame, land_cover: str = "crops") -> DataFrame:
    return g.filter(F.col("dominant_land_cover") == F.lit(land_cover)).select(
        "event_id", "subject_entity", "relationship", "object_entity", "publish_date", "dominant_land_cover")


def events_per_country(g: DataFrame) -> DataFrame:
    return g.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_events"))


def richness_by_country(g: DataFrame) -> DataFrame:
    return g.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("gbif_species_richness").alias("avg_richness"),
        F.max("gbif_species_richness").alias("max_richness"),
        F.count(F.when(F.col("gbif_species_richness") == 0, F.lit(1))).alias("n_zero"),
    )


def npp_by_land_cover(g: DataFrame) -> DataFrame:
    return g.groupBy("dominant_land_cover").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("net_primary_production").alias("avg_npp"),
        F.avg("gbif_species_richness").alias("avg_richness"),
    )


def event_hotspots(g: DataFrame) -> DataFrame:
    key = ["latitude", "longitude", "country_code"]
    base = g.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("article_id").alias("n_articles"),
        F.max("gbif_species_richness").alias("max_richness"),
    )
    rel = g.filter(F.col("relationship").isNotNull()).groupBy(*key, "relationship").agg(F.count(F.lit(1)).alias("n"))
    # most frequent, then code-point smallest: the minimum of (-count, text)
    top = rel.groupBy(*key).agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("relationship").alias("r"))).alias("_m"))
    return base.join(top.select(*key, F.col("_m.r").alias("top_relationship")), key, "left")


def entity_cooccurrence(g: DataFrame) -> DataFrame:
    return g.groupBy("subject_entity", "relationship", "object_entity").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("article_id").alias("n_articles"),
        F.count_distinct("country_code").alias("n_countries"),
    )


def top_entities_per_country(g: DataFrame, k: int = 5) -> DataFrame:
    c = g.filter(F.col("subject_entity").isNotNull()).groupBy("country_code", "subject_entity").agg(
        F.count(F.lit(1)).alias("n_events"))
    w = Window.partitionBy("country_code").orderBy(F.col("n_events").desc(), F.col("subject_entity").asc())
    return c.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "country_code", "rank", "subject_entity", "n_events")


def approx_distinct_entities_by_country(g: DataFrame) -> DataFrame:
    ents = g.select("country_code", F.explode(F.array("subject_entity", "object_entity")).alias("e"))
    n_ent = ents.groupBy("country_code").agg(F.approx_count_distinct("e", 0.01).alias("n_entities"))
    n_ev = g.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_events"))
    return n_ev.join(n_ent, "country_code", "left").select(
        "country_code", "n_events", F.coalesce("n_entities", F.lit(0)).cast("long").alias("n_entities"))


# ---------------------------------------------------------------- news and crawl reports


def source_domain_counts(news: DataFrame, env_test: F.Column) -> DataFrame:
    d = news.dropDuplicates(["GKGRECORDID"]).filter(is_http_url(F.col("DocumentIdentifier")))
    d = d.withColumn("host", url_host(F.col("DocumentIdentifier"))).withColumn("env", env_test)
    return d.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("env"), F.lit(1))).alias("n_env"),
        F.count_distinct(url_key(F.col("DocumentIdentifier"))).alias("n_urls"),
    )


def news_duplicate_urls(news: DataFrame) -> DataFrame:
    d = news.dropDuplicates(["GKGRECORDID"]).filter(F.col("DocumentIdentifier").isNotNull())
    d = d.withColumn("url", url_key(F.col("DocumentIdentifier")))
    agg = d.groupBy("url").agg(
        F.count_distinct("GKGRECORDID").alias("n_ids"), F.min("GKGRECORDID").alias("first_id"),
        F.max("GKGRECORDID").alias("last_id"))
    return agg.filter(F.col("n_ids") >= 2)


def crawl_status_summary(crawl: DataFrame) -> DataFrame:
    c = crawl.withColumn("host", url_host(F.col("url")))
    return c.groupBy("host", "http_status").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("url").alias("n_urls"))


# ---------------------------------------------------------------- occurrence reports


def coord_ok(lat: F.Column, lon: F.Column) -> F.Column:
    ok = (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
          & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0) & (lon == 0)))
    return F.coalesce(ok, F.lit(False))


def occurrence_dedup(occ: DataFrame, keep_columns: bool = False) -> DataFrame:
    """One row per gbifid with coord_ok, the sighting id and the number of copies
    (and all record columns when ``keep_columns``)."""
    d = occ.dropDuplicates(["gbifid"]).withColumn(
        "coord_ok", coord_ok(F.col("decimallatitude"), F.col("decimallongitude")))
    key = ["species", "decimallatitude", "decimallongitude", "eventdate"]
    has_key = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    sight = d.filter(has_key).groupBy(*key).agg(
        F.min("gbifid").alias("sighting_id"), F.count_distinct("gbifid").alias("n_copies"))
    j = d.join(sight, key, "left").withColumn("n_copies", F.coalesce("n_copies", F.lit(1)).cast("long"))
    if keep_columns:
        return j
    return j.select("gbifid", "coord_ok", "sighting_id", "n_copies")


def occurrence_density_grid(occ: DataFrame) -> DataFrame:
    d = occ.dropDuplicates(["gbifid"]).filter(
        F.col("decimallatitude").isNotNull() & F.col("decimallongitude").isNotNull())
    d = d.withColumn("cell_lat", F.floor(F.col("decimallatitude") * 100).cast("int")).withColumn(
        "cell_lon", F.floor(F.col("decimallongitude") * 100).cast("int"))
    return d.groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("gbifid").alias("n_records"), F.count_distinct("species").alias("n_species"),
        F.count_distinct("datasetkey").alias("n_datasets"))


def species_first_last_seen(occ: DataFrame) -> DataFrame:
    d = occ.dropDuplicates(["gbifid"]).filter(F.col("species").isNotNull())
    return d.groupBy("species").agg(
        F.min("eventdate").alias("first_seen"), F.max("eventdate").alias("last_seen"),
        F.count_distinct("gbifid").alias("n_records"), F.count_distinct("countrycode").alias("n_countries"))


def approx_top_species(occ: DataFrame, k: int = 50) -> DataFrame:
    """Most recorded species (all rows, repeats included); map-side partial counts keep hot species cheap."""
    c = occ.filter(F.col("species").isNotNull()).groupBy("species").agg(F.count(F.lit(1)).alias("n_records"))
    return c.orderBy(F.col("n_records").desc(), F.col("species").asc()).limit(k)


def species_hotspots(richness: DataFrame, gazetteer: DataFrame, k: int = 20) -> DataFrame:
    top = richness.orderBy(F.col("gbif_species_richness").desc(), F.col("place_id").asc()).limit(k)
    w = Window.orderBy(F.col("gbif_species_richness").desc(), F.col("place_id").asc())
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(gazetteer.select("place_id", "name", "country_code"), "place_id", "left").select(
        "rank", "place_id", "name", "country_code", "gbif_species_richness")


# ---------------------------------------------------------------- scene and tile reports


def scene_cloud_share(scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    from ecograph.sources.schemas import CLASS_NAMES
    masked = functools.reduce(lambda a, b: a & b, [F.col(c).isNull() for c in ["label"] + CLASS_NAMES])
    agg = pixels.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.count(F.when(masked, F.lit(1))).alias("n_masked"))
    j = scenes.select("scene_id", "start_time").join(agg, "scene_id", "left")
    n = F.coalesce("n_pixels", F.lit(0)).cast("long")
    return j.select("scene_id", "start_time", n.alias("n_pixels"),
                    F.coalesce("n_masked", F.lit(0)).cast("long").alias("n_masked"),
                    F.when(n > 0, F.col("n_masked") / n).alias("masked_share"))


def scene_revisit_gaps(scenes: DataFrame) -> DataFrame:
    fp = ["west", "south", "east", "north"]
    w = Window.partitionBy(*fp).orderBy("start_time", "scene_id")
    s = scenes.withColumn("_prev", F.lag("start_time").over(w)).withColumn(
        "_gap", (F.unix_micros(F.col("start_time").cast("timestamp")) - F.unix_micros(F.col("_prev").cast("timestamp")))
        / F.lit(86_400_000_000.0))
    return s.groupBy(*fp).agg(
        F.count(F.lit(1)).alias("n_scenes"), F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"), F.coalesce(F.max("_gap"), F.lit(0.0)).alias("max_gap_days"))


def npp_yearly_change(tiles: DataFrame) -> DataFrame:
    b = ring_bounds(F.col("geography_polygon")[0])
    t = tiles.select(*[v.alias(k) for k, v in b.items()], "year", "tile_id", "npp")
    cell = ["west", "south", "east", "north"]
    per = t.groupBy(*cell, "year").agg(F.min(F.struct("tile_id", "npp")).alias("_t")).select(
        *cell, "year", (F.col("_t.npp") * F.lit(NPP_SCALE)).alias("npp"))
    cur = per.select(*cell, "year", F.col("npp").alias("npp_curr"))
    prev = per.select(*cell, (F.col("year") + 1).alias("year"), F.col("npp").alias("npp_prev"))
    j = cur.join(prev, cell + ["year"])
    return j.select(*cell, "year", "npp_prev", "npp_curr", (F.col("npp_curr") - F.col("npp_prev")).alias("change"))


def npp_quantiles_by_country(npp_places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    j = npp_places.filter(F.col("net_primary_production").isNotNull()).join(
        gazetteer.select("place_id", "country_code"), "place_id")
    q = F.percentile_approx("net_primary_production", [0.25, 0.5, 0.75], 10000)
    agg = j.groupBy("country_code", "year").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select("country_code", "year", "n_values", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def graph_sql(graph: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the graph, which the text names ``{kg_embedded}``.

    Values come in through ``args`` as ``:name`` markers and are bound, never pasted into the text.
    """
    return graph.sparkSession.sql(sql, args=args or {}, kg_embedded=graph)
