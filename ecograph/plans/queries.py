"""Named queries over a folder of raw tables.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a DataFrame. Jobs that write tables (build, embed, merge)
work in a fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecograph.functions.embedding import hashed_embedding
from ecograph.functions.text import normalize_entity
from ecograph.operators import crawl, ecology, extraction, graph, incidents, landcover, models, news, reports, vector_index, vectors
from ecograph.plans import build as build_plan
from ecograph.plans import updates
from ecograph.session import new_run_dir
from ecograph.sources.schemas import KG_ENRICHED
from ecograph.sources.store import GraphStore
from ecograph.sources.tables import Tables

# Time of the land-cover snapshot at places.
SNAPSHOT_AT = dt.datetime(2024, 6, 15, 0, 0)

GRAPH_OUT = [f.name for f in KG_ENRICHED.fields if f.name != "load_timestamp"]


def _t(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


# ------------------------------------------------------------------ news


def parse_compact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's 14-digit Date as timestamp and date, with a validity flag."""
    return news.parse_compact_time(_t(spark, data_dir).news_index)


def select_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build job's first step with its default parameters."""
    return build_plan.selected_articles(_t(spark, data_dir))


def ingest_news_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw index, quarantine bad rows, drop copies and overwrite a clean news table."""
    run = new_run_dir(spark, "ingest-news")
    good, bad = news.split_valid(_t(spark, data_dir).news_index)
    bad.write.mode("overwrite").parquet(f"{run}/news_quarantine")
    clean = news.clean_news(good)
    clean.write.mode("overwrite").parquet(f"{run}/news_clean")
    return spark.read.parquet(f"{run}/news_clean")


def theme_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per day and theme."""
    return news.theme_daily_counts(_t(spark, data_dir).news_index)


def source_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, environmental records and distinct URLs per source host."""
    env = news.theme_match(F.col("Themes"), news.DEFAULT_THEMES)
    return reports.source_domain_counts(_t(spark, data_dir).news_index, env)


def news_duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs reported under more than one record id."""
    return reports.news_duplicate_urls(_t(spark, data_dir).news_index)


# ------------------------------------------------------------------ crawl and replies


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of the latest successful crawl of each URL."""
    return crawl.page_text(_t(spark, data_dir).crawl)


def crawl_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and distinct URLs per host and HTTP status."""
    return reports.crawl_status_summary(_t(spark, data_dir).crawl)


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per triple of each article's chosen reply."""
    return extraction.parse_replies(_t(spark, data_dir).replies)


def reply_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction quarantine: articles whose calls failed or whose reply is unusable."""
    return extraction.reply_rejects(_t(spark, data_dir).replies)


def ground_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed triples with coordinates and country filled from the gazetteer."""
    t = _t(spark, data_dir)
    g = extraction.ground_locations(extraction.parse_replies(t.replies), t.gazetteer)
    return g.select("gkg_id", "triple_pos", "place_id", "latitude", "longitude", "country_code", "location_context")


def extract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean grounded triples with provenance for crawled articles; faulty replies are quarantined."""
    return build_plan.extract_graph(_t(spark, data_dir), GraphStore(spark, new_run_dir(spark, "extract")))


def entity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized entities with subject/object counts."""
    return extraction.entity_vocabulary(extraction.parse_replies(_t(spark, data_dir).replies))


def reply_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call failures, empty and unusable replies per UTC day and model."""
    from ecograph.functions.replies import reply_status

    r = _t(spark, data_dir).replies.dropDuplicates(["call_id"])
    status = F.when(F.col("reply").isNotNull(), reply_status(F.col("reply")))
    r = r.withColumn("_status", status).withColumn(
        "request_date", F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int")))
    agg = r.groupBy("request_date", "model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("n_errors"),
        F.count(F.when(F.col("_status") == "empty", F.lit(1))).alias("n_empty"),
        F.count(F.when(F.col("error").isNull() & ~F.coalesce(F.col("_status").isin("ok", "empty"), F.lit(False)),
                       F.lit(1))).alias("n_invalid"),
    )
    return agg.withColumn("error_rate", F.col("n_errors") / F.col("n_calls"))


def triples_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of parsed and grounded triple counts per article with a chosen reply."""
    t = _t(spark, data_dir)
    chosen = extraction.chosen_replies(t.replies).select("gkg_id")
    parsed = extraction.parse_replies(t.replies).groupBy("gkg_id").agg(F.count(F.lit(1)).alias("n_parsed"))
    grounded = build_plan.extracted_triples(t, None).groupBy(F.col("article_id").alias("gkg_id")).agg(
        F.count(F.lit(1)).alias("n_grounded"))
    j = chosen.join(parsed, "gkg_id", "left").join(grounded, "gkg_id", "left")
    j = j.select(F.coalesce("n_parsed", F.lit(0)).cast("long").alias("n_parsed"),
                 F.coalesce("n_grounded", F.lit(0)).cast("long").alias("n_grounded"))
    return j.groupBy("n_parsed", "n_grounded").agg(F.count(F.lit(1)).alias("n_articles"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: selected articles, with a page, with enough text, with a reply, and their triples."""
    t = _t(spark, data_dir)
    arts = build_plan.selected_articles(t, build_plan.DEFAULT_AS_OF, build_plan.FULL_DAYS_AGO, limit=None)
    pages = crawl.page_text(t.crawl).select("url", "n_chars")
    chosen = extraction.chosen_replies(t.replies).select("gkg_id", F.lit(True).alias("has_reply"))
    ntrip = extraction.parse_replies(t.replies).groupBy("gkg_id").agg(F.count(F.lit(1)).alias("n_trip"))
    a = arts.join(pages, "url", "left").join(chosen, "gkg_id", "left").join(ntrip, "gkg_id", "left")
    has_page = F.col("n_chars").isNotNull()
    has_text = has_page & (F.col("n_chars") >= 100)
    has_reply = has_text & F.coalesce(F.col("has_reply"), F.lit(False))
    return a.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.count(F.when(has_page, F.lit(1))).alias("n_page"),
        F.count(F.when(has_text, F.lit(1))).alias("n_text"),
        F.count(F.when(has_reply, F.lit(1))).alias("n_reply"),
        F.coalesce(F.sum(F.when(has_reply, F.coalesce("n_trip", F.lit(0)))), F.lit(0)).cast("long").alias("n_triples"),
    )


# ------------------------------------------------------------------ ecology


def species_richness_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species within 1,000 m of every gazetteer place."""
    t = _t(spark, data_dir)
    return ecology.species_richness_at_places(t.gazetteer, t.occurrences)


def approx_species_richness_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct species within 1,000 m of every place (HyperLogLog++ per place)."""
    t = _t(spark, data_dir)
    return ecology.species_richness_at_places(t.gazetteer, t.occurrences, approximate=True).select(
        "place_id", "gbif_species_richness")


def species_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty places with the most species within 1,000 m."""
    t = _t(spark, data_dir)
    return reports.species_hotspots(ecology.species_richness_at_places(t.gazetteer, t.occurrences), t.gazetteer)


def npp_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Productivity of the containing tile for every place and year 2022-2024."""
    t = _t(spark, data_dir)
    return ecology.npp_at_places(t.gazetteer, t.npp_tiles)


def approx_npp_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate productivity quartiles at places per country and year."""
    t = _t(spark, data_dir)
    return reports.npp_quantiles_by_country(ecology.npp_at_places(t.gazetteer, t.npp_tiles), t.gazetteer)


def npp_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year productivity change per tile cell."""
    return reports.npp_yearly_change(_t(spark, data_dir).npp_tiles)


def enrich_ecology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grounded triples with productivity and species richness."""
    t = _t(spark, data_dir)
    e = ecology.enrich_ecology(build_plan.extracted_triples(t, None), t.npp_tiles, t.occurrences)
    return e.select("article_id", "triple_pos", "latitude", "longitude", "event_timestamp",
                    "net_primary_production", "gbif_species_richness")


def occurrence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences once per gbifid with coordinate check and sighting groups; writes clean and quarantine tables."""
    run = new_run_dir(spark, "occurrences")
    occ = _t(spark, data_dir).occurrences
    rows = reports.occurrence_dedup(occ, keep_columns=True).checkpoint(eager=True)
    rows.filter("coord_ok").drop("coord_ok", "sighting_id", "n_copies").write.mode("overwrite").parquet(
        f"{run}/occurrences_clean")
    rows.filter(~F.col("coord_ok")).write.mode("overwrite").parquet(f"{run}/occurrences_quarantine")
    return rows.select("gbifid", "coord_ok", "sighting_id", "n_copies")


def occurrence_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, species and datasets per 0.01-degree cell."""
    return reports.occurrence_density_grid(_t(spark, data_dir).occurrences)


def species_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last record date, records and countries per species."""
    return reports.species_first_last_seen(_t(spark, data_dir).occurrences)


def approx_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recorded species."""
    return reports.approx_top_species(_t(spark, data_dir).occurrences)


# ------------------------------------------------------------------ land cover


def scene_for_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest scene overlapping each event point's 500 m box in its window."""
    t = _t(spark, data_dir)
    return landcover.scene_for_points(build_plan.extracted_triples(t, None), t.scenes)


def zonal_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine class means over the chosen scene's pixels in each event point's box."""
    t = _t(spark, data_dir)
    chosen = landcover.scene_for_points(build_plan.extracted_triples(t, None), t.scenes)
    return landcover.zonal_class_means(chosen, t.pixels)


def enrich_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant land cover around each triple's place and time."""
    t = _t(spark, data_dir)
    return landcover.enrich_land_cover(build_plan.extracted_triples(t, None), t.scenes, t.pixels).select("article_id", "triple_pos", "dominant_land_cover")


def land_cover_at_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of the pixel under each event point in the newest scene before the event's day."""
    t = _t(spark, data_dir)
    pts = build_plan.extracted_triples(t, None).select(*landcover.POINT)
    out = landcover.label_at_points(pts, t.scenes, t.pixels, landcover.POINT, "event_timestamp")
    return out.select(*landcover.POINT, "scene_id", "label_id", "dominant_land_cover")


def _places_at(t: Tables, at: dt.datetime) -> DataFrame:
    return t.gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", "latitude", "longitude", F.lit(at).cast("timestamp_ntz").alias("at"))


def land_cover_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant land cover around every place at 2024-06-15 00:00."""
    t = _t(spark, data_dir)
    out = landcover.dominant_land_cover(_places_at(t, SNAPSHOT_AT), t.scenes, t.pixels, ["place_id"], "at")
    return out.select("place_id", "scene_id", "dominant_land_cover")


def pixel_label_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label under every place in the newest scene before 2024-06-15."""
    t = _t(spark, data_dir)
    out = landcover.label_at_points(_places_at(t, SNAPSHOT_AT), t.scenes, t.pixels, ["place_id"], "at")
    return out.select("place_id", "scene_id", "label_id", "dominant_land_cover")


def land_cover_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose class differs between the earliest and latest usable scene covering them."""
    t = _t(spark, data_dir)
    places = t.gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sc = landcover.scene_classes_for_places(places, t.scenes, t.pixels, ["place_id"]).filter("has_value")
    first = sc.groupBy("place_id").agg(F.min(F.struct("start_time", "scene_id", "land_cover")).alias("f"),
                                        F.count(F.lit(1)).alias("n"))
    last = sc.groupBy("place_id").agg(
        F.max_by(F.struct("scene_id", "land_cover"), F.struct(F.col("start_time"), (-F.col("scene_id")).alias("ni")))
        .alias("l"))
    j = first.join(last, "place_id").filter((F.col("n") >= 2) & (F.col("f.land_cover") != F.col("l.land_cover")))
    return j.select("place_id", F.col("f.scene_id").alias("first_scene"), F.col("f.land_cover").alias("first_class"),
                    F.col("l.scene_id").alias("last_scene"), F.col("l.land_cover").alias("last_class"))


def land_cover_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly land-cover map from all scenes of a month together."""
    t = _t(spark, data_dir)
    return landcover.monthly_composite(t.scenes, t.pixels)


def scene_cloud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked-pixel share per scene."""
    t = _t(spark, data_dir)
    return reports.scene_cloud_share(t.scenes, t.pixels)


def scene_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest gap between successive scenes of each footprint."""
    return reports.scene_revisit_gaps(_t(spark, data_dir).scenes)


# ------------------------------------------------------------------ build, embed, merge


def build_enriched_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build job with default parameters into a fresh graph store; rows appended."""
    store = GraphStore(spark, new_run_dir(spark, "build"))
    return build_plan.build_enriched_graph(spark, _t(spark, data_dir), store).appended


def build_full_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The at-scale build: every qualifying record, stored in a fresh kg_enriched."""
    store = GraphStore(spark, new_run_dir(spark, "full"))
    build_plan.build_enriched_graph(spark, _t(spark, data_dir), store, days_ago=build_plan.FULL_DAYS_AGO, limit=None)
    return store.enriched().select(*GRAPH_OUT)


def generate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model's reply to every part of each selected article that has a page of at least 100 characters."""
    t = _t(spark, data_dir)
    articles = build_plan.selected_articles(t, days_ago=build_plan.FULL_DAYS_AGO, limit=None)
    pages = build_plan.pages_of(t.crawl, articles).select("url", "text")
    return models.generate_replies(models.build_prompts(articles.join(pages, "url")), models.lexicon_extractor_factory())


def build_graph_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full build with a model reading the articles as part of the job, here the stand-in."""
    store = GraphStore(spark, new_run_dir(spark, "live"))
    build_plan.build_enriched_graph(spark, _t(spark, data_dir), store, days_ago=build_plan.FULL_DAYS_AGO, limit=None,
                                    model=models.lexicon_extractor_factory())
    return store.enriched().select(*GRAPH_OUT)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per stage of one default build run on an empty graph."""
    store = GraphStore(spark, new_run_dir(spark, "stages"))
    return build_plan.build_enriched_graph(spark, _t(spark, data_dir), store).counts.select("stage", "n_rows")


def resume_build_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A build that stops after part of its batches, then is run again to completion."""
    store = GraphStore(spark, new_run_dir(spark, "resume"))
    t = _t(spark, data_dir)
    build_plan.build_enriched_graph(spark, t, store, batches=4, max_batches=2)
    build_plan.build_enriched_graph(spark, t, store, batches=4)
    return store.enriched().select("event_id", "article_id", "subject_entity", "relationship", "object_entity",
                                   "dominant_land_cover")


def upsert_graph_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full graph into a default build's kg_enriched by event_id."""
    store = GraphStore(spark, new_run_dir(spark, "merge"))
    t = _t(spark, data_dir)
    build_plan.build_enriched_graph(spark, t, store)
    batch = build_plan.full_graph(t).withColumn("load_timestamp", F.current_timestamp())
    # Stored first, so that checking it and merging it see the same rows.
    store.enriched_table.merge(batch.checkpoint(), "event_id")
    return store.enriched().select("event_id", "article_id", "subject_entity", "relationship", "object_entity",
                         "net_primary_production", "dominant_land_cover", "gbif_species_richness")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in embeddings of the distinct normalized entities of parsed replies."""
    p = extraction.parse_replies(_t(spark, data_dir).replies)
    texts = p.select(normalize_entity(F.col("subject_entity")).alias("text")).unionByName(
        p.select(normalize_entity(F.col("object_entity")).alias("text")))
    return texts.filter(F.col("text").isNotNull()).distinct().withColumn("embedding", hashed_embedding(F.col("text")))


def embed_entities_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity embeddings through the model path (batched mapInPandas), here with the Python stand-in model."""
    g = _full(spark, data_dir)
    texts = g.select(F.col("subject_entity").alias("text")).unionByName(g.select(F.col("object_entity").alias("text")))
    return models.embed_with_model(texts.filter(F.col("text").isNotNull()).distinct(), "text",
                                   models.hashed_embedder_factory())


# Questions that users of the graph ask, by column values and by meaning, with the values bound to each.
QUESTIONS = [
    ("""SELECT event_id
        FROM (SELECT event_id, greatest(cosine_similarity(subject_embedding, embed_text(:question)),
                                        cosine_similarity(object_embedding, embed_text(:question))) AS score
              FROM kg_embedded)
        WHERE score IS NOT NULL
        ORDER BY round(score, 6) DESC, event_id
        LIMIT 10""", {"question": "illegal logging or deforestation"}),
    ("SELECT event_id FROM kg_embedded WHERE net_primary_production < :below", {"below": 0.2}),
    ("""SELECT count(*), avg(gbif_species_richness)
        FROM kg_embedded
        WHERE contains(lower(subject_entity), :topic) OR contains(lower(relationship), :topic)
           OR contains(lower(object_entity), :topic)""", {"topic": "pollut"}),
    ("SELECT event_id FROM kg_embedded WHERE dominant_land_cover = :class", {"class": "crops"}),
    ("SELECT country_code, count(*) FROM kg_embedded GROUP BY country_code", {}),
    # A value that would match everything if it were pasted into the text.
    ("SELECT event_id FROM kg_embedded WHERE country_code = :code", {"code": "NP' OR 'a'='a"}),
    # These two fail, and only they do.
    ("SELECT biodiversity_index FROM kg_embedded", {}),
    ("DROP TABLE kg_embedded", {}),
]


# ------------------------------------------------------------------ graph reports


def _full(spark, data_dir, *measures: str) -> DataFrame:
    """The full graph with only those measures of the surroundings that a report reads."""
    return build_plan.full_graph(_t(spark, data_dir), measures)


def low_npp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events where productivity is below 0.2."""
    return reports.low_npp_events(_full(spark, data_dir, "net_primary_production"))


def avg_richness_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average species richness around pollution events."""
    return reports.avg_richness_by_topic(_full(spark, data_dir, "gbif_species_richness"))


def events_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in cropland."""
    return reports.events_by_land_cover(_full(spark, data_dir, "dominant_land_cover"))


def events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country code."""
    return reports.events_per_country(_full(spark, data_dir))


def richness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and maximum richness around events per country."""
    return reports.richness_by_country(_full(spark, data_dir, "gbif_species_richness"))


def npp_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average productivity and richness per land-cover class."""
    return reports.npp_by_land_cover(_full(spark, data_dir, "net_primary_production", "dominant_land_cover", "gbif_species_richness"))


def event_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with the most events and their ecological context."""
    return reports.event_hotspots(_full(spark, data_dir, "gbif_species_richness"))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per subject-relationship-object combination."""
    return reports.entity_cooccurrence(_full(spark, data_dir))


def top_entities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most reported subjects per country."""
    return reports.top_entities_per_country(_full(spark, data_dir))


def approx_distinct_entities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct entities per country."""
    return reports.approx_distinct_entities_by_country(_full(spark, data_dir))


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of entities, edges from subject to object."""
    g = _full(spark, data_dir).select("subject_entity", "object_entity").checkpoint()
    v = graph.entity_vertices(g)
    e = graph.entity_edges(g)
    pr = graph.pagerank(v, e)
    outd = e.groupBy(F.col("src").alias("entity")).agg(F.sum("w").alias("out_degree"))
    ind = e.groupBy(F.col("dst").alias("entity")).agg(F.sum("w").alias("in_degree"))
    return pr.select(F.col("id").alias("entity"), "pagerank").join(outd, "entity", "left").join(ind, "entity", "left").select(
        "entity", "pagerank", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected entity graph."""
    g = _full(spark, data_dir).select("subject_entity", "object_entity").checkpoint()
    labels = graph.connected_components(graph.entity_vertices(g), graph.entity_edges(g))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("entity"), F.col("label").alias("component"), "size")


def event_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of event locations (Earth-centred unit vectors) with their sizes."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    g = _full(spark, data_dir).select("event_id", "latitude", "longitude")
    phi, lmb = F.radians("latitude"), F.radians("longitude")
    xyz = g.select("event_id", "latitude", "longitude", (F.cos(phi) * F.cos(lmb)).alias("x"),
                   (F.cos(phi) * F.sin(lmb)).alias("y"), F.sin(phi).alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=7, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    return out.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"))


# ------------------------------------------------------------------ search


def _relationship_queries(kg: DataFrame) -> DataFrame:
    rel = kg.select(F.col("relationship").alias("query_id")).filter(F.col("query_id").isNotNull()).distinct()
    return rel.withColumn("vector", hashed_embedding(F.col("query_id")))


# ------------------------------------------------------------------ streaming


# ------------------------------------------------------------------ incidents


def group_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the full graph grouped by place and time, since one happening is reported many times."""
    return incidents.group_incidents(build_plan.full_graph(_t(spark, data_dir), measures=()))


def species_near_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each species, how many reported events lie within 1,000 m of its records."""
    t = _t(spark, data_dir)
    return incidents.species_near_events(build_plan.full_graph(t, measures=()), t.occurrences)
