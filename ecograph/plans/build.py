"""The build job: news selection -> extraction -> ecological and land-cover enrichment
-> projection -> append to kg_enriched, skipping articles already stored."""

from __future__ import annotations

import copy
import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecograph.operators import crawl, ecology, extraction, landcover, news
from ecograph.operators.models import article_replies
from ecograph.sources.schemas import KG_ENRICHED
from ecograph.sources.store import GraphStore, Write, conform
from ecograph.sources.tables import Tables

# Default run parameters of the build job.
DEFAULT_AS_OF = dt.date(2024, 11, 30)
DEFAULT_DAYS_AGO = 5
DEFAULT_LIMIT = 6
# The at-scale run: every qualifying record of the whole time span.
FULL_DAYS_AGO = 600

# What enrichment adds to an event, in stored order. Each costs a join with a large table.
MEASURES = ("net_primary_production", "dominant_land_cover", "gbif_species_richness")

EVENT_ID_SEPARATOR = "\u001f"


def event_id(article_id, triple_pos, subject, relationship, obj) -> F.Column:
    """Lower-case hex SHA-256 of the five identity fields joined by U+001F, nulls as ''."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (article_id, triple_pos, subject, relationship, obj)]
    return F.sha2(F.concat_ws(EVENT_ID_SEPARATOR, *parts), 256)


def project_graph(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The kg_enriched columns (without load_timestamp) from enriched triples, with those ``measures`` that they have."""
    return rows.select(
        event_id(F.col("article_id"), F.col("triple_pos"), F.col("subject_entity"), F.col("relationship"),
                 F.col("object_entity")).alias("event_id"),
        F.col("article_url").alias("source_url"),
        F.to_date("event_timestamp").alias("publish_date"),
        "subject_entity", "relationship", "object_entity", "latitude", "longitude", "country_code",
        *[c for c in MEASURES if c in measures],
        "article_id", "subject_type", "object_type", "location_context", "event_timestamp",
    )


class Extraction(NamedTuple):
    """The steps from replies to triples, each stored, so that counting or reading one again runs nothing again."""

    parsed: DataFrame
    pages: DataFrame  # url and n_chars
    triples: DataFrame


def extraction_steps(tables: Tables, articles: DataFrame | None) -> Extraction:
    """Parsed and grounded triples of the given articles (all articles when None), and their pages' lengths."""
    parsed = extraction.parse_replies(tables.replies)
    if articles is not None:
        parsed = parsed.join(articles.select("gkg_id"), "gkg_id", "left_semi")
    parsed = parsed.checkpoint()  # read for the pages' URLs, for place names and for the triples
    urls = parsed.select("url") if articles is None else parsed.select("url").unionByName(articles.select("url"))
    pages = pages_of(tables.crawl, urls).select("url", "n_chars").checkpoint()
    return Extraction(parsed, pages, extraction.extract_graph(parsed, pages, tables.gazetteer).checkpoint())


def extracted_triples(tables: Tables, articles: DataFrame | None) -> DataFrame:
    """Grounded triples, checkpointed: every enrichment reads them several times."""
    return extraction_steps(tables, articles).triples


def pages_of(fetches: DataFrame, articles: DataFrame) -> DataFrame:
    """Body text of the pages that the articles' ``url`` names; no other page is cleaned."""
    return crawl.page_text(fetches.join(articles.select("url").distinct(), "url", "left_semi"))


def with_live_replies(tables: Tables, store: GraphStore, articles: DataFrame, model: Callable,
                      asked_at: dt.datetime) -> Tables:
    """The tables with replies that ``model`` gives to the articles' pages, in place of logged ones.

    Replies are stored before anything reads them. An article with a successful reply, even one without facts, is
    never asked about again; one whose call failed is tried in the next run.
    """
    answered = store.replies_table.read().filter("error IS NULL").select("gkg_id")
    pages = pages_of(tables.crawl, articles).select("url", "text")
    todo = articles.join(answered, "gkg_id", "left_anti").join(pages, "url")
    store.replies_table.write(article_replies(todo, model, asked_at))
    live = copy.copy(tables)
    live.replies = store.replies_table.read()
    return live


def graph_rows(tables: Tables, articles: DataFrame | None, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Graph rows of the given articles (all articles when None), with only the ``measures`` asked for."""
    return enriched_rows(tables, extracted_triples(tables, articles), measures)


def enriched_rows(tables: Tables, rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Graph rows of grounded triples, with only the ``measures`` asked for."""
    if "net_primary_production" in measures:
        rows = ecology.with_productivity(rows, tables.npp_tiles)
    if "gbif_species_richness" in measures:
        rows = ecology.with_richness(rows, tables.occurrences)
    if "dominant_land_cover" in measures:
        # Land cover reads the rows twice, and what was joined so far should not be joined again.
        rows = landcover.enrich_land_cover(rows.checkpoint() if len(measures) > 1 else rows, tables.scenes, tables.pixels)
    return project_graph(rows, measures)


def selected_articles(tables: Tables, as_of=DEFAULT_AS_OF, days_ago=DEFAULT_DAYS_AGO, region_code=news.DEFAULT_REGION,
                      themes=None, limit=DEFAULT_LIMIT) -> DataFrame:
    return news.select_news(tables.news_index, as_of, days_ago, region_code, themes, limit)


def full_graph(tables: Tables, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The graph of every qualifying record in the index (no limit), computed without storing."""
    arts = selected_articles(tables, DEFAULT_AS_OF, FULL_DAYS_AGO, limit=None)
    return graph_rows(tables, arts, measures)


def article_counts(articles: DataFrame, steps: Extraction, outcomes: DataFrame, enriched: DataFrame,
                   loaded: DataFrame) -> DataFrame:
    """How far each selected article came, and with how many triples.

    Columns: gkg_id, has_text, outcome (of its model calls, null if never asked), n_parsed, n_grounded, n_enriched and
    n_loaded. Everything is counted from stored steps, not by observing the run: a step that runs twice because an
    executor was lost would be observed twice.
    """
    with_text = extraction.articles_with_text(steps.pages).withColumn("has_text", F.lit(True))
    out = articles.select("gkg_id", "url").join(with_text, "url", "left").join(
        outcomes.select("gkg_id", "outcome"), "gkg_id", "left")
    counted = [("n_parsed", steps.parsed, "gkg_id"), ("n_grounded", steps.triples, "article_id"),
               ("n_enriched", enriched, "article_id"), ("n_loaded", loaded, "article_id")]
    for name, rows, article in counted:
        out = out.join(rows.groupBy(F.col(article).alias("gkg_id")).agg(F.count("*").alias(name)), "gkg_id", "left")
    return out.select("gkg_id", F.coalesce("has_text", F.lit(False)).alias("has_text"), "outcome",
                      *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name, _, _ in counted])


def stage_counts(counts: DataFrame) -> DataFrame:
    """One row per stage of a build, 0 included, from its ``article_counts``."""
    text, outcome = F.col("has_text"), F.col("outcome")
    failed = outcome.isin("call_failed", "not_array", "bad_element", "invalid_json")
    stages = {"selected": F.lit(1), "with_text": text.cast("int"), "with_reply": (text & (outcome != "call_failed")).cast("int"),
              "rejected": (text & failed).cast("int"), "triples": F.when(text, F.col("n_parsed")),
              "grounded": F.when(text, F.col("n_grounded")), "enriched": F.col("n_enriched"), "loaded": F.col("n_loaded")}
    sums = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(stage) for stage, n in stages.items()])
    return sums.unpivot([], list(stages), "stage", "n_rows")


class BuildResult:
    def __init__(self, run_id: str, appended: DataFrame, articles: DataFrame, counts: DataFrame):
        self.run_id = run_id
        self.appended = appended
        self.articles = articles  # triples per article, see ``article_counts``
        self.counts = counts


def build_enriched_graph(
    spark: SparkSession,
    tables: Tables,
    store: GraphStore,
    as_of: dt.date = DEFAULT_AS_OF,
    days_ago: int = DEFAULT_DAYS_AGO,
    region_code: str = news.DEFAULT_REGION,
    themes: list[str] | None = None,
    limit: int | None = DEFAULT_LIMIT,
    batches: int = 1,
    max_batches: int | None = None,
    model: Callable | None = None,
) -> BuildResult:
    """Append the graph rows of newly selected articles to kg_enriched.

    Articles already in kg_enriched are skipped, so a second run with the same inputs
    appends nothing. Rows are computed once and checkpointed, then appended in
    ``batches`` groups of whole articles. A group counts once all of its rows are stored,
    so a run that stops at any moment leaves no article in part, and the next run
    continues. ``max_batches`` bounds the work of one run. With ``model``, a factory of a
    text model, the articles are read by it in this run; otherwise logged replies are used. Every row of a run gets the run's
    UTC start as load_timestamp. Failed replies and null event ids are quarantined.
    """
    run_id = uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc)
    articles = selected_articles(tables, as_of, days_ago, region_code, themes, limit)
    stored_ids = store.enriched().select(F.col("article_id").alias("gkg_id")).distinct()
    # Materialized: after the append the anti join would no longer see these articles.
    articles = articles.join(stored_ids, "gkg_id", "left_anti").checkpoint(eager=True)

    if model is not None:
        tables = with_live_replies(tables, store, articles, model, started)
    steps = extraction_steps(tables, articles)
    rows = enriched_rows(tables, steps.triples).withColumn("load_timestamp", F.lit(started).cast("timestamp"))
    rows = conform(rows, KG_ENRICHED).checkpoint(eager=True)

    outcomes = outcomes_of(tables.replies, articles)
    null_ids = rows.filter(F.col("event_id").isNull()).select(
        F.col("article_id").alias("gkg_id"), F.lit("graph").alias("stage"), F.lit("null_event_id").alias("reason"),
        F.lit(None).cast("long").alias("call_id"))
    # Articles without a stored row come up again in every run; their rejects are stored once.
    stored = store.rejects().select("gkg_id", "stage", "reason", F.col("call_id").alias("stored_call"))
    new = extraction.rejected(outcomes).unionByName(null_ids).alias("r").join(
        stored.alias("s"), F.expr("r.gkg_id <=> s.gkg_id AND r.stage <=> s.stage AND r.reason <=> s.reason "
                                  "AND r.call_id <=> s.stored_call"), "left_anti")
    store.rejects_table.write(new.withColumn("run_id", F.lit(run_id)))

    good = rows.filter(F.col("event_id").isNotNull()).withColumn(
        "_batch", F.pmod(F.xxhash64("article_id"), F.lit(batches)))
    done = 0
    for b in range(batches):
        if max_batches is not None and done >= max_batches:
            break
        store.enriched_table.write(good.filter(F.col("_batch") == b))
        done += 1
    appended = good.filter(F.col("_batch") < done).drop("_batch") if done < batches else good.drop("_batch")
    per_article = article_counts(articles, steps, outcomes, rows, appended).withColumn("run_id", F.lit(run_id)).checkpoint()
    counts = stage_counts(per_article).withColumn("run_id", F.lit(run_id))
    store.log.commit(Write(store.article_counts_table, per_article), Write(store.stage_counts_table, counts))
    return BuildResult(run_id, appended, per_article, counts)


def outcomes_of(replies: DataFrame, articles: DataFrame) -> DataFrame:
    """What came of the model calls of the given articles, stored: the quarantine and the counts both read it."""
    return extraction.reply_outcomes(replies.join(articles.select("gkg_id"), "gkg_id", "left_semi")).checkpoint()


def extract_graph(tables: Tables, store: GraphStore) -> DataFrame:
    """Grounded triples of all articles with replies.

    Articles whose calls failed or whose reply is unusable go to the store's quarantine, and the triples per article
    to its ``article_counts``.
    """
    run_id = F.lit(uuid.uuid4().hex)
    articles = tables.replies.groupBy("gkg_id").agg(F.max("url").alias("url")).checkpoint()
    steps, outcomes = extraction_steps(tables, None), outcomes_of(tables.replies, articles)
    none = steps.triples.limit(0)
    counts = article_counts(articles, steps, outcomes, none, none)
    store.log.commit(Write(store.rejects_table, extraction.rejected(outcomes).withColumn("run_id", run_id)),
                     Write(store.article_counts_table, counts.withColumn("run_id", run_id)))
    return steps.triples
