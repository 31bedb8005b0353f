"""Job-level properties: reruns add nothing, restarts end where one run ends, streams equal their batch twins."""

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ecograph.plans import build, queries
from ecograph.session import new_run_dir
from ecograph.sources.schemas import KG_ENRICHED
from ecograph.sources.store import GraphStore, MergeError
from ecograph.sources.tables import Tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_articles_without_a_successful_call_count_as_rejected(spark, sf0001):
    t = copy.copy(Tables(spark, sf0001))
    articles = build.selected_articles(t, days_ago=build.FULL_DAYS_AGO, limit=None).checkpoint()
    # Made up for this test: every logged call failed.
    t.replies = t.replies.withColumn("reply", F.lit(None).cast("string")).withColumn("error", F.lit("timeout"))
    store = GraphStore(spark, new_run_dir(spark, "test-failed"))
    run = build.build_enriched_graph(spark, t, store, days_ago=build.FULL_DAYS_AGO, limit=None)
    counts = {r.stage: r.n_rows for r in run.counts.collect()}
    asked = articles.join(t.replies, "gkg_id", "left_semi").count()
    assert counts["selected"] == articles.count()
    assert counts["with_reply"] == counts["triples"] == counts["loaded"] == 0
    assert 0 < counts["rejected"] <= min(asked, counts["with_text"])


def test_counts_tell_how_far_each_article_came(spark, sf0001):
    """Articles, pages and replies are made up: one of each outcome, and one page that is a character too short."""
    fact = ('{"subject_entity": "mine", "relationship": "pollutes", "object_entity": "river", "latitude": %s, '
            '"longitude": 84.0, "country_code": "NP"}')
    replies = {"good": f"[{fact % 28.0}, {fact % 28.5}, {fact % 99.0}]", "short": f"[{fact % 28.0}]", "none": "[]",
               "prose": "No facts here.", "failed": None}
    when = dt.datetime(2024, 11, 29, 12)
    t = copy.copy(Tables(spark, sf0001))

    def table(like, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in like.columns) for r in rows], like.schema)

    names = [*replies, "unasked"]
    t.news_index = table(t.news_index, [
        {"GKGRECORDID": n, "DocumentIdentifier": f"http://{n}", "Date": 20241129120000, "Themes": "ENV_POLLUTION;",
         "Locations": "1#Town#NP#NP#28#84#1"} for n in names])
    t.crawl = table(t.crawl, [{"fetch_id": i, "url": f"http://{n}", "fetched_at": when, "http_status": 200,
                               "html": f"<p>{'x' * (99 if n == 'short' else 100)}</p>"} for i, n in enumerate(names)])
    t.replies = table(t.replies, [{"call_id": i, "gkg_id": n, "url": f"http://{n}", "event_timestamp": when, "model": "m",
                                   "requested_at": when, "reply": reply, "error": None if reply else "INTERNAL"}
                                  for i, (n, reply) in enumerate(replies.items())])
    store = GraphStore(spark, new_run_dir(spark, "test-counts"))
    run = build.build_enriched_graph(spark, t, store, themes=["ENV_POLLUTION"], limit=None)
    assert {r.gkg_id: tuple(r)[1:7] for r in store.article_counts_table.read().collect()} == {
        "good": (True, "ok", 3, 2, 2, 2), "short": (False, "ok", 1, 0, 0, 0), "none": (True, "empty", 0, 0, 0, 0),
        "prose": (True, "invalid_json", 0, 0, 0, 0), "failed": (True, "call_failed", 0, 0, 0, 0),
        "unasked": (True, None, 0, 0, 0, 0)}
    assert {r.stage: r.n_rows for r in run.counts.collect()} == {
        "selected": 6, "with_text": 5, "with_reply": 3, "rejected": 2, "triples": 3, "grounded": 2, "enriched": 2, "loaded": 2}
    assert {(r.gkg_id, r.reason) for r in store.rejects().collect()} == {("prose", "invalid_json"), ("failed", "call_failed")}


def test_resume_after_stop_equals_one_run(spark, sf001):
    t = Tables(spark, sf001)
    one = GraphStore(spark, new_run_dir(spark, "test-one"))
    build.build_enriched_graph(spark, t, one, days_ago=30, limit=None)
    two = GraphStore(spark, new_run_dir(spark, "test-two"))
    build.build_enriched_graph(spark, t, two, days_ago=30, limit=None, batches=4, max_batches=1)
    partial = two.enriched().count()
    build.build_enriched_graph(spark, t, two, days_ago=30, limit=None, batches=4)
    cols = [c for c in KG_ENRICHED.fieldNames() if c != "load_timestamp"]
    assert _rows(two.enriched(), cols) == _rows(one.enriched(), cols)
    assert partial <= two.enriched().count()


def test_merge_rejects_repeated_keys(spark, sf0001):
    t = Tables(spark, sf0001)
    store = GraphStore(spark, new_run_dir(spark, "test-merge"))
    build.build_enriched_graph(spark, t, store)
    g = build.full_graph(t).withColumn("load_timestamp", F.current_timestamp())
    with pytest.raises(MergeError):
        store.enriched_table.merge(g.unionByName(g), "event_id")
    store.enriched_table.merge(g, "event_id")
    merged = store.enriched()
    assert merged.count() == merged.select("event_id").distinct().count()
    assert merged.count() >= g.count()


def test_approximate_richness_within_tolerance(spark, sf001):
    exact = {r.place_id: r.gbif_species_richness for r in queries.species_richness_at_places(spark, sf001).collect()}
    approx = {r.place_id: r.gbif_species_richness
              for r in queries.approx_species_richness_at_places(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert (approx[k] == 0) == (v == 0)
        assert abs(approx[k] - v) <= (1 if v < 20 else 0.05 * v)
