"""Stops during a write, merges, live models, caller SQL, poles, folder streams and hot keys, on small rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ecograph.functions.geo import buffer_box, covering_cells
from ecograph.operators.graph import connected_components
from ecograph.operators.models import article_replies, build_prompts, generate_replies
from ecograph.operators.reports import graph_sql
from ecograph.operators.skew import salted_join
from ecograph.session import new_run_dir
from ecograph.sources.store import MergeError, StoredTable


def _table(spark, name):
    schema = spark.createDataFrame([], "id long, v string").schema
    return StoredTable(spark, new_run_dir(spark, name), schema)


def test_files_of_an_unfinished_batch_do_not_count(spark):
    table = _table(spark, "test-stop")
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, "a")], table.schema))
    # What a job leaves that stops between its files: some rows in place, no entry in the log.
    spark.createDataFrame([(2, "half")], table.schema).write.parquet(f"{table.path}/batches/unfinished")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.write(spark.createDataFrame([(2, "b"), (3, "c")], table.schema))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_merge_changes_the_table_itself(spark):
    table = _table(spark, "test-merge-table")
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], table.schema))
    for bad in ([(1, "x"), (1, "y")], [(None, "x")]):
        with pytest.raises(MergeError):
            table.merge(spark.createDataFrame(bad, table.schema), "id")
    for _ in range(2):
        table.merge(spark.createDataFrame([(2, "new"), (3, "c")], table.schema), "id")
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "new"), (3, "c")]


def _model():
    def generate(prompts):
        if any("FAIL" in p for p in prompts):
            raise ValueError("x" * 500)
        return [f'[{{"subject_entity": "s{p.count("z")}"}}]' for p in prompts]
    return generate


def test_one_bad_prompt_fails_alone_and_long_texts_are_read_whole(spark):
    articles = spark.createDataFrame(
        [("a", "u", None, "a" * 200), ("b", "u", None, "FAIL" * 50), ("c", "u", None, "short"),
         ("d", "u", None, "y" * 8000 + "z" * 3)], "gkg_id string, url string, event_timestamp timestamp_ntz, text string")
    prompts = build_prompts(articles)
    assert sorted((r.gkg_id, r.part) for r in prompts.collect()) == [("a", 0), ("b", 0), ("d", 0), ("d", 1)]
    assert prompts.where("part = 1").first().prompt.endswith("zzz")
    errors = {r.gkg_id: r.error for r in generate_replies(prompts, _model).where("part = 0").collect()}
    assert errors == {"a": None, "b": "ValueError: " + "x" * 500, "d": None}
    whole = {r.gkg_id: r.reply for r in article_replies(articles, _model, dt.datetime(2024, 1, 1)).collect()}
    assert whole["b"] is None
    assert whole["d"].count("subject_entity") == 2


def test_callers_sql_runs_with_bound_values(spark):
    graph = spark.createDataFrame([("NP", 1), ("IN", 2), ("NP", 5)], "country_code string, n int")
    found = graph_sql(graph, "SELECT count(*) AS c FROM {kg_embedded} WHERE country_code = :code", {"code": "NP"})
    assert found.first().c == 2
    assert graph_sql(graph, "SELECT max(n) AS m FROM {kg_embedded}").first().m == 5


def test_boxes_at_the_poles_stay_on_the_globe(spark):
    rows = spark.createDataFrame([(90.0, 0.0), (-90.0, 10.0), (27.0, 85.0)], "lat double, lon double")
    box = buffer_box(F.col("lat"), F.col("lon"), 500)
    cells = rows.select(F.size(covering_cells(box["west"], box["south"], box["east"], box["north"], 0.12)).alias("n"))
    assert [r.n < 7000 for r in cells.collect()] == [True] * 3


def test_every_hot_key_is_split(spark):
    big = spark.range(6000).select((F.col("id") % 1500).alias("k"), "id")
    small = spark.range(1500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = salted_join(big, small, ["k"], ["id"], rows_per_split=2)
    assert joined.count() == 6000 and joined.where("v != 2 * k").count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(3002), chain)
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 3001), (3001, 1)}
