"""A stored index over event vectors, for many approximate nearest-event queries that score few events.

The distinct entity vectors are dealt into cells by their nearest centre and stored in one folder for each cell. A query
looks only into the cells whose centres are nearest to it. Centres are fitted on a bounded random sample; every vector is
indexed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.functions.embedding import usable
from ecograph.operators.vectors import event_score

SAMPLE_ROWS = 20_000  # vectors that the centres are fitted on, about
MOST_CELLS = 4096  # so that all centres fit into every task
MOST_EVENTS = 100  # the largest k that an index answers
QUERY_ROWS = 50_000  # queries that one task holds, about


def build_vector_index(events: DataFrame, folder: str) -> None:
    """Index the subject and object vectors of ``events`` (event_id, subject_embedding, object_embedding) in ``folder``.

    Each distinct vector is stored once, with its ``MOST_EVENTS`` smallest event_ids. The others can't be among the best
    k events, because these score as high and go first.
    """
    sides = events.select("event_id", F.explode(F.array("subject_embedding", "object_embedding")).alias("vector"))
    first = Window.partitionBy("vector").orderBy("event_id")
    sides = sides.where(usable(F.col("vector"))).distinct().withColumn("place", F.row_number().over(first))
    vectors = sides.where(F.col("place") <= MOST_EVENTS).groupBy("vector").agg(
        F.sort_array(F.collect_list("event_id")).alias("events"))
    vectors = vectors.withColumn("features", array_to_vector("vector")).checkpoint()
    count = vectors.count()
    if not count:
        centres, dealt = [], vectors.withColumn("cell", F.lit(0))
    else:
        sample = vectors.sample(min(1.0, SAMPLE_ROWS / count), seed=7) if count > SAMPLE_ROWS else vectors
        cells = min(MOST_CELLS, math.ceil(2 * math.sqrt(count)))
        model = KMeans(k=max(2, cells), distanceMeasure="cosine", seed=7, predictionCol="cell").fit(sample)
        centres, dealt = model.clusterCenters(), model.transform(vectors)
    dealt.drop("features").hint("rebalance", "cell").write.partitionBy("cell").parquet(f"{folder}/vectors")
    rows = [(i, centre.tolist()) for i, centre in enumerate(centres)]
    events.sparkSession.createDataFrame(rows, "cell int, centre array<double>").coalesce(1).write.parquet(f"{folder}/centres")


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), "f8")
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def search_vector_index(events: DataFrame, folder: str, queries: DataFrame, k: int = 10, share: float = 0.2) -> DataFrame:
    """Per query (query_id, vector): up to ``k`` events of about the highest scores, each with its exact score.

    ``share`` of all cells are searched for each query; more cells find more of the true best. Queries with an empty or
    zero vector return no rows.
    """
    if k > MOST_EVENTS:
        raise ValueError(f"the index answers up to {MOST_EVENTS} events for each query")
    spark = events.sparkSession
    found = spark.read.parquet(f"{folder}/centres").orderBy("cell").collect()  # at most MOST_CELLS rows
    queries = queries.select("query_id", "vector").where(usable(F.col("vector")))
    if not found:
        return spark.createDataFrame([], "query_id string, rank int, event_id string, score double")
    centres = _unit_rows(pd.Series([r["centre"] for r in found]))
    probes = math.ceil(share * len(centres))

    def nearest(frames):
        for frame in frames:
            if len(frame):
                near = np.argsort(-(_unit_rows(frame["vector"]) @ centres.T), axis=1)[:, :probes]
                yield frame.assign(cell=near.tolist()).explode("cell")

    def score(asked, stored):
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "score": [], "events": []})
        scores = _unit_rows(asked["vector"]) @ _unit_rows(stored["vector"]).T
        # Each of the k best events has at most two vectors, so theirs are among the best 2k.
        best = np.argsort(-scores, axis=1)[:, :2 * k]
        return pd.DataFrame({"query_id": asked["query_id"].repeat(best.shape[1]).to_numpy(),
                             "score": np.take_along_axis(scores, best, 1).ravel(),
                             "events": stored["events"].to_numpy()[best.ravel()]})

    id_type = queries.schema["query_id"].dataType.simpleString()
    asked = queries.mapInPandas(nearest, f"query_id {id_type}, vector array<double>, cell int").checkpoint()
    blocks = math.ceil(asked.count() / probes / QUERY_ROWS)
    cells = [r["cell"] for r in asked.select("cell").distinct().collect()]
    stored = spark.read.parquet(f"{folder}/vectors").where(F.col("cell").isin(cells)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))).cast("int"))
    near = dealt.groupBy("cell", "block").cogroup(stored.groupBy("cell", "block")).applyInPandas(
        score, f"query_id {id_type}, score double, events array<string>")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    near = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= 2 * k)
    near = near.select("query_id", F.explode(F.slice("events", 1, k)).alias("event_id")).distinct()
    # An event's other entity may lie in a cell that was not searched, so its score is computed from both.
    scored = events.select("event_id", "subject_embedding", "object_embedding").join(near, "event_id").join(
        queries, "query_id").select("query_id", "event_id", event_score(F.col("vector")).alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "event_id")
    return scored.withColumn("rank", F.row_number().over(by_score).cast("int")).where(F.col("rank") <= k).select(
        "query_id", "rank", "event_id", "score")
