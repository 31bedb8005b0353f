"""Similarity search over entity vectors.

An event scores the higher of its subject and object cosine similarities; empty and
zero vectors are ignored. Ranking is by score rounded to six decimals (descending),
then event_id.

* One question: the question's vector is a constant expression, so scoring stays in
  native expressions and the top-k is a partial (per-partition) top-k.
* A batch of queries: the query vectors are broadcast in chunks of bounded size and
  each partition of events keeps its own top-k per query (numpy matrix products in
  ``mapInPandas``); only those candidates are shuffled to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecograph.functions.embedding import cosine, hashed_embedding

SCORE_DECIMALS = 6
# Bytes of query vectors broadcast per pass over the events.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def event_score(query_vec: Column) -> Column:
    return F.greatest(cosine(F.col("subject_embedding"), query_vec), cosine(F.col("object_embedding"), query_vec))


def top_k(scored: DataFrame, k: int) -> DataFrame:
    """Ranks 1..k by rounded score descending then event_id (a partial top-k, then k rows ranked)."""
    s = scored.filter(F.col("score").isNotNull()).withColumn("_r", F.round("score", SCORE_DECIMALS))
    top = s.orderBy(F.col("_r").desc(), F.col("event_id").asc()).limit(k)
    w = Window.orderBy(F.col("_r").desc(), F.col("event_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).drop("_r")


def question_vector(spark: SparkSession, question: str) -> list[float]:
    """The stand-in embedding of one question (a one-row job), used as a literal."""
    return spark.range(1).select(hashed_embedding(F.lit(question)).alias("v")).first()["v"]


def semantic_search(kg_embedded: DataFrame, question: str, k: int = 10) -> DataFrame:
    """Events closest to ``question`` under the stand-in embedder."""
    vec = question_vector(kg_embedded.sparkSession, question)
    q = F.lit(vec).cast("array<double>") if vec else F.array().cast("array<double>")
    scored = kg_embedded.withColumn("score", event_score(q))
    return top_k(scored, k).select("rank", "event_id", "score", "subject_entity", "object_entity")


def _unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    dims = {len(v) for v in vectors}
    if len(dims) > 1:
        raise ValueError(f"query vector length mismatch: {sorted(dims)}")
    m = np.array([list(v) for v in vectors], dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    ok = norms > 0
    m[ok] /= norms[ok, None]
    return m, ok


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _partition_top_k(broadcast_queries, k: int, decimals: int = SCORE_DECIMALS):
    """Per-batch top-k candidates per query; self-contained so workers need only numpy and pandas."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np
        import pandas as pd

        def _matrix(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, int | None]:
            """Stack usable vectors; returns (matrix of unit rows, mask of usable rows, dim)."""
            n = len(vectors)
            dims = {len(v) for v in vectors if v is not None and len(v) > 0}
            if len(dims) > 1:
                raise ValueError(f"embedding length mismatch: {sorted(dims)}")
            if not dims:
                return np.zeros((n, 0)), np.zeros(n, dtype=bool), None
            d = dims.pop()
            m = np.zeros((n, d))
            for i, v in enumerate(vectors):
                if v is not None and len(v) == d:
                    m[i] = v
            norms = np.linalg.norm(m, axis=1)
            ok = norms > 0
            m[ok] /= norms[ok, None]
            return m, ok, d

        query_ids, qmat = broadcast_queries.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            s, s_ok, ds = _matrix(pdf["subject_embedding"])
            o, o_ok, do = _matrix(pdf["object_embedding"])
            for d in (ds, do):
                if d is not None and d != qmat.shape[1]:
                    raise ValueError(f"embedding length mismatch: {d} != {qmat.shape[1]}")
            neg = -np.inf
            ss = np.where(s_ok[:, None], s @ qmat.T, neg) if ds else np.full((len(pdf), len(qmat)), neg)
            so = np.where(o_ok[:, None], o @ qmat.T, neg) if do else np.full((len(pdf), len(qmat)), neg)
            scores = np.maximum(ss, so)
            ids = pdf["event_id"].to_numpy()
            out_q, out_e, out_s = [], [], []
            for j, qid in enumerate(query_ids):
                col = scores[:, j]
                valid = np.isfinite(col)
                if not valid.any():
                    continue
                idx = np.nonzero(valid)[0]
                r = np.round(col[idx], decimals)
                if len(idx) > k:
                    # exactly k rows leave the batch; ties at the k-th score go to the smallest event_ids
                    near = np.nonzero(r >= np.partition(r, len(r) - k)[len(r) - k])[0]
                    order = np.lexsort((ids[idx[near]].astype(str), -r[near]))[:k]
                    idx = idx[near[order]]
                out_q.extend([qid] * len(idx))
                out_e.extend(ids[idx].tolist())
                out_s.extend(col[idx].tolist())
            yield pd.DataFrame({"query_id": out_q, "event_id": out_e, "score": out_s})
    return run


def vector_top_k(spark: SparkSession, kg_embedded: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Per query (query_id, vector): ranks 1..k of events by cosine similarity.

    Queries with an empty or zero vector return no rows. The number of queries is
    checked first; they are broadcast in chunks of at most MAX_BROADCAST_BYTES.
    """
    qs = queries.filter(F.size("vector") > 0).filter(F.exists("vector", lambda v: v != 0))
    n_queries = qs.count()
    events = kg_embedded.select("event_id", "subject_embedding", "object_embedding")
    if n_queries == 0:
        return spark.createDataFrame([], "query_id string, rank int, event_id string, score double")
    dim = qs.select(F.size("vector")).first()[0]
    per_pass = max(1, MAX_BROADCAST_BYTES // (8 * dim))
    n_chunks = math.ceil(n_queries / per_pass)
    qs = qs.withColumn("_chunk", F.pmod(F.xxhash64("query_id"), F.lit(n_chunks)))
    parts = []
    for c in range(n_chunks):
        chunk = qs.filter(F.col("_chunk") == c).select("query_id", "vector").collect()
        if not chunk:
            continue
        ids = [r["query_id"] for r in chunk]
        qmat, ok = _unit_rows([r["vector"] for r in chunk])
        ids = [i for i, good in zip(ids, ok) if good]
        qmat = qmat[ok]
        if not ids:
            continue
        bq = spark.sparkContext.broadcast((ids, qmat))
        parts.append(events.mapInPandas(_partition_top_k(bq, k), CANDIDATE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], "query_id string, rank int, event_id string, score double")
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    w = Window.partitionBy("query_id").orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("event_id").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "event_id", "score")
