"""Exact nearest vectors by inner product, skipping candidates that distances to pivots rule out.

For vectors x and q, the triangle inequality bounds their distance from below by |d(q, p) - d(x, p)| for any pivot p, and
so bounds their inner product (|q|^2 + |x|^2 - d(q, x)^2) / 2 from above. Each candidate's distances to all pivots are
computed once and stored. A query then looks at candidates in order of their bound, and stops at the first bound below
its k-th best score.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.llm.storage import written

FOUND = "query_id long, rank int, vec_id long, score long"


def quantize(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """``id`` and ``v``, the vector with each component x as floor(scale * x).

    Rows without id, and vectors that are null or hold null or non-finite components, are left out.
    """
    doubles = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col("v").isNotNull() & ~F.exists(
        "v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select(F.col(id_col).alias("id"), doubles.alias("v")).where(usable & F.col("id").isNotNull())
    return found.select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))


def _matrix(column, width: int) -> np.ndarray:
    """The vectors of a list column as rows, shorter ones filled with zeros. Whole numbers are exact in float64."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(column)), sizes)
    places = np.arange(len(rows)) - np.repeat(column.offsets.to_numpy()[:-1] - column.offsets[0].as_py(), sizes)
    out[rows, places] = column.flatten().to_numpy()
    return out


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of ``sample``, each the farthest from those before it."""
    chosen, far = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0))


class QueryBlock:
    """A block of queries with the best scores that one task has seen for them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms, self.to_pivots = (vectors * vectors).sum(1), distances(vectors, pivots)
        self.best = [(np.empty(0), np.empty(0, ids.dtype)) for _ in ids]
        self.evaluated = 0

    def look(self, ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray, step: int = 64) -> None:
        """Take the candidates of one batch into account."""
        norms = (vectors * vectors).sum(1)
        for q, own in enumerate(self.ids):
            apart = np.abs(to_pivots - self.to_pivots[q]).max(1)
            # Rounding of the distances stays far below the half that is added; scores are whole numbers.
            bound = (self.norms[q] + norms - apart * apart) / 2 + 0.5
            scores, found = self.best[q]
            if len(scores) == self.k:
                rows = np.flatnonzero(bound >= scores[-1])
                rows = rows[np.argsort(-bound[rows])]
            else:
                rows = np.argsort(-bound)
            for at in range(0, len(rows), step):
                if len(scores) == self.k and bound[rows[at]] < scores[-1]:
                    break
                part = rows[at:at + step]
                part = part[ids[part] != own]
                self.evaluated += len(part)
                scores = np.concatenate([scores, vectors[part] @ self.vectors[q]])
                found = np.concatenate([found, ids[part]])
                order = np.lexsort((found, -scores))[:self.k]
                scores, found = scores[order], found[order]
            self.best[q] = scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = 32, sample_rows: int = 2000,
          block_rows: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but those of its own id.

    Both inputs have ``id`` (whole numbers) and ``v``, as ``quantize`` gives them. Of queries with equal ids, the one with
    the smallest vector is asked.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id. Shorter vectors count as
    filled with zeros. Repeated vectors are candidates each; an empty table gives no rows.

    Queries go through the driver in blocks of ``block_rows``. Each block is sent to all tasks, its results are stored,
    and its copy is dropped before the next. Pivots come from at most ``sample_rows`` vectors; they change the speed only.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    picked = vectors.limit(sample_rows).toArrow().column("v").combine_chunks()
    if not len(picked):
        return spark.createDataFrame([], FOUND)
    pivots = choose_pivots(_matrix(picked, width), n_pivots)

    def measure(batches):
        for batch in batches:
            found = distances(_matrix(batch.column("v"), width), pivots)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="i4") * len(pivots), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "v", "to_pivots"])

    id_type = vectors.schema["id"].dataType.simpleString()
    table = written(vectors.mapInArrow(measure, f"id {id_type}, v array<long>, to_pivots array<double>"), "pivot-table")
    asked = queries.groupBy("id").agg(F.min("v").alias("v"))
    found, waiting = [], asked.toLocalIterator(prefetchPartitions=False)
    while block := list(itertools.islice(waiting, block_rows)):
        padded = np.zeros((len(block), width))
        for i, row in enumerate(block):
            padded[i, :len(row["v"])] = row["v"]
        sent = spark.sparkContext.broadcast((np.array([r["id"] for r in block]), padded, pivots))

        def search(batches, sent=sent):
            state = QueryBlock(*sent.value, k)
            for batch in batches:
                state.look(batch.column("id").to_numpy(), _matrix(batch.column("v"), width),
                           _matrix(batch.column("to_pivots"), len(pivots)))
            for own, (scores, ids) in zip(state.ids.tolist(), state.best, strict=True):
                yield pa.RecordBatch.from_pydict({"query_id": pa.array([own] * len(ids), pa.int64()),
                                                  "vec_id": pa.array(ids.astype("i8")),
                                                  "score": pa.array(scores.astype("i8"))})

        best = table.mapInArrow(search, "query_id long, vec_id long, score long")
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        found.append(written(best.select("query_id", "rank", "vec_id", "score"), "top-k"))
        sent.destroy()
    if not found:
        return spark.createDataFrame([], FOUND)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
