"""Mine hard negatives: rows of other labels that score close to, but below, an anchor's positives.

A negative fits a positive if its score lies in a window of shares of the positive's score. An anchor's windows overlap,
but their upper limits cut the scores into disjoint slots. Each task keeps the best few rows of every slot. A positive's
window begins at its own slot, so the best of this and all lower slots answer it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.llm.storage import written

CHUNK_BYTES = 32 * 1024 * 1024  # of vectors that a task holds at once
ANCHOR_ROWS = 256  # anchors that it scores them for at once


def labelled_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                     vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``v``, the vector with each component x as floor(scale * x).

    Rows without id or label, and vectors that are null or hold null or non-finite components, are left out. Shorter
    vectors are filled up with zeros.
    """
    found = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.transform(vector_col, lambda x: x.cast("double")).alias("v"))
    broken = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = found.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~broken)
    width = found.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    return found.select("id", "label", F.transform(filled, lambda x: F.floor(x * scale)).alias("v"))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy().astype("f8").reshape(len(column), -1)


def _chunks(batches):
    """The rows of a partition in tables of about ``CHUNK_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _stored_blocks(files: list[str]):
    """The rows of stored Parquet files, in blocks of ``ANCHOR_ROWS``."""
    for uri in files:
        system, path = fs.FileSystem.from_uri(uri)
        with system.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(ANCHOR_ROWS)


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores in order, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return near[np.lexsort((ids[near], -scores[near]))[:count]]


def best_by_slot(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots and positions of each slot's ``count`` best rows. ``limits`` fall; slot i ends at, and includes, limit i."""
    slots = np.searchsorted(-limits, -scores, "right") - 1
    rows = [np.flatnonzero(slots == s) for s in range(len(limits))]
    rows = [r[best_rows(scores[r], ids[r], count)] for r in rows]
    return np.repeat(np.arange(len(limits)), [len(r) for r in rows]), np.concatenate(rows)


def _scored(vectors: DataFrame, anchors: DataFrame, pick) -> DataFrame:
    """Rows (anchor_id, slot, vec_id, score) that ``pick`` chooses for each anchor from each chunk of ``vectors``."""
    files = list(anchors.inputFiles())

    def score(batches):
        for chunk in _chunks(batches):
            ids, labels, rows = chunk["id"].to_numpy(), chunk["label"].combine_chunks(), _matrix(chunk["v"].combine_chunks())
            for block in _stored_blocks(files):
                found = []
                scores = _matrix(block["v"]) @ rows.T
                for anchor, own in zip(block.select([n for n in block.schema.names if n != "v"]).to_pylist(), scores,
                                       strict=True):
                    same = pc.equal(labels, anchor["label"]).to_numpy(zero_copy_only=False)
                    slots, at = pick(anchor, own, ids, same)
                    found.append((np.full(len(at), anchor["id"]), slots, ids[at], own[at].astype("i8")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*found), ("i8", "i4", "i8", "i8"))],
                    ["anchor_id", "slot", "vec_id", "score"])

    return vectors.mapInArrow(score, "anchor_id long, slot int, vec_id long, score long")


def _best(found: DataFrame, count: int) -> DataFrame:
    """Per anchor one list of the ``count`` best rows of each slot, highest scores first, ties to smaller ids."""
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)
    entry = F.struct((-F.col("score")).alias("below"), "vec_id", "slot", "score")
    return best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("best"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and positive the best rows of other labels with ``lowest`` to ``highest`` percent of its score.

    ``vectors`` and ``anchors`` have ``id`` (a whole number), ``label`` and ``v`` (whole numbers of one length), as
    ``labelled_vectors`` gives them. Scores are inner products. They are exact below 2^53 and rounded beyond. An anchor's
    positives are its ``n_positives`` best rows of its label with other ids. Ties go to the smaller id everywhere.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Of anchors with equal ids, the one with the smallest label and vector is asked. Repeated rows are candidates each.
    Anchors without positives, and positives without fitting negatives, give no rows; nor do empty tables.

    Each task scores its own rows for all anchors, which it reads from the shared folder block by block, and returns a few
    rows for each anchor.
    """
    vectors = written(vectors.select("id", "label", "v"), "labelled-vectors")
    asked = written(anchors.groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*"), "anchors")

    def positives(anchor, scores, ids, same):
        rows = np.flatnonzero(same & (ids != anchor["id"]))
        rows = rows[best_rows(scores[rows], ids[rows], n_positives)]
        return np.zeros(len(rows)), rows

    found = _best(_scored(vectors, asked, positives), n_positives).withColumnRenamed("best", "positives")
    asked = written(asked.join(found, asked["id"] == found["anchor_id"]).select(
        "id", "label", "v", F.col("positives.score").alias("scores"), F.col("positives.vec_id").alias("positives")),
        "anchors-with-positives")

    def negatives(anchor, scores, ids, same):
        limits = np.array(anchor["scores"])
        lower, upper = -(-lowest * limits // 100), highest * limits // 100
        rows = np.flatnonzero(~same & (scores <= upper[0]) & (scores >= lower.min()))
        slots, at = best_by_slot(scores[rows], ids[rows], upper, n_negatives)
        return slots, rows[at]

    found = _best(_scored(vectors, asked, negatives), n_negatives).withColumnRenamed("best", "negatives")
    pairs = asked.join(found, asked["id"] == found["anchor_id"]).select(
        "anchor_id", "negatives", F.posexplode(F.arrays_zip("positives", "scores")).alias("at", "p"))
    fitting = F.slice(F.filter("negatives", lambda n: n["slot"] >= F.col("at")), 1, n_negatives)
    fitting = F.filter(fitting, lambda n: 100 * n["score"] >= lowest * F.col("p.scores"))
    return pairs.select("anchor_id", "p", F.posexplode(fitting).alias("at", "n")).select(
        "anchor_id", F.col("p.positives").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("n.vec_id").alias("negative_id"), F.col("p.scores").alias("positive_score"),
        F.col("n.score").alias("negative_score"))
