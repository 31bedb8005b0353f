"""Pack token sequences of many lengths into as few fixed-length training sequences as possible.

The plan is made for lengths, not for documents: a histogram has at most ``capacity`` rows, whatever the corpus size.
Best fit over the counts gives slots per length, and documents then take the slot of their rank within their length.
"""

from __future__ import annotations

import bisect
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.llm.storage import written
from ecograph.llm.tokens import in_slices, worker_encoder

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length: ``per_sequence`` in each sequence from ``sequence`` on."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: the longest pieces first, each into the fullest sequence that has room.

    Sequences with equal free room are handled as one range. A range that takes pieces of a length keeps less room than
    that length, so it halves each time, and the plan has at most some dozen rows per length.
    """
    plan: list[Slots] = []
    rooms: list[tuple[int, int, int]] = []  # free room, first sequence, number of sequences; sorted
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(rooms, (length, -1, -1))
            if at < len(rooms):
                room, first, n = rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = room // length
            full, rest = divmod(min(left, n * per), per)
            if full:
                plan.append(Slots(length, rank, full * per, per, first, capacity - room))
                bisect.insort(rooms, (room - per * length, first, full))
            if rest:
                plan.append(Slots(length, rank + full * per, rest, rest, first + full, capacity - room))
                bisect.insort(rooms, (room - rest * length, first + full, 1))
            if n > full + bool(rest):
                bisect.insort(rooms, (room, first + full + bool(rest), n - full - bool(rest)))
            rank += full * per + rest
            left -= full * per + rest
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """One row per piece of at most ``capacity`` ids: id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``end_id`` closes each document, so a null or empty text is one piece with that id alone.
    """
    id_type = docs.schema[id_col].dataType

    def cut(batches):
        encoder = worker_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, done = batch.column(0), 0
            for texts in in_slices(batch.column(1)):
                rows = []
                for i, data in enumerate(encoder.encode(texts), done):
                    data += end
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at:at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                done += len(texts)
                of, *values = zip(*rows, strict=True)
                arrays = [ids.take(pa.array(of)), pa.array(values[0], pa.int32()),
                          *[pa.array(v, pa.int64()) for v in values[1:]]]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "piece", "start", "length", "ids_crc32"])

    schema = f"id {id_type.simpleString()}, {PIECE_COLUMNS}"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, text_col: str = "text",
                   id_col: str = "doc_id", bucket_rows: int = 50_000) -> DataFrame:
    """Assign every piece of every document a sequence and an offset in it.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Documents over ``capacity`` ids are cut, others stay whole. Each row is a document of its own, also if
    ids repeat or are null; an empty table gives no rows.

    Ranks within a length are counted in buckets of about ``bucket_rows`` pieces, so that a length which a third of all
    pieces share is not ranked in one task.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, end_id, capacity, text_col, id_col), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = -(-sum(histogram.values()) // bucket_rows) or 1
    slots = plan_slots(histogram, capacity)

    # A piece's rank is its place in its bucket after all pieces of this length in earlier buckets.
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy("length", "bucket").count()
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    ranked = bucketed.withColumn("place", F.row_number().over(within) - 1).join(sizes, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("place"))

    by_length: dict[int, list] = {}
    for slot in slots:  # in order of rank within each length
        by_length.setdefault(slot.length, []).append(slot)
    table = {length: np.array(rows, "i8") for length, rows in by_length.items()}

    def take_slots(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.empty((len(length), len(Slots._fields)), "i8")
            for value in np.unique(length):
                own, rows = length == value, table[int(value)]
                slot[own] = rows[np.searchsorted(rows[:, 1], rank[own], side="right") - 1]
            _, first_rank, _, per_sequence, sequence, offset = slot.T
            later, place = np.divmod(rank - first_rank, per_sequence)
            values = {c: batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(
                values | {"sequence_id": pa.array(sequence + later), "offset": pa.array(offset + place * length)})

    id_type = pieces.schema["id"].dataType.simpleString()
    return (ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
            .mapInArrow(take_slots, f"id {id_type}, {PIECE_COLUMNS}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
