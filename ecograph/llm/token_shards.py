"""Token ids in binary shards that readers can open at any document.

A shard holds the ids of consecutive documents as little-endian unsigned 32-bit integers, compressed in the seekable
Zstandard format: independent frames of equal raw size, then a skippable frame with each frame's compressed size, raw
size and checksum. Any Zstandard tool can decompress a shard; readers that know a document's place decompress only the
frames it lies in. A Parquet index tells the shard and place of each document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.llm.storage import open_folder, written
from ecograph.llm.tokens import in_slices, worker_encoder

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_BYTES = 1 << 20


class ShardWriter:
    """Writes one shard front to back, holding at most one frame."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.rest = bytearray()
        self.frames: list[tuple[int, int, int]] = []
        self.size = 0

    def write(self, data: bytes) -> None:
        self.rest += data
        self.size += len(data)
        while len(self.rest) >= self.frame_bytes:
            self._frame(bytes(self.rest[:self.frame_bytes]))
            del self.rest[:self.frame_bytes]

    def _frame(self, raw: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(raw)
        self.stream.write(packed)
        self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.rest:
            self._frame(bytes(self.rest))
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class ShardReader:
    """Reads any byte range of a shard's raw content, decompressing only the frames it touches."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a shard with a seek table and checksums")
        table = np.frombuffer(self._at(size - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3).astype("i8")
        self.packed_at = np.concatenate([[0], table[:, 0].cumsum()])
        self.raw_at = np.concatenate([[0], table[:, 1].cumsum()])
        self.checksums = table[:, 2]
        self.last: tuple[int, bytes] = (-1, b"")

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(int(offset))
        return self.file.read(int(size))

    def frame(self, i: int) -> bytes:
        if self.last[0] != i:
            packed = self._at(self.packed_at[i], self.packed_at[i + 1] - self.packed_at[i])
            raw = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.checksums[i]:
                raise ValueError(f"frame {i} fails its checksum")
            self.last = (i, raw)
        return self.last[1]

    def parts(self, start: int, end: int) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        i = int(np.searchsorted(self.raw_at, start, side="right")) - 1
        while start < end:
            raw, base = self.frame(i), int(self.raw_at[i])
            yield raw[start - base:end - base]
            start, i = base + len(raw), i + 1


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text_col: str = "text",
                       id_col: str = "doc_id", shard_bytes: int = 256 << 20) -> DataFrame:
    """Write the ids of all texts, each closed by ``end_id``, to shards in ``folder`` in ascending id order.

    Returns the stored index, one row per document: the id column, ``shard`` (file name), ``shard_order`` (sortable by
    document order), ``first`` (its first id's place in the shard) and ``n_tokens``. Null ids come first; rows with
    equal ids stand together, each written. A null or empty text is written as ``end_id`` alone.

    A retried task writes new files, and the index names only those of the attempt that counted.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches):
        system, path = open_folder(folder)
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, shard, name, order = TaskContext.get().partitionId(), None, "", -1
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column(1)):
                rows = []
                for data in encoder.encode(texts):
                    if shard is None or shard.size >= shard_bytes:
                        if shard:
                            shard.close()
                        name, order = f"{uuid.uuid4().hex}.u32.zst", order + 1
                        shard = ShardWriter(system.open_output_stream(f"{path}/{name}", compression=None))
                    rows.append((name, task << 32 | order, shard.size // 4, len(data) // 4 + 1))
                    shard.write(data)
                    shard.write(end)
                values = [batch.column(0).slice(done, len(texts)), *map(pa.array, zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(values, ["id", "shard", "shard_order", "first", "n_tokens"])
                done += len(texts)
        if shard:
            shard.close()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    index = ordered.mapInArrow(write, f"id {id_type}, shard string, shard_order long, first long, n_tokens long")
    return written(index.withColumnRenamed("id", id_col), "token-index")


def read_token_shards(index: DataFrame, folder: str, id_col: str = "doc_id", carry: tuple[str, ...] = (),
                      with_ids: bool = True) -> DataFrame:
    """Read the documents that ``index`` lists (all, or those a caller keeps) from their shards.

    Returns the id column, ``n_tokens``, ``ids_crc32`` (unsigned, over the ids as little-endian unsigned 32-bit
    integers), the columns of ``index`` named in ``carry``, and ``ids`` (array of long) unless ``with_ids`` is off. A
    damaged frame raises an error.
    """
    id_type = index.schema[id_col].dataType.simpleString()

    def read(batches):
        system, path = open_folder(folder)
        name, shard = None, None
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                sums, ids = [], []
                for file, first, n in zip(*(part.column(c).to_pylist() for c in ("shard", "first", "n_tokens")),
                                          strict=True):
                    if file != name:
                        name, shard = file, ShardReader(system.open_input_file(f"{path}/{file}"))
                    crc, own = 0, []
                    for data in shard.parts(4 * first, 4 * (first + n)):
                        crc = zlib.crc32(data, crc)
                        if with_ids:
                            own.append(np.frombuffer(data, "<u4"))
                    sums.append(crc)
                    ids.append(np.concatenate(own).astype("i8") if own else None)
                columns = {c: part.column(c) for c in ("id", *carry, "n_tokens")} | {"ids_crc32": pa.array(sums)}
                yield pa.RecordBatch.from_pydict(
                    columns | ({"ids": pa.array(ids, pa.list_(pa.int64()))} if with_ids else {}))

    places = index.select(F.col(id_col).alias("id"), *carry, "shard", "first", "n_tokens")
    places = places.repartition("shard").sortWithinPartitions("shard", "first")
    carried = "".join(f"{c} {index.schema[c].dataType.simpleString()}, " for c in carry)
    schema = f"id {id_type}, {carried}n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return places.mapInArrow(read, schema).withColumnRenamed("id", id_col)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids stand before the document in all shards together."""
    earlier = Window.orderBy("shard_order").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard", "shard_order").agg(F.sum("n_tokens").alias("size"))  # one row per shard file
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return index.join(shards, "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")

