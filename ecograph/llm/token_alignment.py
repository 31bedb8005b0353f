"""Align the tokens that two tokenizers cut the same text into.

Both tokenizers cover the text's bytes without gaps, so a token is an interval of bytes. The tokens of both, sorted by
start, fall into groups: one ends wherever the next start reaches the furthest end so far. Within a group each token of
one tokenizer is linked with every token of the other that shares a byte with it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecograph.llm.storage import written
from ecograph.llm.tokens import WordCachedEncoder, in_slices

SPACE_MARK = "▁"  # stands for a space in sentencepiece vocabularies
WORDS_KEPT = 300_000
BLOCK_PAIRS = 1_000_000
SCALARS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
CUT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
OUT = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                 ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens(WordCachedEncoder):
    """A byte-level BPE tokenizer that takes control strings inside texts as plain text."""

    def __init__(self, path: str):
        super().__init__(path, keep=WORDS_KEPT)
        self.tokenizer.encode_special_tokens = True
        self.control = re.compile("(?!)")
        alphabet = byte_alphabet()
        with open(path, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        self.bytes_of = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            # Control tokens are written as they are; plain text never gives one.
            self.bytes_of[i] = bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(found, "<u4") for found in self.encode(texts)]


class PieceTokens:
    """A sentencepiece BPE model that puts a space before every text.

    Where no entry of its vocabulary holds a space after another character, each word is encoded once, together with the
    spaces before it. Up to ``WORDS_KEPT`` words are remembered.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                         for i, p in enumerate(pieces)]
        self.by_word = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(found, "<u4").tobytes() for found in self.model.encode(texts, num_threads=1)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that begin with the space which the model itself would add."""
        if not self.by_word:
            return [np.frombuffer(found, "<u4") for found in self._encode([t[1:] for t in texts])]
        words = [re.findall(" +[^ ]*", t) for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*words).difference(self.known, [" "]))
        self.known.update(zip(new, self._encode([w[1:] for w in new]), strict=True))
        self.known[" "] = np.array([self.model.piece_to_id(SPACE_MARK)], "<u4").tobytes()
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4") for found in words]
        for word in new:
            if len(word) > 48:  # such words hardly recur, and a few could fill the memory
                del self.known[word]
        return out


def grouped(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group (from 0) of each token of A and of B, given the lengths of two sequences that cover the same bytes."""
    sizes = np.concatenate([a_sizes, b_sizes])
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - sizes
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), "i8")
    groups[order] = np.cumsum(new) - 1
    return groups[:len(a_sizes)], groups[len(a_sizes):]


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and in B of all pairs of tokens that share a byte."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    count = np.searchsorted(b_ends - b_sizes, a_ends, "left") - first
    of_a = np.repeat(np.arange(len(a_sizes)), count)
    return of_a, np.arange(len(of_a)) + np.repeat(first - np.cumsum(count) + count, count)


class Aligner:
    """Both tokenizers with the tables that alignment looks ids up in."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelTokens(a_path), PieceTokens(b_path)
        self.sizes = [np.array([len(t) for t in side.bytes_of]) for side in (self.a, self.b)]
        # An id as text with what follows it: of A a comma or, at the group's end, a bar; of B a comma or a semicolon.
        self.written = [f"{i}{end}" for side, ends in ((self.a, ",|"), (self.b, ",;"))
                        for i in range(len(side.bytes_of)) for end in ends]

    def align(self, texts: list[str | None]) -> list[dict]:
        """Per text the columns of ``CUT``."""
        spaced = [" " + t if t else "" for t in texts]
        found = [self.a.ids(spaced), self.b.ids(spaced)]
        whole = [bool(t) and all(b"".join(map(side.bytes_of.__getitem__, ids.tolist())) == t.encode()
                                 for side, ids in zip((self.a, self.b), both, strict=True))
                 for t, *both in zip(spaced, *found, strict=True)]
        none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []}
        out = [none] * len(texts)
        at = np.flatnonzero(whole)
        if not len(at):
            return out
        # Both cover the same bytes of every text, so the texts can be aligned as one, and each begins a new group.
        (a, b), (a_counts, b_counts) = zip(*(
            (np.concatenate([ids[i] for i in at]).astype("i8"), np.array([len(ids[i]) for i in at])) for ids in found))
        a_sizes, b_sizes = self.sizes[0][a], self.sizes[1][b]
        a_groups, b_groups = grouped(a_sizes, b_sizes)
        of_a, of_b = overlaps(a_sizes, b_sizes)

        text_of_a = np.repeat(np.arange(len(at)), a_counts)
        links = np.bincount(text_of_a[of_a], minlength=len(at))
        a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
        groups = np.diff(a_groups[a_ends - 1], prepend=-1)

        # In the written form a group's tokens of A come first. Each token moves behind the other side's earlier groups.
        names = np.empty(len(a) + len(b), "i8")
        last_a, last_b = np.diff(a_groups, append=-1) != 0, np.diff(b_groups, append=-1) != 0
        names[np.arange(len(a)) + np.searchsorted(b_groups, a_groups, "left")] = 2 * a + last_a
        names[np.arange(len(b)) + np.searchsorted(a_groups, b_groups, "right")] = 2 * (len(self.sizes[0]) + b) + last_b

        pairs = a[of_a] * len(self.sizes[1]) + b[of_b]
        order = np.lexsort((pairs, text_of_a[of_a]))
        texts_sorted, pairs = text_of_a[of_a][order], pairs[order]
        new = np.ones(len(pairs), bool)
        new[1:] = (np.diff(pairs) != 0) | (np.diff(texts_sorted) != 0)
        starts = np.flatnonzero(new)
        times, pairs = np.diff(starts, append=len(new)).astype("i4"), pairs[starts]
        cuts = np.searchsorted(texts_sorted[starts], np.arange(len(at) + 1))
        for k, i in enumerate(at):
            named = names[a_ends[k] - a_counts[k] + b_ends[k] - b_counts[k]:a_ends[k] + b_ends[k]].tolist()
            form = "".join(map(self.written.__getitem__, named))[:-1]
            out[i] = {"n_a": a_counts[k], "n_b": b_counts[k], "n_groups": groups[k], "n_links": links[k],
                      "groups_sha256": hashlib.sha256(form.encode()).hexdigest(),
                      "pairs": pairs[cuts[k]:cuts[k + 1]], "times": times[cuts[k]:cuts[k + 1]]}
        return out


@functools.lru_cache(maxsize=1)
def worker_aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner that all tasks of one Python worker share."""
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document how the tokens of A (byte-level BPE) and of B (sentencepiece BPE) fit together.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links; ``groups_sha256`` is the digest of
    ``a1,a2|b1;a3|b2,b3``, the ids of each group. A link's count is how often its two ids are linked in all documents:
    ``count_sum`` adds it up over the links, and ``n_best`` counts links whose count is the highest of their B id.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens: zeros and an empty
    digest. Every row of ``docs`` gives one row, also where ids repeat or are null; no rows give none. Long texts are
    aligned whole, one at a time.

    Documents are dealt into blocks of about ``BLOCK_PAIRS`` pairs of linked ids. The corpus-wide counts come back to each
    block once for each of its distinct pairs, so little is shuffled even where no table is small enough to be sent whole.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = named.schema["id"].dataType.simpleString()

    def cut(batches):
        aligner, block, held = worker_aligner(a_path, b_path), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column("text")):
                rows = pa.Table.from_pylist(aligner.align(texts), OUT).to_batches()[0]
                ids = batch.column("id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.repeat(block, len(texts)), *rows.columns],
                                                 ["id", "block", *OUT.names])
                at += len(texts)
                held += len(rows.column("pairs").flatten())
                if held >= BLOCK_PAIRS:
                    block, held = block + 1, 0

    aligned = written(named.mapInArrow(cut, f"id {id_type}, block long, {CUT}"), "aligned-tokens")
    linked = aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("l"))
    linked = written(linked.groupBy("block", F.col("l.pairs").alias("pair")).agg(F.sum("l.times").alias("n")), "linked-ids")
    n_b = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()
    counts = linked.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % n_b))
    counted = linked.select("block", "pair").join(counts.withColumn("best", F.col("count") == highest), "pair")

    def add_up(rows, counted):
        counted = counted.sort_by("pair")
        pairs, times = (rows.column(name).combine_chunks() for name in ("pairs", "times"))
        at = np.searchsorted(counted.column("pair").to_numpy(), pairs.flatten().to_numpy())
        times, ends = times.flatten().to_numpy().astype("i8"), np.cumsum(pairs.value_lengths().to_numpy())
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            so_far = np.cumsum(times * counted.column(column).to_numpy()[at])
            so_far = np.concatenate([[0], so_far])[np.concatenate([[0], ends])]
            rows = rows.append_column(name, pa.array(np.diff(so_far)))
        return rows.select(["id", *SCALARS])

    out = aligned.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        add_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string")
    return out.select(F.col("id").alias(id_col), *SCALARS)
