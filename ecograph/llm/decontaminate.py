"""Find passages of benchmark items in documents, also where some words were changed, added or left out.

Words are compared in order, without case and punctuation. Windows as long as an item are embedded by random walks that
turn edit distance into Hamming distance (the CGK embedding), so samples of positions of the embedding agree for similar
word sequences. Each repeat is one table of such samples. For each item length, repeats are added until simulated edits
are found at the target rate. What agrees in any repeat is then aligned exactly.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecograph.llm.storage import written
from ecograph.llm.tokens import in_slices

WORD = re.compile(r"\w+")
SAMPLED = 5  # positions of the embedding in one key, or fewer for long items
MOST_REPEATS = 512
SIMULATED = 4000  # edited copies for each item length, so that a recall of 0.999 can be told
WALKS = 8  # random walks, shared by the repeats in turn
OTHER, END = 0, 1  # codes of a word that no item has, and of what follows a sequence
LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("edits", T.IntegerType())])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


FACTORS = _mixed(np.arange(1, SAMPLED + 1, dtype="u8")) | np.uint64(1)


def embed(codes: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of each row: at each step a symbol is repeated or passed, as a random bit of it says.

    Walks end at three times the length in theory. Half of that is enough here, because most reach their row's end after
    two thirds, and what follows is alike for all.
    """
    rows, length = codes.shape
    symbols = np.hstack([codes, np.full((rows, 1), END, codes.dtype)]).astype("u8").ravel()
    coins = _mixed(symbols + np.uint64((walk + 1) * 0x9E3779B97F4A7C15 & 2**64 - 1))  # one bit of these for each step
    at = np.arange(rows) * (length + 1)
    end, out = at + length, np.empty((3 * length // 2, rows), "u8")
    for step in range(len(out)):
        out[step] = symbols[at]
        at = np.minimum(at + (coins[at] >> np.uint64(step % 64) & np.uint64(1)).view("i8"), end)
    return out.T


def _positions(length: int, repeat: int, sampled: int) -> np.ndarray:
    return np.random.default_rng(repeat).integers(0, length, SAMPLED)[:sampled]


def _keys(embedded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """One number for each row from the symbols at the sampled ``positions``."""
    return sum(embedded[:, position] * factor for position, factor in zip(positions, FACTORS))


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edits that turn ``item`` into a stretch of ``words``, and where the first such stretch ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, "i8")
    for i, symbol in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (words != symbol)]))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Tables of sampled embeddings of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_words: int, target_recall: float):
        self.edit_share = edit_share
        self.vocabulary: dict[str, int] = {}
        self.items: dict[int, np.ndarray] = {}
        by_length = defaultdict(list)
        for item, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) >= min_words:
                self.items[item] = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words])
                by_length[len(words)].append(item)
        self.by_length = {n: np.array(ids) for n, ids in sorted(by_length.items())}
        self.words = {n: np.zeros(len(self.vocabulary) + 2, bool) for n in self.by_length}
        for length, ids in self.by_length.items():
            self.words[length][np.concatenate([self.items[i] for i in ids])] = True
        self.plans = {n: self._enough_repeats(n, target_recall) for n in self.by_length}
        self.tables = {}
        for length, ids in self.by_length.items():
            codes = np.array([self.items[i] for i in ids])
            embedded = [embed(codes, w) for w in range(WALKS)]
            sampled, repeats = self.plans[length]
            for repeat in range(repeats):
                positions = _positions(embedded[0].shape[1], repeat, sampled)
                keys = _keys(embedded[repeat % WALKS], positions)
                order = np.argsort(keys, kind="stable")
                self.tables[length, repeat] = positions, keys[order], ids[order]

    def edits(self, length: int) -> int:
        return int(self.edit_share * length)

    def _enough_repeats(self, length: int, target: float) -> tuple[int, int]:
        """How many positions to sample, and in how many repeats, to find ``target`` of items with all allowed edits.

        Edits shift what follows in the embedding, so the longer an item, the fewer positions agree.
        """
        rng = np.random.default_rng(length)
        ids = self.by_length[length]
        agree = [[] for _ in range(WALKS)]
        rows = max(1, 4_000_000 // length)
        for first in range(0, SIMULATED, rows):
            whole = [self.items[ids[i % len(ids)]] for i in range(first, min(first + rows, SIMULATED))]
            edited = []
            for words in map(np.ndarray.tolist, whole):
                for _ in range(self.edits(length)):
                    at = int(rng.integers(len(words)))
                    words[at:at + 1] = [[], [OTHER], [words[at], OTHER]][rng.integers(3)]
                edited.append(words[:length] + [OTHER] * (length - len(words)))
            for walk, parts in enumerate(agree):
                parts.append(embed(np.array(whole), walk) == embed(np.array(edited), walk))
        agree = [np.concatenate(parts) for parts in agree]
        for sampled in range(SAMPLED, 0, -1):
            missed = np.ones(SIMULATED, bool)
            for repeat in range(MOST_REPEATS):
                same = agree[repeat % WALKS]
                missed &= ~same[:, _positions(same.shape[1], repeat, sampled)].all(1)
                if repeat + 1 >= WALKS and missed.sum() <= (1 - target) * SIMULATED:
                    return sampled, repeat + 1
        raise ValueError(f"{MOST_REPEATS} repeats do not find {target} of the edited items of {length} words")

    def candidates(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """(window start, item) wherever a window of ``codes`` and an item agree in some repeat."""
        known = np.cumsum(np.concatenate([[0], codes != OTHER]), dtype="i4")
        found = set()
        for length in self.by_length:
            if len(codes) < length:
                continue
            # After the most edits allowed, the window that starts with an item still has this many of its words.
            least = length - self.edits(length)
            starts = np.flatnonzero(known[length:] - known[:-length] >= least)
            for part in (starts[i:i + 8192] for i in range(0, len(starts), 8192)):
                windows = codes[part[:, None] + np.arange(length)]
                own = self.words[length][windows].sum(1) >= least
                part, windows = part[own], windows[own]
                if not len(part):
                    continue
                # Texts that repeat a phrase have the same windows over and over.
                weights = _mixed(np.arange(1, length + 1, dtype="u8"))
                _, first_of, same = np.unique((windows.astype("u8") * weights).sum(1), return_index=True, return_inverse=True)
                embedded = [embed(windows[first_of], w) for w in range(WALKS)]
                for repeat in range(self.plans[length][1]):
                    positions, keys, ids = self.tables[length, repeat]
                    own = _keys(embedded[repeat % WALKS], positions)
                    first, last = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                    if not (last > first).any():
                        continue
                    first, last = first[same], last[same]
                    for row in np.flatnonzero(last > first):
                        found.update((int(part[row]), int(i)) for i in ids[first[row]:last[row]])
        return found

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the passages that match an item as code point ranges, once for each place and item."""
        coded = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            coded.append(np.fromiter(map(self.vocabulary.get, words, itertools.repeat(OTHER)), "i4", len(words)))
        # Windows over the border of two texts hold more foreign words than any item may have edits.
        border = self.edits(max(self.by_length, default=0)) + 1
        begins = np.cumsum([0] + [len(words) + border for words in coded])
        foreign = np.full(border, OTHER, "i4")
        codes = np.concatenate([part for words in coded for part in (words, foreign)] or [foreign])
        found, done = [[] for _ in texts], {}
        present = np.zeros(len(self.vocabulary) + 2, bool)
        for start, item in sorted(self.candidates(codes)):
            text = int(np.searchsorted(begins, start, "right")) - 1
            begin, end = int(begins[text]), int(begins[text]) + len(coded[text])
            own = self.items[item]
            slack = self.edits(len(own))
            if start < done.get(item, -1):
                continue
            first = max(begin, start - slack)
            stretch = codes[first:min(end, start + len(own) + slack)]
            # Each edit loses at most one of the item's words, and counting them takes far less time than aligning.
            present[stretch] = True
            shared = np.count_nonzero(present[own])
            present[stretch] = False
            if shared < len(own) - slack:
                continue
            edits, size = align(own, stretch)
            if edits > slack:
                continue
            last = first + size
            _, size = align(own[::-1], codes[first:last][::-1])
            spans = [m.span() for m in WORD.finditer(texts[text])]
            found[text].append({"item_id": item, "start": spans[last - size - begin][0],
                                "end": spans[last - 1 - begin][1], "edits": edits})
            done[item] = last
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", edit_share: float = 0.1, min_words: int = 8, target_recall: float = 0.999,
               block_items: int = 20_000) -> DataFrame:
    """``docs`` with ``leaks``: an array of (item_id, start, end, edits), empty where no benchmark item occurs.

    An item occurs where a passage differs from it by at most ``edit_share`` of its words. Items under ``min_words``
    words, as well as null and empty ones, are too short to tell a leak from chance and match nothing. A null text holds
    no leaks. Rows stay as they are, also repeated ones and those with null ids; an input column ``leaks`` is replaced.

    ``target_recall`` is the share of passages with all allowed edits to find. It holds for each item length, and an error
    is raised where it can't be reached.

    Nothing is shuffled. Items are sent to the tasks in blocks of ``block_items``, and a larger benchmark takes a pass
    over the stored documents for each block.
    """
    docs = docs.withColumn("leaks", F.array().cast(T.ArrayType(LEAK)))
    schema = docs.schema
    at = docs.columns.index("leaks")
    leak_type = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("edits", pa.int32())]))
    waiting = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")).toLocalIterator()
    blocks = iter(lambda: [tuple(r) for r in itertools.islice(waiting, block_items)], [])
    for number, items in enumerate(blocks):
        index = ItemIndex(items, edit_share, min_words, target_recall)
        if number:
            docs = written(docs, "leaks")

        def search(batches, index=index):
            for batch in batches:
                more = [f for texts in in_slices(batch.column(text_col), 10_000, 30_000_000) for f in index.leaks(texts)]
                found = [known + new for known, new in zip(batch.column(at).to_pylist(), more, strict=True)]
                yield batch.set_column(at, "leaks", pa.array(found, leak_type))

        docs = docs.mapInArrow(search, schema)
    return docs
