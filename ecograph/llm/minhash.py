"""Group near-duplicate documents with a MinHash LSH forest.

Each distinct set of word shingles gets one signature, which is sorted in several rotated orders. Similar sets share long
prefixes in some order and so become neighbours there. Links between neighbours, confirmed on the full shingle sets, join
most copies at little cost. Then all sets that share the first values of an order, but are still apart, are compared with
each other, however many they are.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.llm.storage import written
from ecograph.operators.graph import connected_components

ORDERS, STEP = 16, 4  # each order starts at another part of the signature
VALUES = ORDERS * STEP
REACH = 12  # how far apart in an order two neighbours may be
SLICE_ROWS = 1024  # of a region, as many as one task compares with as many others
SLICE_SHINGLES = 4_000_000  # and no more than about this many shingles, so that few long texts fill a slice too
BLOCK_ROWS = 65_536
MULTIPLIERS, OFFSETS = np.random.default_rng(7).integers(0, 2**64, (2, VALUES, 1), "u8")
MULTIPLIERS |= np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, of all words if there are fewer, or none without words.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), "u8", len(found))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    runs = hashes[:count].copy()
    for i in range(1, size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    return np.unique(runs)


def signature(hashes: np.ndarray) -> bytes:
    """One byte of the smallest value for each of the hash functions."""
    least = np.full((VALUES, 1), 2**64 - 1, "u8")
    for at in range(0, len(hashes), 4096):
        values = hashes[None, at:at + 4096] * MULTIPLIERS + OFFSETS
        least = np.minimum(least, values.min(1, keepdims=True))
    return (least >> np.uint64(20)).astype("u1").tobytes()


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    id_type = docs.schema["id"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                signatures.append(signature(own) if len(own) else None)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                                              "digest": pa.array(digests, pa.binary()),
                                              "signature": pa.array(signatures, pa.binary())})

    return docs.mapInArrow(measure, f"id {id_type}, n_shingles long, digest binary, signature binary")


def _spread(similarity: float) -> float:
    """Standard deviation of the share of values that agree in two sets of this similarity."""
    return (similarity * (1 - similarity) / VALUES) ** 0.5


def _least_alike(similarity: float) -> float:
    return VALUES * (similarity - 4 * _spread(similarity))


def neighbours(tree: np.ndarray, values: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Candidate pairs among rows in sorted order: two row numbers, how many values agree, is one a region's centre.

    Rows that share the first values form a region. In a region of more than ``REACH`` rows each row is also paired with
    the one nearest to what most of them have, which ties together copies of one document that differ in different
    places. Rows surely similar to it need no distant neighbours.
    """
    least, surely = _least_alike(similarity), VALUES * (similarity + _spread(similarity))
    rows = len(values)
    new = np.ones(rows, bool)
    new[1:] = (tree[1:] != tree[:-1]) | (values[1:, :STEP] != values[:-1, :STEP]).any(1)
    borders = np.append(np.flatnonzero(new), rows)
    settled, found = np.zeros(rows, bool), []
    for first, end in zip(borders[:-1], borders[1:], strict=True):
        if end - first <= REACH:
            continue
        region = values[first:end]
        usual = np.array([np.bincount(column).argmax() for column in region.T])
        centre = int((region == usual).sum(1).argmax())
        alike = (region == region[centre]).sum(1)
        settled[first:end] = alike >= surely
        own = np.flatnonzero(alike >= least)
        own = own[own != centre]
        found.append((own + first, np.full(len(own), first + centre), alike[own], np.ones(len(own), bool)))
    for apart in range(1, min(REACH, rows - 1) + 1):
        keep = tree[apart:] == tree[:-apart]
        if apart > 1:
            keep &= ~(settled[apart:] & settled[:-apart])
        own = np.flatnonzero(keep)
        alike = (values[own] == values[own + apart]).sum(1)
        own, alike = own[alike >= least], alike[alike >= least]
        found.append((own, own + apart, alike, np.zeros(len(own), bool)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.empty(0, "i8"),) * 4


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a < b) of set ids that may be similar, with ``alike`` and ``central``, for sets (id, signature)."""
    id_type = sets.schema["id"].dataType.simpleString()
    turned = [F.struct(F.lit(t).alias("tree"), F.concat(
        F.substring("signature", t * STEP + 1, VALUES), F.substring("signature", 1, t * STEP)).alias("turned"))
        for t in range(ORDERS)]
    orders = sets.select("id", F.explode(F.array(*turned)).alias("o")).select("o.tree", "o.turned", "id")

    def compare(batches):
        def pairs(table):
            values = np.frombuffer(b"".join(table.column("turned").to_pylist()), "u1").reshape(-1, VALUES)
            a, b, alike, central = neighbours(table.column("tree").to_numpy(), values, similarity)
            ids = table.column("id").combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b)),
                                               pa.array(alike.astype("i4")), pa.array(central.astype("?"))],
                                              ["a", "b", "alike", "central"])

        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.table(batch)]) if held else pa.table(batch)
            if len(held) >= BLOCK_ROWS:
                yield pairs(held)
                held = held.slice(len(held) - REACH)
        if held:
            yield pairs(held)

    # Neighbours that a border parts are compared later, if they are still apart.
    ordered = orders.repartitionByRange("tree", "turned", "id").sortWithinPartitions("tree", "turned", "id")
    found = ordered.mapInArrow(compare, f"a {id_type}, b {id_type}, alike int, central boolean").where("a != b")
    return found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.max("alike").alias("alike"), F.max("central").alias("central"))


def pairs_apart(labels: np.ndarray, values: np.ndarray, sides: np.ndarray, tree: int,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that may be similar and have different labels.

    ``sides`` tells the two slices of a region apart; rows of one slice are not paired with each other then. Pairs that
    also share the first values of an earlier order are left to that one.
    """
    split = sides.min() != sides.max()
    names, own, counts = np.unique(labels, return_inverse=True, return_counts=True)
    # Of two rows with different labels, one at least is outside the largest group.
    outside = np.flatnonzero(sides == sides.min()) if split else np.flatnonzero(own != counts.argmax())
    found = []
    for row in outside:
        near = (values == values[row]).sum(1) >= _least_alike(similarity)
        near &= own != own[row]
        if split:
            near &= sides != sides[row]
        else:
            near &= (own == counts.argmax()) | (np.arange(len(own)) > row)
        others = np.flatnonzero(near)
        if len(others):
            shared = (values[others] == values[row]).reshape(-1, ORDERS, STEP).all(2)
            others = others[shared.argmax(1) == tree]
            found.append((np.full(len(others), row), others))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.empty(0, "i8"),) * 2


def joining_links(labels: np.ndarray, sets: list[np.ndarray], one: np.ndarray, other: np.ndarray,
                  similarity: float) -> np.ndarray:
    """Which of the candidate pairs to keep so that all groups that similar pairs connect stay connected.

    Pairs are row numbers. One that joins two groups is kept if the full sets are similar; within a group nothing is
    compared. So fewer pairs are kept than there are labels.
    """
    percent = round(100 * similarity)
    group = {label: label for label in np.unique(labels).tolist()}

    def root(label):
        while group[label] != label:
            group[label] = label = group[group[label]]
        return label

    kept = []
    for i, (a, b) in enumerate(zip(one.tolist(), other.tolist(), strict=True)):
        x, y = sets[a], sets[b]
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            continue
        first, second = root(labels[a].item()), root(labels[b].item())
        if first != second:
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both):
                group[second] = first
                kept.append(i)
    return np.array(kept, "i8")


def _links_apart(sets: DataFrame, named: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (src, dst) that join all similar sets with different labels, for sets (id, signature, n_shingles, label).

    Two sets meet if they share the first values of any order. Regions with several labels are dealt out in slices, and
    each slice outside the region's largest group meets every slice. First the signatures tell which sets may have a
    partner there. The texts of these follow, and the task that holds them confirms their links.
    """
    id_type = sets.schema["id"].dataType.simpleString()
    firsts = F.array(*(F.struct(F.lit(t).alias("tree"), F.substring("signature", t * STEP + 1, STEP).alias("first"))
                       for t in range(ORDERS)))
    placed = sets.select("id", "label", "signature", "n_shingles", F.explode(firsts).alias("o")).select(
        "o.*", "id", "label", "signature", "n_shingles")
    load = F.greatest(F.count("*") / SLICE_ROWS, F.sum("n_shingles") / SLICE_SHINGLES)
    groups = placed.groupBy("tree", "first", "label").agg(load.alias("load"))
    regions = groups.groupBy("tree", "first").agg(
        F.sum("load").alias("load"), F.max(F.struct("load", "label")).alias("main"), F.count("*").alias("labels"))
    whole = F.col("load") <= 1
    regions = regions.where("labels > 1").select(
        "tree", "first", F.col("main.label").alias("main"),
        F.when(whole, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("load") - F.col("main.load")))).alias("open"),
        F.when(whole, 0).otherwise(F.ceil("main.load")).alias("closed"))
    regions = written(regions, "regions")

    in_main = (F.col("label") == F.col("main")) & (F.col("closed") > 0)
    dealt = F.xxhash64("id")
    rows = placed.join(regions.hint("merge"), ["tree", "first"]).withColumn("slice", F.when(
        in_main, F.col("open") + F.pmod(dealt, "closed")).otherwise(F.pmod(dealt, "open")))
    met = F.when(in_main, F.col("open")).otherwise(F.col("open") + F.col("closed"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    rows = rows.select("tree", "first", F.least("slice", "other").alias("x"), F.greatest("slice", "other").alias("y"),
                       "slice", "id", "label", "signature")

    def candidates(table):
        """Labels by number, and the pairs that may be similar."""
        sides = table.column("slice").to_numpy()
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        if table.column("x")[0].as_py() != table.column("y")[0].as_py() and sides.min() == sides.max():
            return labels, np.empty(0, "i8"), np.empty(0, "i8")
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), "u1").reshape(-1, VALUES)
        return labels, *pairs_apart(labels, values, sides, table.column("tree")[0].as_py(), similarity)

    def with_partner(table):
        _, one, other = candidates(table)
        return table.take(pa.array(np.union1d(one, other)))

    def confirm(table):
        labels, one, other = candidates(table)
        own = [shingles(text.as_py(), words) for text in table.column("text")]
        kept = joining_links(labels, own, one, other, similarity)
        ids = table.column("id").combine_chunks()
        return pa.table({"src": ids.take(pa.array(one[kept])), "dst": ids.take(pa.array(other[kept]))})

    place = ["tree", "first", "x", "y"]
    near = written(rows.groupBy(*place).applyInArrow(with_partner, rows.schema), "sets-with-candidates")
    texts = near.join(named.hint("merge"), "id")
    return texts.groupBy(*place).applyInArrow(confirm, f"src {id_type}, dst {id_type}")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those pairs whose full shingle sets are similar."""
    percent = round(100 * similarity)

    def check(batches):
        shingles_of = functools.lru_cache(maxsize=8)(shingles)  # a region's centre recurs in row after row
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = shingles_of(one.as_py(), words), shingles_of(other.as_py(), words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    sides = sides.join(texts.select(F.col("id").alias("src"), F.col("text").alias("one")), "src")
    sides = sides.join(texts.select(F.col("id").alias("dst"), F.col("text").alias("other")), "dst")
    id_type = texts.schema["id"].dataType.simpleString()
    return sides.select("src", "dst", "one", "other").mapInArrow(check, f"src {id_type}, dst {id_type}")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``
    (whole percents). ``kept`` is true for one document of each component. Documents without words are linked with
    nothing. Rows with equal ids count as one document with links of all its texts. Rows with null ids take no part:
    their component is null, and they are kept.

    Equal sets are compared once. The links that join most sets are confirmed first, and then those between sets that
    are still apart, so large groups of copies cost about one comparison for each member. Many sets that are nearly, but
    not quite, similar enough are all compared with each other.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = written(_fingerprints(named, words), "fingerprints")
    usable = prints.where("id is not null")
    classes = usable.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"))
    classes = written(classes, "shingle-sets")
    sets = classes.select(F.col("first").alias("id"), "signature", "n_shingles")
    pairs = written(_candidates(sets, similarity), "candidate-pairs")

    involved = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    # Always by shuffle: the ids grow with the documents, so a copy for every task would not last.
    texts = written(named.join(involved.hint("merge"), "id", "left_semi"), "candidate-texts")

    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "alike", "central"))
    best = ends.groupBy("a").agg(F.max(F.struct("central", "alike", "b")).alias("best"))
    best = best.select(F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct()
    links = written(_confirmed(best, texts, words, similarity), "links")
    first = connected_components(involved, links).checkpoint()
    apart = pairs.join(best, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        apart = apart.join(first.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")), end)
    apart = apart.where("a_label != b_label").select("a", "b")
    links = links.unionByName(written(_confirmed(apart, texts, words, similarity), "links"))
    labelled = written(sets.join(connected_components(sets, links), "id"), "labelled-sets")
    more = written(_links_apart(labelled, named, words, similarity), "links")
    # Equal ids with several texts link the sets of these texts.
    repeated = usable.where("digest is not null").join(classes.select("digest", "first"), "digest").where("id != first")
    repeated = repeated.select(F.col("first").alias("src"), F.col("id").alias("dst"))
    links = links.unionByName(more).unionByName(repeated)
    labels = connected_components(usable, links)
    out = prints.select("id", "n_shingles").join(labels, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.col("label").alias("component_id"),
        F.coalesce(F.col("id") == F.col("label"), F.lit(True)).alias("kept"))
    return out
