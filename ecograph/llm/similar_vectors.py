"""Link near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Vectors are rounded to 8-bit steps. The products of two tiles of such vectors, with a bound on what rounding can have
changed, rule out nearly all pairs. Only pairs that may reach the threshold are computed again from the full vectors.

A tile pair returns no pairs but, for each vector with links, their number and the smallest vector that they lead to
there. So a large group of copies costs one row for each member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.llm.storage import written
from ecograph.operators.graph import connected_components
from ecograph.operators.skew import salted_join

TILE_BYTES = 16 * 1024 * 1024  # of full vectors in one tile
SIDE = 1024  # rows of the blocks that are multiplied at once
SPAN = 1024  # components whose 8-bit products float32 adds up without rounding: 1024 * 127^2 < 2^24
SLACK = 1e-9  # more than double precision can be off by


class RoundedVectors:
    """Rows scaled to length 1 and rounded to whole steps from -127 to 127, with the length of what rounding took."""

    def __init__(self, rows: np.ndarray):
        unit = rows / np.sqrt((rows * rows).sum(1, keepdims=True))
        self.step = np.abs(unit).max(1) / 127
        self.steps = np.rint(unit / self.step[:, None]).astype("i1")
        self.error = np.sqrt(((unit - self.steps * self.step[:, None]) ** 2).sum(1))

    def highest_cosines(self, own: slice, other: RoundedVectors, others: slice) -> np.ndarray:
        """For each pair a cosine that the full vectors can't exceed.

        With x = x' + e and y = y' + f, where x' and y' are the rounded vectors, x.y = x'.y' + x'.f + e.y. As |y| is 1
        and |x'| at most 1 + |e|, the last two terms are at most (1 + |e|) |f| + |e|.
        """
        a, b = self.steps[own], other.steps[others]
        product = sum(a[:, i:i + SPAN].astype("f4") @ b[:, i:i + SPAN].T.astype("f4") for i in range(0, a.shape[1], SPAN))
        e, f = self.error[own, None], other.error[None, others]
        return product * self.step[own, None] * other.step[None, others] + (1 + e) * f + e + SLACK


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row by row in double precision."""
    return (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1)))


def merge_groups(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Update each row's group, named by its smallest row, for links between the rows ``one`` and ``other``."""
    while len(one):
        a, b = group[one], group[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        leads_to = np.arange(len(group))
        np.minimum.at(leads_to, np.maximum(a, b), np.minimum(a, b))
        while (leads_to[leads_to] != leads_to).any():
            leads_to = leads_to[leads_to]
        group[:] = leads_to[group]


def linked_rows(rows: np.ndarray, copies: np.ndarray, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row: how many vectors it is linked with, and the smallest row that links lead to.

    Rows from ``split`` on are compared with those before it; if there are none before it, all with each other.
    ``copies`` says how many vectors each row stands for.
    """
    # Powers of two change no digits, and keep squares of very large and very small components in range.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])
    rounded, count, group = RoundedVectors(rows), np.zeros(len(rows), "i8"), np.arange(len(rows))
    for i in range(0, split or len(rows), SIDE):
        own = slice(i, min(i + SIDE, split or len(rows)))
        for j in range(split or i, len(rows), SIDE):
            near = rounded.highest_cosines(own, rounded, slice(j, j + SIDE)) >= threshold
            one, other = np.nonzero(np.triu(near, 1) if i == j else near)
            for k in range(0, len(one), 65_536):
                a, b = one[k:k + 65_536] + i, other[k:k + 65_536] + j
                linked = cosines(rows[a], rows[b]) >= threshold
                a, b = a[linked], b[linked]
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                merge_groups(group, a, b)
    return count, group


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", label_col: str = "label",
                    vector_col: str = "embedding") -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Two vectors are linked if their labels and lengths are equal and their cosine is at least ``threshold``. ``kept`` is
    true for one vector of each component. Vectors that are null, empty or all zeros, or hold a null or non-finite
    component, and those without a label are linked with nothing. So are rows with a null id, whose component is null and
    which are kept. Every row is returned, also where ids repeat: each has its own links, and all of them one component.
    No rows give none.

    Equal vectors are compared once. A label's vectors are dealt into tiles of at most about ``TILE_BYTES``, and each
    two tiles are compared in one task, so the work grows with the square of a label's distinct vectors.
    """
    found = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists(
        "v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    found = written(found.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    rows = found.where("usable").drop("usable")
    sets = rows.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    sets = written(sets.withColumn("set", F.monotonically_increasing_id()), "distinct-vectors")

    size = F.size("v").alias("size")
    tiles = sets.groupBy("label", size).agg(F.ceil(F.count("*") * F.col("size") * 8 / TILE_BYTES).alias("tiles"))
    dealt = sets.withColumn("size", size).join(tiles, ["label", "size"])
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("set"), "tiles"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    dealt = dealt.withColumn("x", F.least("tile", "other")).withColumn("y", F.greatest("tile", "other"))

    def compare(table):
        table = table.sort_by("tile")
        tile = table.column("tile").to_numpy()
        lists = table.column("v").combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(table), -1)
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        split = int(np.searchsorted(tile, y)) if x != y else 0
        if x != y and split in (0, len(table)):  # one of the two tiles is empty
            return table.slice(0, 0).select(["set", "first", "first", "copies"]).rename_columns(LINKED)
        count, group = linked_rows(values, table.column("copies").to_numpy(), split, threshold)
        first = table.column("first").combine_chunks()
        at = pa.array(np.flatnonzero(count))
        return pa.table([table.column("set").combine_chunks().take(at), first.take(at),
                         first.take(pa.array(group)).take(at), pa.array(count).take(at)], LINKED)

    id_type = rows.schema["id"].dataType.simpleString()
    sent = dealt.select("label", "size", "x", "y", "tile", "set", "first", "copies", "v")
    links = written(sent.groupBy("label", "size", "x", "y").applyInArrow(
        compare, f"set long, src {id_type}, dst {id_type}, n long"), "links")

    others = links.groupBy("set").agg(F.sum("n").alias("n"))
    sets = sets.join(others, "set", "left").select(
        "label", "v", "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    # A group of equal vectors can hold a large part of all rows, so its rows are split for the join.
    members = written(salted_join(rows, sets, ["label", "v"], ["id"]).select("id", "first", "n_links"), "members")
    edges = links.select("src", "dst").unionByName(members.select(F.col("id").alias("src"), F.col("first").alias("dst")))
    components = connected_components(members, edges)
    rest = found.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"))
    out = members.select("id", "n_links").unionByName(rest).join(components, "id", "left")
    component = F.coalesce("label", "id")
    return out.select(F.col("id").alias(id_col), "n_links", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


LINKED = ["set", "src", "dst", "n"]
