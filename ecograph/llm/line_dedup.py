"""Drop lines that many documents share, such as menus, notices and signatures."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, with A-Z in lower case."""
    ascii_only = F.length(line) == F.octet_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)), F.lit(BLANKS))


def _fingerprints(lines: Column, min_chars: int) -> Column:
    """One 128-bit key per line, null for lines whose key is shorter than ``min_chars``."""

    def one(line):
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.md5(key.cast("binary")))

    return F.transform(lines, one)


def drop_common_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Remove every line whose normalised key occurs in at least ``min_docs`` documents.

    Each row is one document; a repeated row counts again, also when ids repeat or are null. A null text is one empty
    line. Lines with keys under ``min_chars`` code points always stay. Returns the input columns with the shortened
    text, plus ``n_lines`` (before dropping) and ``n_dropped``, which replace input columns of these names.

    Only fingerprints and positions are shuffled by line. A line that a third of all documents hold is counted by
    partial sums, and the join that marks it may be split, because nothing has to be kept together by line.
    """
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Rows with equal id and text have the same positions to drop, so these two identify a row well enough.
    packed = packed.select("row", F.coalesce(F.col(f"row.{id_col}").cast("string"), F.lit("")).alias("id"),
                           F.xxhash64(text).alias("text_hash"))
    keys = _fingerprints(F.split(text, "\n", -1), min_chars)

    common = packed.select(F.explode(F.array_distinct(keys)).alias("key")).where("key is not null")
    common = common.groupBy(F.unhex("key").alias("key")).count().where(F.col("count") >= min_docs).select("key")
    places = packed.select("id", "text_hash", F.posexplode(keys).alias("position", "key")).where("key is not null")
    dropped = (places.withColumn("key", F.unhex("key")).join(common, "key", "left_semi")
               .groupBy("id", "text_hash").agg(F.collect_set("position").alias("positions")))

    @F.pandas_udf("string")
    def without(texts: pd.Series, positions: pd.Series) -> pd.Series:
        def kept(value, drop):
            if drop is None:
                return value
            drop = set(drop)
            return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in drop)

        return pd.Series([kept(t, p) for t, p in zip(texts, positions, strict=True)], dtype=object)

    joined = packed.join(dropped, ["id", "text_hash"], "left")
    n_dropped = F.coalesce(F.size("positions"), F.lit(0)).cast("long")
    n_lines = F.size(F.split(text, "\n", -1)).cast("long")
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    at = [c for c in docs.columns if c not in ("n_lines", "n_dropped")].index(text_col)
    columns.insert(at, without(text, "positions").alias(text_col))
    return joined.select(*columns, n_lines.alias("n_lines"),
                         F.when(F.col("positions").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"))
