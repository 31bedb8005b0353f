"""Splitting of hot join keys.

A grid cell around a busy place can hold a large share of all rows. Before an
equi-join on such keys, the hot keys are found with one cheap aggregate, the big
side's rows of a hot key are spread over several salt values and the small side's
rows of that key are copied once per salt. All hot keys are split, and Spark picks
the join with the table of hot keys by that table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, keys: list[str], rows_per_split: int) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and their number of splits."""
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") > rows_per_split)
    return hot.select(*keys, F.ceil(F.col("_n") / F.lit(rows_per_split)).cast("int").alias("_splits"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    salt_source: list[str],
    rows_per_split: int = 2_000_000,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``keys`` with hot keys of ``big`` split across salts.

    ``salt_source`` columns of ``big`` spread its rows of a hot key; rows of ``small``
    for that key are replicated once per salt. Non-hot keys use salt 0 and are not copied.
    """
    hot = hot_keys(big, keys, rows_per_split)
    b = big.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_source), F.coalesce(F.col("_splits"), F.lit(1)).cast("long")).cast("int")
    ).drop("_splits")
    s = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    return b.join(s, keys + ["_salt"], how).drop("_salt")
