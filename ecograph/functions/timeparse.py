"""Parsing of the news index's compact 14-digit publication time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_time_parts(date_col: Column) -> dict[str, Column]:
    """Split a yyyyMMddHHmmss integer into its six fields by integer arithmetic."""
    d = date_col.cast("long")
    return {
        "year": (d / F.lit(10**10)).cast("long"),
        "month": F.pmod((d / F.lit(10**8)).cast("long"), F.lit(100)),
        "day": F.pmod((d / F.lit(10**6)).cast("long"), F.lit(100)),
        "hour": F.pmod((d / F.lit(10**4)).cast("long"), F.lit(100)),
        "minute": F.pmod((d / F.lit(100)).cast("long"), F.lit(100)),
        "second": F.pmod(d, F.lit(100)),
    }


def compact_time_valid(date_col: Column) -> Column:
    """True when the value has exactly 14 digits and names a real calendar time."""
    p = compact_time_parts(date_col)
    ts = _make_ts(p)
    cond = (
        date_col.isNotNull()
        & (date_col >= F.lit(10**13))
        & (date_col < F.lit(10**14))
        & p["month"].between(1, 12)
        & p["day"].between(1, 31)
        & p["hour"].between(0, 23)
        & p["minute"].between(0, 59)
        & p["second"].between(0, 59)
        & ts.isNotNull()
    )
    return F.coalesce(cond, F.lit(False))


def _make_ts(p: dict[str, Column]) -> Column:
    # try_make_timestamp_ntz returns null for impossible dates such as 30 February.
    return F.try_make_timestamp_ntz(
        p["year"].cast("int"), p["month"].cast("int"), p["day"].cast("int"),
        p["hour"].cast("int"), p["minute"].cast("int"), p["second"].cast("int"),
    )


def compact_time_to_timestamp(date_col: Column) -> Column:
    """timestamp_ntz of a valid compact time, null otherwise; independent of the session zone."""
    return F.when(compact_time_valid(date_col), _make_ts(compact_time_parts(date_col)))


def date_lower_bound(cutoff_date) -> int:
    """The smallest compact integer on ``cutoff_date``; a pushdown-friendly bound on raw ``Date``."""
    return int(cutoff_date.strftime("%Y%m%d")) * 1_000_000
