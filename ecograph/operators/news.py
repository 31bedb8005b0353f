"""News index operators: validation, selection by date/region/theme, and theme counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.functions.text import any_like_contains, like_contains
from ecograph.functions.timeparse import compact_time_to_timestamp, compact_time_valid, date_lower_bound

# Defaults of the build job: region code and themes of interest.
DEFAULT_REGION = "NP"
DEFAULT_THEMES = ["ENV_WATER", "ENV_POLLUTION", "DEFORESTATION", "ENV_MINING"]


def distinct_records(news: DataFrame) -> DataFrame:
    """One row per record id; re-delivered records are whole-row copies."""
    return news.dropDuplicates(["GKGRECORDID"])


def with_parsed_time(news: DataFrame) -> DataFrame:
    return (
        news.withColumn("event_timestamp", compact_time_to_timestamp(F.col("Date")))
        .withColumn("event_date", F.to_date("event_timestamp"))
        .withColumn("valid", compact_time_valid(F.col("Date")))
    )


def parse_compact_time(news: DataFrame) -> DataFrame:
    """Per distinct record: its timestamp, calendar date and whether ``Date`` is valid."""
    return with_parsed_time(distinct_records(news.select("GKGRECORDID", "Date"))).select(
        "GKGRECORDID", "event_timestamp", "event_date", "valid"
    )


def theme_match(themes_col, themes: list[str]):
    return F.coalesce(any_like_contains(themes_col, themes), F.lit(False))


def region_match(locations_col, region_code: str):
    return F.coalesce(like_contains(locations_col, region_code), F.lit(False))


def select_news(
    news: DataFrame,
    as_of: dt.date,
    days_ago: int = 1,
    region_code: str = DEFAULT_REGION,
    themes: list[str] | None = None,
    limit: int | None = 10,
) -> DataFrame:
    """Newest valid records on or after ``as_of - days_ago`` whose Locations contain the
    region and whose Themes contain any theme (SQL LIKE containment, case-sensitive).

    Ordered by Date descending then id ascending; ``limit=None`` keeps all.
    """
    themes = DEFAULT_THEMES if themes is None else themes
    if not themes:
        raise ValueError("the theme list must not be empty")
    cutoff = as_of - dt.timedelta(days=days_ago)
    # The bound on the raw integer reaches the Parquet scan; the parsed test is exact.
    df = news.filter(F.col("Date") >= F.lit(date_lower_bound(cutoff)))
    df = df.filter(region_match(F.col("Locations"), region_code) & theme_match(F.col("Themes"), themes))
    df = with_parsed_time(df).filter(F.col("valid") & (F.col("event_date") >= F.lit(cutoff)))
    df = distinct_records(df)
    out = df.select(
        F.col("GKGRECORDID").alias("gkg_id"), F.col("DocumentIdentifier").alias("url"), "event_timestamp", "Date"
    )
    if limit is not None:
        out = out.orderBy(F.col("Date").desc(), F.col("gkg_id").asc()).limit(limit)
    return out.drop("Date")


def split_valid(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with reason 'bad_id' or 'bad_date')."""
    df = news.withColumn(
        "reason",
        F.when(F.col("GKGRECORDID").isNull() | (F.regexp_replace("GKGRECORDID", r"(?U)\s", "") == ""), F.lit("bad_id"))
        .when(~compact_time_valid(F.col("Date")), F.lit("bad_date")),
    )
    good = df.filter(F.col("reason").isNull()).drop("reason")
    bad = df.filter(F.col("reason").isNotNull())
    return good, bad


def clean_news(good: DataFrame) -> DataFrame:
    """One row per record id of validated rows, in the clean-table layout."""
    return distinct_records(good).select(
        F.col("GKGRECORDID").alias("gkg_id"),
        F.col("DocumentIdentifier").alias("url"),
        compact_time_to_timestamp(F.col("Date")).alias("event_timestamp"),
        F.col("Themes").alias("themes"),
        F.col("Locations").alias("locations"),
    )


def theme_daily_counts(news: DataFrame) -> DataFrame:
    """Records per (date, theme); a theme listed twice in a record counts once."""
    df = with_parsed_time(distinct_records(news.select("GKGRECORDID", "Date", "Themes"))).filter("valid")
    themes = F.array_distinct(F.filter(F.split(F.col("Themes"), ";"), lambda t: t != ""))
    return (
        df.select("event_date", F.explode(themes).alias("theme"))
        .groupBy("event_date", "theme")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
