"""Crawl operators: the latest usable page per URL reduced to body text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.functions.text import html_to_text


def latest_pages(crawl: DataFrame) -> DataFrame:
    """The latest successful fetch (status 200, html present) of each URL.

    ``max_by`` is a partial aggregate, so each map task ships at most one page per URL.
    """
    ok = crawl.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    best = ok.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "html"), F.struct("fetched_at", "fetch_id")).alias("b")
    )
    return best.select("url", F.col("b.fetch_id").alias("fetch_id"), F.col("b.html").alias("html"))


def page_text(crawl: DataFrame) -> DataFrame:
    """url, fetch_id, body text and its length in characters."""
    pages = latest_pages(crawl).withColumn("text", html_to_text(F.col("html")))
    return pages.select("url", "fetch_id", "text", F.length("text").cast("int").alias("n_chars"))
