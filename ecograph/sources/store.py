"""The stored graph tables: complete batches, logged, with validated merges and updates across tables.

A table is a folder of batches, each a Parquet folder of its own, and a log that names the finished ones. Batches are
logged in one small file after all of their rows are written, and readers read only logged batches. So a job that stops
at any moment leaves either all rows of a commit or none, also where the commit covers several tables.

A batch adds rows, replaces the whole table, or updates rows: then its rows take the place of older ones with the same key
when the table is read. An update writes only the rows that it changes.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecograph.sources.schemas import KG_EMBEDDED, KG_ENRICHED, REJECTS, REPLIES

LOG = "number long, table string, batch string, replaces boolean, key string"
# Names of batches begin with their commit's number in the log, so later ones are greater. Spark reads them from the folders.
BATCH = "_batch_name"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target columns by name, in stored order, cast to stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Write(NamedTuple):
    """Rows for a table: added, in place of the whole table, or in place of rows with the same ``key``."""

    table: StoredTable
    rows: DataFrame
    replaces: bool = False
    key: str | None = None


class CommitLog:
    """Names the finished batches of one or more tables. One job writes at a time; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> list:
        """All entries in order: one small row for each batch that was ever finished."""
        try:
            return self.spark.read.schema(LOG).parquet(self.path).orderBy("number").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def commit(self, *writes: Write) -> None:
        """Write rows to several tables at once. Readers see all of them or none."""
        entries = self.entries()
        number = entries[-1]["number"] + 1 if entries else 0
        named = []
        for table, rows, replaces, key in writes:
            batch = f"{number:012d}-{uuid.uuid4().hex}"
            conform(rows, table.schema).write.parquet(f"{table.path}/batches/{BATCH}={batch}")
            named.append((number, table.name, batch, replaces, key))
        self.spark.createDataFrame(named, LOG).coalesce(1).write.mode("append").parquet(self.path)


class StoredTable:
    """A table of logged batches under ``path``. Tables that are changed together share a ``log``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, log: CommitLog | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.name, self.log = path.rsplit("/", 1)[-1], log or CommitLog(spark, f"{path}/log")

    def read(self) -> DataFrame:
        """The rows of all finished batches since the last that replaced the table, without those updated since."""
        log = [entry for entry in self.log.entries() if entry["table"] == self.name]
        first = max((i for i, entry in enumerate(log) if entry["replaces"]), default=0)
        if not log:
            return self.spark.createDataFrame([], self.schema)

        def rows(entries):
            reader = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())]))
            reader = reader.option("basePath", f"{self.path}/batches")
            return reader.parquet(*[f"{self.path}/batches/{BATCH}={entry['batch']}" for entry in entries])

        found = rows(log[first:])
        for key in sorted({entry["key"] for entry in log[first:] if entry["key"]}):
            updates = rows([entry for entry in log[first:] if entry["key"] == key])
            latest = updates.groupBy(key).agg(F.max(BATCH).alias("_latest"))
            found = found.join(latest, key, "left").where(F.coalesce(F.col(BATCH) >= F.col("_latest"), F.lit(True)))
            found = found.drop("_latest")
        return found.select(*self.schema.names)

    def write(self, rows: DataFrame, replaces: bool = False) -> None:
        """Add ``rows`` as one batch, or make them the whole table. They count once everything is written."""
        self.log.commit(Write(self, rows, replaces))

    def merge(self, batch: DataFrame, key: str) -> None:
        """Upsert ``batch`` by ``key``: its rows win, and no row is deleted. Only its rows are written.

        A null or repeated key in the batch raises ``MergeError`` before anything is written.
        """
        bad = batch.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
        if not bad.isEmpty():
            raise MergeError(f"merge batch has a null or repeated {key}")
        self.log.commit(Write(self, batch, key=key))


class GraphStore:
    """kg_enriched, kg_embedded, repaired places, the quarantine, live replies and counts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.log = CommitLog(spark, f"{root}/log")

        def table(name, schema):
            return StoredTable(spark, f"{root}/{name}", schema, self.log)

        self.enriched_table = table("kg_enriched", KG_ENRICHED)
        self.embedded_table = table("kg_embedded", KG_EMBEDDED)
        self.repairs_table = table("repaired_places", REPAIRS)
        self.rejects_table = table("rejects", REJECTS_WITH_RUN)
        self.replies_table = table("replies", REPLIES)
        self.stage_counts_table = table("stage_counts", STAGE_COUNTS)
        self.article_counts_table = table("article_counts", ARTICLE_COUNTS)

    def enriched(self) -> DataFrame:
        return self.enriched_table.read()

    def embedded(self) -> DataFrame:
        return self.embedded_table.read()

    def rejects(self) -> DataFrame:
        return self.rejects_table.read()

    def update_events(self, changes: DataFrame, *more: Write) -> None:
        """Set columns of stored events to the values in ``changes``, in both graph tables and in one commit.

        ``changes`` has one row for each event, with ``event_id`` and the columns to set. ``more`` joins the commit.
        """
        columns = [name for name in changes.columns if name != "event_id"]
        self.log.commit(*(Write(table, table.read().drop(*columns).join(changes, "event_id"), key="event_id")
                          for table in (self.enriched_table, self.embedded_table)), *more)


REJECTS_WITH_RUN = T.StructType(list(REJECTS.fields) + [T.StructField("run_id", T.StringType())])
STAGE_COUNTS = T.StructType([T.StructField("stage", T.StringType()), T.StructField("n_rows", T.LongType()),
                             T.StructField("run_id", T.StringType())])
ARTICLE_COUNTS = T.StructType([
    T.StructField("gkg_id", T.StringType()), T.StructField("has_text", T.BooleanType()), T.StructField("outcome", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in ("n_parsed", "n_grounded", "n_enriched", "n_loaded")],
    T.StructField("run_id", T.StringType())])
REPAIRS = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("old_latitude", T.DoubleType()),
                        T.StructField("old_longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
                        T.StructField("longitude", T.DoubleType()), T.StructField("repaired_at", T.TimestampType())])


class MergeError(ValueError):
    """A merge batch with a null or repeated key."""
