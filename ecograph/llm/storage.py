"""Files and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ecograph.session import new_run_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """The URI of a fresh folder that every executor can read and write."""
    uri = new_run_dir(spark, label)
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return uri


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder and read again.

    Later steps read the stored rows instead of computing them again, and a lost executor takes no rows with it.
    """
    spark = df.sparkSession
    path = shared_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI and the folder's path in it, for use inside tasks."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path
