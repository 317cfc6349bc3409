"""Reading the raw tables the jobs receive, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str) -> StructType:
    return read_table(spark, root, name).schema


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of Parquet files.

    The schema is taken from the files present now and declared to the stream,
    so new files must keep it.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema(spark, root, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A one-file table: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on whatever file system the path lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system the path lives."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
