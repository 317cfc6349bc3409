"""Intermediate tables in the shared work folder, so that lost executors cost a re-read, not a re-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back."""
    spark = frame.sparkSession
    path = f"{fresh_work_dir(spark, purpose)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def stored_for_now(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large table that nothing reads after the ``with`` block: its new folder is removed then."""
    spark = frame.sparkSession
    path = f"{fresh_work_dir(spark, purpose)}/table"
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Id lists up to so many rows (16 bytes each) are sent to all executors; longer ones are joined by a shuffle.
SMALL_IDS = 2_000_000


def small_or_shuffled(ids: DataFrame, most: int = SMALL_IDS) -> DataFrame:
    """Mark a stored table of ids for broadcasting if it has at most ``most`` rows."""
    return F.broadcast(ids) if ids.count() <= most else ids
