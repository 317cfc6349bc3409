"""Global positions in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are first reduced to one row per key with its multiplicity (so a
key repeated very often costs nothing extra), the keys are range-partitioned,
each partition numbers its own keys, and a table with one row per partition
(its size bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def key_positions(df: DataFrame, key: str, extra_aggs: list | None = None) -> DataFrame:
    """One row per distinct ``key``: ``_n`` rows with it and ``_start``, the 0-based
    position of its first row when all rows are sorted by ``key``.

    ``extra_aggs`` are aggregate columns computed per key alongside.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *(extra_aggs or []))
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint pins the range partitioning, so the partition counts and
    # the per-partition numbering below see the same assignment of keys.
    ranged = per_key.repartitionByRange(key).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_part_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_part_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("_start", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


#: Relative rank error of the sketch that narrows the search for a threshold.
SKETCH_ACCURACY = 10_000


def exceeded_threshold(rows: DataFrame, keys: list[str], value: str, one_in: int) -> DataFrame:
    """``keys, n, threshold``: the smallest value of each group that at most one in ``one_in`` of its values exceed.

    Exact, whatever the size of a group: a mergeable sketch brackets the threshold, and
    only values inside the bracket, a few in ten thousand, are ranked.  NULL values don't
    count; a group without others has ``n`` 0 and no threshold.  Keys must not be NULL.
    """
    share, slack = 1 - 1 / one_in, 3 / SKETCH_ACCURACY
    ends = [max(0.0, share - slack), min(1.0, share + slack)]
    groups = rows.groupBy(*keys).agg(
        F.count(value).alias("n"), F.percentile_approx(value, ends, SKETCH_ACCURACY).alias("_near")
    )
    high = rows.join(groups, keys).where(F.col(value) >= F.col("_near")[0])
    # All values above the bracket are counted in one row, whose value is NULL.
    counted = high.groupBy(*keys, "n", F.when(F.col(value) <= F.col("_near")[1], F.col(value)).alias("_value")).agg(
        F.count("*").alias("_count")
    )
    above = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.withColumn("_above", F.coalesce(F.sum("_count").over(above), F.lit(0)))
    found = ranked.where(F.col("_above") <= F.floor(F.col("n") / one_in)).groupBy(*keys).agg(F.min("_value").alias("threshold"))
    return groups.drop("_near").join(found, keys, "left")
