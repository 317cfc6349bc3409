"""Sliding-window bar anomalies computed incrementally over a stream of bars.

Spark has no row-count windows on streams, so each micro-batch is put behind the last
``n - 1`` bars of every series and goes through the chunked windows of the batch query,
which spread a single long series over many tasks.  The last bars are kept as a table
per micro-batch: a replayed one starts from the same bars and replaces its own output,
so every bar is tested exactly once.

Within a series positions must rise from one micro-batch to the next.  A row whose
position is not above all earlier ones, or repeats one, is late: it goes to the late
output and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.bars import BAR_FIELDS, PRICE_THRESHOLD, VOLUME_FACTOR, WINDOW_BARS, bar_values, latest_anomalies, window_anomalies
from quarry.operators.series import with_chunks
from quarry.streaming.runner import StreamPaths, start_batches

VALUE_FIELDS = ["open", "high", "low", "close"]

#: Up to so many held bars, the last position of every series is sent to all executors.
SMALL_HELD = 1_000_000
HELD_SCHEMA = "file_path string, line_no long, open double, high double, low double, close double, volume long"

OUTPUT_SCHEMA = (
    "kind string, company string, file_path string, emit_line_no long, line_no long, open double, high double, "
    "low double, close double, volume long, avg_volume double, last_close double, A1 boolean, A2 boolean, "
    "is_anomaly boolean"
)


def arranged(held: DataFrame, batch: DataFrame) -> DataFrame:
    """Held and arriving bars with their ``state``: 'held', 'new' or 'late'.

    They are dealt out by series and chunk and sorted by position, as the windows need them.
    """
    last = held.groupBy("file_path").agg(F.max("line_no").alias("last_line"))
    if held.count() <= SMALL_HELD:  # else a join by series, which splits long ones
        last = F.broadcast(last)
    state = F.when(F.col("line_no") <= F.col("last_line"), "late").otherwise("new")
    arrived = batch.join(last, "file_path", "left").select(*held.columns, state.alias("state"))
    rows = with_chunks(held.withColumn("state", F.lit("held")).unionByName(arrived), "line_no")
    place = ["file_path", "_chunk", "line_no"]
    copy = F.row_number().over(Window.partitionBy(*place).orderBy("line_no"))
    repeated = (F.col("state") == "new") & (copy > 1)
    rows = rows.repartition("file_path", "_chunk").withColumn("state", F.when(repeated, "late").otherwise(F.col("state")))
    return rows.sortWithinPartitions(*place)


def advance(
    held: DataFrame,
    batch: DataFrame,
    n: int = WINDOW_BARS,
    emit: str = "window",
    price_threshold: float = PRICE_THRESHOLD,
    volume_factor: float = VOLUME_FACTOR,
    share: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """Alerts and late rows (``OUTPUT_SCHEMA``) of new bars, and the bars to hold for the next ones.

    ``held`` has the last bars of every series seen so far, in ``HELD_SCHEMA``.  Both
    results come from one table of all these bars, which ``share`` can persist.
    """
    rows = share(arranged(held, batch))
    bars = rows.where("state != 'late'").withColumn("new", F.col("state") == "new").drop("state")

    test = window_anomalies if emit == "window" else latest_anomalies
    alerts = test(bars, n=n, price_threshold=price_threshold, volume_factor=volume_factor, keep=("new",), repeats=False)
    alerts = alerts.where("new")  # held bars were tested when they arrived
    if emit == "latest":
        alerts = alerts.withColumn("emit_line_no", F.col("line_no"))
    late = bar_values(rows.where("state = 'late'")).withColumn("kind", F.lit("late"))
    output = alerts.withColumn("kind", F.lit("alert")).drop("new").unionByName(
        late.select("kind", "company", "file_path", *BAR_FIELDS), allowMissingColumns=True
    )
    newest = F.row_number().over(Window.partitionBy("file_path").orderBy(F.desc("line_no")))
    keep = bars.withColumn("_newest", newest).where(F.col("_newest") <= max(n - 1, 1)).select(*held.columns)
    return output.select(*[field.split(" ")[0] for field in OUTPUT_SCHEMA.split(", ")]), keep


def start_bar_alerts(
    bars: DataFrame,
    paths: StreamPaths,
    emit: str = "window",
    n: int = WINDOW_BARS,
    price_threshold: float = PRICE_THRESHOLD,
    volume_factor: float = VOLUME_FACTOR,
    trigger: str | None = "availableNow",
    interval: str | None = None,
) -> StreamingQuery:
    """Write alerts (``kind = 'alert'``) and late rows (``'late'``) of a stream of bars, a folder per micro-batch.

    ``emit = 'window'`` re-tests every bar of the window at each arrival;
    ``emit = 'latest'`` tests only the arriving bar.
    """
    if emit not in ("window", "latest"):
        raise ValueError("emit must be 'window' or 'latest'")

    def held_after(epoch_id: int) -> str:
        # A micro-batch starts only once the one before is complete, so two tables in turn are enough.
        return f"{paths.checkpoint}-bars/{epoch_id % 2}"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark, shared = batch.sparkSession, []

        def share(rows: DataFrame) -> DataFrame:
            shared.append(rows.persist())
            return rows

        held = spark.createDataFrame([], HELD_SCHEMA).limit(0)  # known to be empty when planned: no join
        if epoch_id:
            held = spark.read.schema(HELD_SCHEMA).parquet(held_after(epoch_id - 1))
        output, keep = advance(held, batch, n, emit, price_threshold, volume_factor, share)
        # The held bars need one scan, which fills the persisted table; the scans for the output would all start on it at once.
        keep.write.mode("overwrite").parquet(held_after(epoch_id))
        output.write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")
        for rows in shared:
            rows.unpersist()

    return start_batches(bars, paths, handle, trigger=trigger, interval=interval)


def alerts_of(output: DataFrame, emit: str = "window") -> DataFrame:
    """The alert rows of a stream's output, in the batch query's columns."""
    alerts = output.where(F.col("kind") == "alert")
    if emit == "latest":
        return alerts.select(
            "company", "file_path", "line_no", *VALUE_FIELDS, "volume", "avg_volume", "last_close",
            "A1", "A2", "is_anomaly",
        )
    return alerts.select(
        "company", "file_path", "emit_line_no", "line_no", *VALUE_FIELDS, "volume", "avg_volume", "last_close",
        "A1", "A2", "is_anomaly",
    )
