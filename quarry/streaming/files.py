"""Counting the lines of stored objects as their notifications stream in.

Each micro-batch looks up only the objects its notifications name: their
paths' range filters the store's scan (see
:func:`quarry.operators.files.restrict_to_keys`), so a micro-batch reads the
few objects it needs instead of joining the whole store.  Results of a
micro-batch are written to their own folder, replaced if the batch is
replayed after a restart, so every notification gives exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators.files import arrival_notices, count_for_events, event_paths, restrict_to_keys
from quarry.sources.topics import as_messages, publish
from quarry.streaming.runner import StreamPaths, start_batches


def start_event_counts(
    events: DataFrame,
    store: DataFrame,
    counter,
    out_col: str,
    paths: StreamPaths,
    trigger: str | None = "availableNow",
    interval: str | None = None,
    mount: str = "/data",
):
    """Start the streaming counter: one row (event_id, path, count, error) per notification."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # The batch is read twice (its paths, then the join), so keep it.
        named = event_paths(batch, mount).select("event_id", "bucket", "name", "path").persist()
        stored = restrict_to_keys(store.select("path", "content"), named)
        counted = count_for_events(named.drop("path"), stored, counter, out_col, mount)
        counted.write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")
        named.unpersist()

    return start_batches(events, paths, handle, trigger=trigger, interval=interval)


def start_event_counts_from_folder(
    events: DataFrame,
    folder: str,
    counter,
    out_col: str,
    paths: StreamPaths,
    trigger: str | None = "availableNow",
    interval: str | None = None,
    mount: str = "/data",
):
    """As :func:`start_event_counts`, reading each named object from ``folder`` on the executors."""
    from pyspark.sql import functions as F

    from quarry.sources.files import fetch_objects

    def handle(batch: DataFrame, epoch_id: int) -> None:
        named = event_paths(batch, mount).select("event_id", "path")
        fetched = fetch_objects(named, mount, folder)
        counted = fetched.select(
            "event_id", "path", F.when(F.col("error").isNull(), counter("content")).alias(out_col), "error"
        )
        counted.write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")

    return start_batches(events, paths, handle, trigger=trigger, interval=interval)


def start_arrival_notices(
    events: DataFrame,
    paths: StreamPaths,
    topic: str,
    transport: str = "files",
    topic_location: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: str | None = "availableNow",
    interval: str | None = None,
):
    """Publish the name of every finished upload as one unkeyed message, and record what was sent.

    One query does both per micro-batch.  With the file transport each batch's
    messages go to their own folder, replaced on a replay, so every notice is
    published exactly once; a broker receives a replayed batch again.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        notices = arrival_notices(batch).cache()
        notices.write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")
        messages = as_messages(notices, "value", topic)
        if transport == "files":
            publish(messages, location=f"{topic_location}/batch-{epoch_id:012d}", mode="overwrite")
        else:
            publish(messages, transport=transport, bootstrap_servers=bootstrap_servers, acks="all")
        notices.unpersist()

    return start_batches(events, paths, handle, trigger=trigger, interval=interval)
