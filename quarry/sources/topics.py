"""Message topics: subscribing and publishing with the message-broker record layout.

Operators never depend on the transport: they see DataFrames with the broker's
columns (key, value, topic, partition, offset, timestamp, timestampType).  Two
transports give those columns:

* ``kafka``: Spark's Kafka source and sink (needs the Kafka connector on the
  classpath and ``bootstrap_servers``);
* ``files``: a folder of Parquet files holding the same columns, written by
  :func:`publish` or by an exporter.  It is replayable and works offline.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import exists, is_directory
from quarry.streaming.runner import StreamPaths

# Columns of a broker record as Spark's Kafka source delivers them.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz, timestampType int"
)


def start_offsets(records: DataFrame, start: str) -> DataFrame:
    """``topic, partition, first_offset``: where reading begins for a starting position.

    ``start`` is ``earliest``, ``latest`` (behind all ``records``) or a time: then the
    lowest offset stamped at or after it, or the latest where there is none.  Offsets
    decide from there on, so later messages with an earlier stamp are read.
    """
    behind = F.max("offset") + 1
    if start == "earliest":
        first = F.min("offset")
    elif start == "latest":
        first = behind
    else:
        at = F.to_timestamp_ntz(F.lit(start))
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= at, F.col("offset"))), behind)
    return records.groupBy("topic", "partition").agg(first.alias("first_offset"))


def kept_start(records: DataFrame, start: str, checkpoint: str) -> DataFrame:
    """The starting offsets of a stream, found when it first starts and kept beside its checkpoint."""
    spark, path = records.sparkSession, f"{checkpoint.rstrip('/')}-start"
    if not exists(spark, f"{path}/_SUCCESS"):
        start_offsets(records, start).write.mode("overwrite").parquet(path)
    return spark.read.schema("topic string, partition int, first_offset long").parquet(path)


def from_start(records: DataFrame, first: DataFrame) -> DataFrame:
    """The records at or after the starting offset of their partition; all of a partition that has none yet."""
    # One row per partition of a topic.
    joined = records.join(F.broadcast(first), ["topic", "partition"], "left")
    return joined.where(F.coalesce(F.col("offset") >= F.col("first_offset"), F.lit(True))).select(*records.columns)


def _kafka_start(reader, start: str):
    """``earliest``, ``latest`` and JSON offsets as they are; a time (UTC) as a timestamp to look up."""
    if start in ("earliest", "latest") or start.lstrip().startswith("{"):
        return reader.option("startingOffsets", start)
    at = datetime.fromisoformat(start)
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    by_time = reader.option("startingTimestamp", str(int(at.timestamp() * 1000)))
    return by_time.option("startingOffsetsByTimestampStrategy", "latest")


def read_topic(
    spark: SparkSession,
    topic: str,
    transport: str = "files",
    location: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """All records of ``topic`` as a batch DataFrame."""
    if transport == "kafka":
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(location)
        .where(F.col("topic") == topic)
    )


def subscribe(
    spark: SparkSession,
    topic: str | None,
    transport: str = "files",
    location: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "latest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    path_glob: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Records of ``topic`` (None: of every topic) as a stream, from a starting position: earliest, latest or a time.

    A restarted stream goes on from its checkpoint, whatever position is given.  With
    the file transport the position is kept beside ``checkpoint``, the stream's
    checkpoint folder, which any start but the earliest needs.

    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for the
    file transport); ``fail_on_data_loss`` False tolerates expired offsets.
    """
    if transport == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option(*(("subscribePattern", ".*") if topic is None else ("subscribe", topic)))
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        reader = _kafka_start(reader, starting_offsets)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    wanted = F.lit(True) if topic is None else F.col("topic") == topic
    records = reader.parquet(location).where(wanted)
    if starting_offsets == "earliest":
        return records
    if checkpoint is None:
        raise ValueError("starting elsewhere than at the earliest message needs the stream's checkpoint folder")
    present = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if path_glob:
        present = present.option("pathGlobFilter", path_glob)
    present = present.parquet(location).where(wanted)
    return from_start(records, kept_start(present, starting_offsets, checkpoint))


def as_messages(df: DataFrame, value, topic: str, key=None) -> DataFrame:
    """Broker records carrying ``value`` (text or bytes), unkeyed unless ``key`` is given."""
    value_col = F.col(value) if isinstance(value, str) else value
    value_bin = F.when(value_col.isNotNull(), F.encode(value_col.cast("string"), "UTF-8"))
    key_col = F.lit(None).cast("binary") if key is None else F.encode(F.col(key).cast("string"), "UTF-8")
    return df.select(key_col.alias("key"), value_bin.alias("value"), F.lit(topic).alias("topic"))


#: Offsets set aside for each write.
BATCH_OFFSETS = 1 << 45


def publish(
    messages: DataFrame,
    transport: str = "files",
    location: str | None = None,
    bootstrap_servers: str | None = None,
    acks: str = "all",
    mode: str = "append",
    batch_id: int = 0,
) -> None:
    """Write records (key, value, topic) to the broker, waiting for ``acks``.

    With the file transport the records are written to ``location`` (appended
    by default) with a partition of 0 and offsets that rise with the write order,
    also from one call to the next.  Batches that overwrite their own folders number
    themselves by ``batch_id`` instead.
    """
    if transport == "kafka":
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", acks)
            .save()
        )
        return
    spark, first = messages.sparkSession, batch_id
    if mode == "append" and is_directory(spark, location):
        written = spark.read.schema("offset bigint").option("recursiveFileLookup", "true").parquet(location)
        first = (written.agg(F.max("offset")).first()[0] or 0) // BATCH_OFFSETS + 1
    _as_records(messages, first).write.mode(mode).parquet(location)


def _as_records(messages: DataFrame, batch_id: int = 0) -> DataFrame:
    # Offsets rise with the batch and, within it, with the write order.
    return messages.select(
        "key",
        "value",
        "topic",
        F.lit(0).alias("partition"),
        (F.lit(batch_id).cast("long") * BATCH_OFFSETS + F.monotonically_increasing_id()).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_stream(
    messages: DataFrame,
    paths: StreamPaths,
    transport: str = "files",
    bootstrap_servers: str | None = None,
    acks: str = "all",
    trigger: str | None = "availableNow",
):
    """Start a streaming query that publishes every record once (checkpointed)."""
    if transport == "kafka":
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", acks)
            .option("checkpointLocation", paths.checkpoint)
        )
        return (writer.trigger(availableNow=True) if trigger == "availableNow" else writer).start()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # One folder per micro-batch, overwritten when a batch is replayed after
        # a restart, so every record is published exactly once.
        _as_records(batch, epoch_id).write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")

    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if trigger == "availableNow" else writer).start()
