"""Command-line jobs: ``python -m quarry <job> --input ... --output ...``.

Each job reads raw inputs from the given locations, runs the library's
operators and writes its results; none of them ever writes to a location it
reads.  Streaming jobs keep a checkpoint beside their output and resume from
it when started again.  Run ``python -m quarry --help`` for the list.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import build_session


def _place(path: str) -> str:
    """A location in one spelling: local paths absolute, each ending in one slash."""
    local = path.removeprefix("file://").removeprefix("file:")
    return (local if "://" in local else os.path.abspath(local)).rstrip("/") + "/"


def _guard(inputs: list[str], output: str) -> None:
    for path in inputs:
        if _place(output).startswith(_place(path)) or _place(path).startswith(_place(output)):
            raise SystemExit(f"refusing to write {output}: it is, holds or lies inside the input {path}")


def _column(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise SystemExit(f"no column {name} among {df.columns}")


def _write(df: DataFrame, output: str, fmt: str, mode: str) -> None:
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True).option("nullValue", "").option("emptyValue", "")
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(output)
    else:
        writer.format(fmt).save(output)


def click_histogram(spark: SparkSession, args) -> None:
    from quarry.operators.clicks import count_by_band

    _guard([args.input], args.output)
    clicks = spark.read.option("header", True).csv(args.input)
    time_col = _column(clicks, args.time_column)
    _write(count_by_band(clicks, time_col=time_col), args.output, args.format, args.mode)


def line_counts(spark: SparkSession, args) -> None:
    from quarry.sources.files import stored_line_counts

    _guard([args.input], args.output)
    _write(stored_line_counts(spark, args.input, args.rule, args.glob), args.output, args.format, args.mode)


def text_lines(spark: SparkSession, args) -> None:
    from quarry.sources.series_csv import read_text_lines

    _guard([args.input], args.output)
    _write(read_text_lines(spark, args.input, glob=args.glob), args.output, args.format, args.mode)


PROFILE_CSV_SCHEMA = "sno bigint, pid bigint, name string, description string, start_text string, end_text string"


def scd2_merge(spark: SparkSession, args) -> None:
    from quarry.operators.dimensions import VERSION_COLUMNS, load_history
    from quarry.operators.dimensions import scd2_merge as merge

    _guard([args.current, args.incoming], args.output)
    current = load_history(spark.read.schema(PROFILE_CSV_SCHEMA).option("header", True).csv(args.current))
    incoming = spark.read.parquet(args.incoming).select(*VERSION_COLUMNS)
    merged = merge(current, incoming, only_open=args.only_open)
    _write(merged, args.output, "csv", args.mode)


def merge_loads(spark: SparkSession, args) -> None:
    from quarry.operators.dimensions import load_history
    from quarry.plans.profiles import merge_in_loads

    _guard([args.current, args.incoming], args.output)
    if args.state:
        _guard([args.current, args.incoming], args.state)
    current = load_history(spark.read.schema(PROFILE_CSV_SCHEMA).option("header", True).csv(args.current))
    history = merge_in_loads(spark, current, spark.read.parquet(args.incoming), args.state)
    _write(history, args.output, "csv", args.mode)


USER_CSV_SCHEMA = "id bigint, name string, age int, city string"


def record_batches(spark: SparkSession, args) -> None:
    from quarry.operators.messages import record_batches as pack
    from quarry.sources.topics import as_messages, publish

    records = spark.read.schema(USER_CSV_SCHEMA).option("header", True).csv(args.input)
    batches = pack(records, size=args.size)
    if args.output:
        _guard([args.input], args.output)
        _write(batches, args.output, args.format, args.mode)
    publish(
        as_messages(batches, "value", args.topic), transport=args.transport, location=args.topic_location,
        bootstrap_servers=args.bootstrap_servers, acks="all",
    )


def window_anomalies(spark: SparkSession, args) -> None:
    from quarry.operators.bars import window_anomalies as detect
    from quarry.sources.series_csv import read_series_csv
    from quarry.sources.topics import as_messages, publish

    columns = [("trade_ts", "timestamp_ntz"), ("open", "double"), ("high", "double"), ("low", "double"),
               ("close", "double"), ("volume", "bigint")]
    bars = read_series_csv(spark, args.input, columns, glob="*.csv").withColumnRenamed("seq", "line_no")
    alerts = detect(bars)
    if args.output:
        _guard([args.input], args.output)
        _write(alerts, args.output, args.format, args.mode)
    record = F.to_json(
        F.struct("company", "open", "high", "low", "close", "volume", "avg_volume", "last_close", "A1", "A2", "is_anomaly"),
        {"ignoreNullFields": "false"},
    )
    publish(
        as_messages(alerts.select(record.alias("value")), "value", args.topic), transport=args.transport,
        location=args.topic_location, bootstrap_servers=args.bootstrap_servers, acks="all",
    )


def digit_tuning(spark: SparkSession, args) -> None:
    from quarry.operators import digits as ops

    _guard([args.train, args.test], args.output)
    schema = "digit_id bigint, label int, " + ", ".join(f"{c} int" for c in ops.PIXEL_COLUMNS)

    def read(path: str) -> DataFrame:
        return spark.read.schema(schema).option("header", True).csv(path)

    train, test = read(args.train), read(args.test)
    tuning = ops.cross_validate(train, seed=args.seed)
    if tuning.model is None:
        raise SystemExit("no usable training rows")
    tuning.model.write().save(f"{args.output}/model")
    predictions = ops.predict(tuning.model, test).cache()
    summary = ops.weighted_f1(predictions).select(
        F.lit(tuning.max_depth).alias("max_depth"), F.lit(tuning.max_bins).alias("max_bins"),
        F.lit(tuning.cv_f1).alias("cv_f1"), F.col("n").alias("test_rows"), F.col("wrong").alias("test_wrong"),
        F.col("f1").alias("test_f1"),
    )
    _write(summary, f"{args.output}/summary", "csv", args.mode)
    scores = spark.createDataFrame(tuning.scores, "max_depth int, max_bins int, avg_f1 double")
    _write(scores, f"{args.output}/grid", "csv", args.mode)
    first = predictions.where(F.col("label") != F.col("prediction")).orderBy("digit_id").limit(5)
    _write(first, f"{args.output}/first_errors", "csv", args.mode)


def photo_catalog(spark: SparkSession, args) -> None:
    """The labelled image table of a photo folder, content bytes kept beside each row."""
    from quarry.operators.images import catalog
    from quarry.plans.images import read_photo_root

    _guard([args.input], args.output)
    images = catalog(read_photo_root(spark, args.input, prefix=args.prefix), root=args.prefix, keep_content=True)
    _write(images, args.output, "parquet", args.mode)


def _image_model(spark: SparkSession, args, images: DataFrame):
    """The given network with its labels, or centroids fitted on the labelled images."""
    from quarry.operators.images import LayeredNetwork, OnnxModel, fit_centroid_model

    if args.network:
        return LayeredNetwork(spark.read.parquet(args.network))
    if not args.onnx_model:
        return fit_centroid_model(images)
    return OnnxModel(args.onnx_model, [r.value for r in spark.read.text(args.labels).collect()])


def classify_photos(spark: SparkSession, args) -> None:
    """The top class of every image in a photo folder, or why it has none."""
    from quarry.operators.images import catalog, classify
    from quarry.plans.images import read_photo_root

    _guard([args.input], args.output)
    images = catalog(read_photo_root(spark, args.input, prefix=args.prefix), root=args.prefix, keep_content=True)
    scored = classify(images, _image_model(spark, args, images))
    _write(scored.select("path", "label", "prediction.*"), args.output, args.format, args.mode)


def quarantine(spark: SparkSession, args) -> None:
    """Split raw rows into a clean table and a quarantine table with reasons, in one pass."""
    from quarry.operators import bars, clicks, digits
    from quarry.sources.files import write_checked

    _guard([args.input], args.output)
    rows = spark.read.parquet(args.input)
    if args.kind == "clicks":
        checked = rows.withColumn("reasons", clicks.click_problems(rows))
    elif args.kind == "bars":
        checked = bars.bar_problems(rows)
    else:
        checked = rows.withColumn("reasons", digits.row_problems(rows))
    write_checked(checked, args.output, mode=args.mode)


def announce_objects(spark: SparkSession, args) -> None:
    """Publish the path of every object under a prefix as one unkeyed message."""
    from quarry.sources.files import list_files
    from quarry.sources.topics import as_messages, publish

    listing = list_files(spark, args.input, include_hidden=True)
    paths = listing.select(F.concat(F.lit(args.prefix.rstrip("/")), F.col("path")).alias("path"))
    publish(
        as_messages(paths, "path", args.topic), transport=args.transport, location=args.topic_location,
        bootstrap_servers=args.bootstrap_servers, acks="all",
    )


def announce_arrivals(spark: SparkSession, args) -> None:
    """Announce every file that appears in a folder tree, resuming from the manifest under the output."""
    from quarry.streaming.arrivals import FolderWatch
    from quarry.streaming.runner import StreamPaths

    _guard([args.input], args.output)
    watch = FolderWatch(
        spark, args.input, StreamPaths.under(args.output, "notices"), topic=args.topic, transport=args.transport,
        topic_location=args.topic_location or f"{args.output.rstrip('/')}/topic", bootstrap_servers=args.bootstrap_servers,
        mount=args.mount,
    )
    if args.once:
        watch.look()
    else:
        watch.run(args.seconds)


def compare_exports(spark: SparkSession, args) -> None:
    """Versions that differ between two exports of a versioned dimension."""
    from quarry.operators.dimensions import history_diff, load_history

    _guard([args.old, args.new], args.output)
    old, new = (load_history(spark.read.parquet(path)) for path in (args.old, args.new))
    _write(history_diff(old, new), args.output, "parquet", args.mode)


def repair_timeline(spark: SparkSession, args) -> None:
    """A dimension export told again without overlaps."""
    from quarry.operators.dimensions import load_history, repaired_timeline

    _guard([args.input], args.output)
    history = load_history(spark.read.schema(PROFILE_CSV_SCHEMA).option("header", True).csv(args.input))
    _write(repaired_timeline(history), args.output, "csv", args.mode)


def calibrate_alerts(spark: SparkSession, args) -> None:
    """Alert thresholds per company from a table of bars."""
    from quarry.operators.bars import calibrated_thresholds

    _guard([args.input], args.output)
    _write(calibrated_thresholds(spark.read.parquet(args.input), args.one_in), args.output, args.format, args.mode)


def stream_job(spark: SparkSession, args) -> None:
    """Streaming consumers; each keeps ``<output>/_checkpoints`` and resumes from it."""
    from quarry.functions.lines import lf_segment_count, text_line_count
    from quarry.operators import messages as msg_ops
    from quarry.sources.topics import subscribe
    from quarry.streaming.bars import start_bar_alerts
    from quarry.streaming.runner import StreamPaths, start_append, start_snapshots

    paths = StreamPaths(output=f"{args.output.rstrip('/')}/result", checkpoint=f"{args.output.rstrip('/')}/_checkpoints")
    trigger = "availableNow" if args.once else None
    interval = None if args.once else args.interval
    start = args.starting_offsets or ("latest" if args.kind == "messages" else "earliest")
    if args.kind in ("line-counts", "upload-segments"):
        events = spark.readStream.schema(spark.read.parquet(args.input).schema).parquet(args.input)
        if args.kind == "upload-segments":
            events = events.where(F.col("event_type") == "object.finalized")
        counter, column = (text_line_count, "n_lines") if args.kind == "line-counts" else (lf_segment_count, "n_segments")
        if args.store_folder:
            from quarry.streaming.files import start_event_counts_from_folder

            query = start_event_counts_from_folder(events, args.store_folder, counter, column, paths,
                                                   trigger=trigger, interval=interval, mount=args.mount)
        else:
            from quarry.streaming.files import start_event_counts

            query = start_event_counts(events, spark.read.parquet(args.store), counter, column, paths,
                                       trigger=trigger, interval=interval, mount=args.mount)
    elif args.kind in ("message-count", "record-count", "decode-alerts", "alert-counts"):
        topic = args.topic
        messages = subscribe(spark, topic, transport=args.transport, location=args.input,
                             bootstrap_servers=args.bootstrap_servers, starting_offsets=start,
                             max_per_trigger=args.max_per_trigger, checkpoint=paths.checkpoint)
        if args.kind == "message-count":
            query = start_snapshots(msg_ops.message_count(messages), paths, trigger=trigger, interval=interval)
        elif args.kind == "record-count":
            query = start_snapshots(msg_ops.record_count(messages), paths, trigger=trigger, interval=interval)
        elif args.kind == "decode-alerts":
            query = start_append(msg_ops.decode_alerts(messages), paths, trigger=trigger, interval=interval)
        else:
            counts = msg_ops.alert_counts_by_company(msg_ops.decode_alerts(messages))
            query = start_snapshots(counts, paths, trigger=trigger, interval=interval)
    elif args.kind == "click-histogram":
        from quarry.streaming.clicks import running_band_counts

        clicks = spark.readStream.schema(spark.read.parquet(args.input).schema).parquet(args.input)
        query = start_snapshots(running_band_counts(clicks), paths, trigger=trigger, interval=interval)
    elif args.kind == "user-records":
        messages = subscribe(spark, args.topic, transport=args.transport, location=args.input,
                             bootstrap_servers=args.bootstrap_servers, starting_offsets=start,
                             max_per_trigger=args.max_per_trigger, checkpoint=paths.checkpoint)
        query = start_append(msg_ops.user_records(messages), paths, trigger=trigger, interval=interval)
    elif args.kind == "messages":
        from quarry.plans.messages import start_message_log

        messages = subscribe(spark, args.topic, transport=args.transport, location=args.input,
                             bootstrap_servers=args.bootstrap_servers, starting_offsets=start,
                             max_per_trigger=args.max_per_trigger, checkpoint=paths.checkpoint)
        query = start_message_log(messages, paths, trigger=trigger, interval=interval)
    elif args.kind == "feed-silences":
        from quarry.plans.messages import start_silence_report

        messages = subscribe(spark, None, transport=args.transport, location=args.input,
                             bootstrap_servers=args.bootstrap_servers, starting_offsets=start,
                             max_per_trigger=args.max_per_trigger, checkpoint=paths.checkpoint)
        query = start_silence_report(messages, paths, trigger=trigger, interval=interval)
    elif args.kind == "file-arrivals":
        from quarry.streaming.files import start_arrival_notices

        events = spark.readStream.schema(spark.read.parquet(args.input).schema).parquet(args.input)
        query = start_arrival_notices(events, paths, args.topic, transport=args.transport,
                                      topic_location=args.topic_location, bootstrap_servers=args.bootstrap_servers,
                                      trigger=trigger, interval=interval)
    elif args.kind == "image-classify":
        from quarry.operators.images import catalog
        from quarry.plans.images import start_image_classifier

        store = spark.read.parquet(args.store)
        model = _image_model(spark, args, catalog(store, keep_content=True))
        messages = subscribe(spark, args.topic, transport=args.transport, location=args.input,
                             bootstrap_servers=args.bootstrap_servers, starting_offsets=start,
                             max_per_trigger=args.max_per_trigger, checkpoint=paths.checkpoint)
        query = start_image_classifier(messages, store, model, paths, trigger=trigger)
    elif args.kind in ("window-anomalies", "latest-anomalies"):
        bars = spark.readStream.schema(spark.read.parquet(args.input).schema).parquet(args.input)
        emit = "window" if args.kind == "window-anomalies" else "latest"
        query = start_bar_alerts(bars, paths, emit, trigger=trigger, interval=interval)
    else:
        raise SystemExit(f"unknown stream {args.kind}")
    query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument(
        "--shuffle-partitions", default=None,
        help="initial shuffle partitions; adaptive execution coalesces them (size for the largest shuffle)",
    )
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, help_text):
        p = sub.add_parser(name, help=help_text)
        p.set_defaults(fn=fn)
        p.add_argument("--mode", default="errorifexists", help="write mode for outputs")
        return p

    p = job("click-histogram", click_histogram, "clicks per six-hour band from click CSV files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--time-column", default="time_text")
    p.add_argument("--format", default="csv")

    p = job("line-counts", line_counts, "lines of every file under a prefix")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--rule", choices=["text", "segments"], default="text")
    p.add_argument("--glob", default=None)
    p.add_argument("--format", default="csv")

    p = job("text-lines", text_lines, "every line of every file under a prefix, numbered")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--glob", default=None)
    p.add_argument("--format", default="parquet")

    p = job("scd2-merge", scd2_merge, "merge incoming rows into a versioned dimension CSV")
    p.add_argument("--current", required=True)
    p.add_argument("--incoming", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--only-open", action="store_true")

    p = job("merge-loads", merge_loads, "apply incoming loads in order, resumable")
    p.add_argument("--current", required=True)
    p.add_argument("--incoming", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--output", required=True)

    p = job("record-batches", record_batches, "publish user records ten per JSON message")
    p.add_argument("--input", required=True)
    p.add_argument("--output", default=None)
    p.add_argument("--size", type=int, default=10)
    p.add_argument("--format", default="parquet")

    p2 = job("window-anomalies", window_anomalies, "publish sliding-window alerts for bar CSV files")
    p2.add_argument("--input", required=True)
    p2.add_argument("--output", default=None)
    p2.add_argument("--format", default="parquet")

    for q in (p, p2):
        q.add_argument("--topic", default="user-batches" if q is p else "stock-alerts")
        q.add_argument("--transport", choices=["files", "kafka"], default="files")
        q.add_argument("--topic-location", default=None)
        q.add_argument("--bootstrap-servers", default=None)

    p = job("digit-tuning", digit_tuning, "tune, refit and score the digit tree")
    p.add_argument("--train", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)

    p = job("photo-catalog", photo_catalog, "labelled image table of a photo folder, with the bytes")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--prefix", default="/data/photos")

    p = job("classify-photos", classify_photos, "top class of every image in a photo folder")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--prefix", default="/data/photos")
    p.add_argument("--format", default="parquet")
    p.add_argument("--onnx-model", default=None, help="ONNX image network (default: learn from the labelled folders)")
    p.add_argument("--labels", default=None, help="text file with one class label per line, in score order")
    p.add_argument("--network", default=None, help="table of the units of a layered network")

    p = job("quarantine", quarantine, "write clean and quarantined rows of a raw table")
    p.add_argument("kind", choices=["clicks", "bars", "digits"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = job("announce-objects", announce_objects, "publish every stored object's path to a topic")
    p.add_argument("--input", required=True)
    p.add_argument("--prefix", default="/data/photos")
    p.add_argument("--topic", default="image-paths")
    p.add_argument("--transport", choices=["files", "kafka"], default="files")
    p.add_argument("--topic-location", default=None)
    p.add_argument("--bootstrap-servers", default=None)

    p = job("announce-arrivals", announce_arrivals, "publish the name of every file that appears in a folder tree")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True, help="notices, and the manifest of announced files")
    p.add_argument("--mount", default="/data", help="path prefix of the watched folder in notices")
    p.add_argument("--topic", default="file-arrivals")
    p.add_argument("--transport", choices=["files", "kafka"], default="files")
    p.add_argument("--topic-location", default=None)
    p.add_argument("--bootstrap-servers", default=None)
    p.add_argument("--seconds", type=float, default=10, help="time between two looks")
    p.add_argument("--once", action="store_true", help="look once, then stop")

    p = job("compare-exports", compare_exports, "versions added, removed, closed or changed between two exports")
    p.add_argument("--old", required=True)
    p.add_argument("--new", required=True)
    p.add_argument("--output", required=True)

    p = job("repair-timeline", repair_timeline, "rebuild a versioned dimension CSV so that nobody has two versions on a day")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = job("calibrate-alerts", calibrate_alerts, "price and volume thresholds per company that few bars exceed")
    p.add_argument("--input", required=True, help="table of price bars")
    p.add_argument("--output", required=True)
    p.add_argument("--one-in", type=int, default=100, help="at most one bar in so many exceeds a threshold")
    p.add_argument("--format", default="csv")

    p = job("stream", stream_job, "run a streaming consumer")
    p.add_argument("kind", choices=["click-histogram", "line-counts", "upload-segments", "file-arrivals",
                                    "message-count", "record-count", "user-records", "decode-alerts", "alert-counts",
                                    "window-anomalies", "latest-anomalies", "image-classify", "messages", "feed-silences"])
    p.add_argument("--input", required=True, help="notification / topic / bar folder")
    p.add_argument("--store", default=None, help="stored-files table for the line counters and the image classifier")
    p.add_argument("--topic-location", default=None, help="folder of the file transport for published messages")
    p.add_argument("--store-folder", default=None, help="read notified objects from this folder instead of a table")
    p.add_argument("--mount", default="/data", help="path prefix of stored objects in notifications")
    p.add_argument("--onnx-model", default=None, help="ONNX image network for image-classify")
    p.add_argument("--labels", default=None, help="text file with one class label per line, in score order")
    p.add_argument("--network", default=None, help="table of the units of a layered network")
    p.add_argument("--output", required=True)
    p.add_argument("--topic", default="user-batches")
    p.add_argument("--transport", choices=["files", "kafka"], default="files")
    p.add_argument("--bootstrap-servers", default=None)
    p.add_argument("--max-per-trigger", type=int, default=None)
    p.add_argument("--starting-offsets", default=None,
                   help="where a topic is read from without a checkpoint: earliest, latest or a time "
                        "(default: latest for messages, else earliest)")
    p.add_argument("--interval", default="10 seconds")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    conf = {"spark.sql.shuffle.partitions": args.shuffle_partitions} if args.shuffle_partitions else None
    spark = existing or build_session(f"quarry-{args.job}", master=args.master, conf=conf)
    try:
        args.fn(spark, args)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
