"""Whole-file and line scans over folder trees on any Hadoop file system.

Spark's file sources skip names starting with ``_`` or ``.`` (they mark hidden
and metadata files), and ``binaryFile`` also skips zero-byte files;
:func:`list_files` lists every file, zero-byte ones included, and can include
hidden names too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...``, ``hdfs://...``) as scans report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def relative_path(path_col, prefix: str):
    """``path_col`` with ``prefix`` removed from its start (unchanged when absent)."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.when(c.startswith(prefix), c.substr(F.lit(len(prefix) + 1), F.length(c))).otherwise(c)


def binary_scan(
    spark: SparkSession, root: str, glob: str | None = None, relative: bool = False, with_content: bool = True
) -> DataFrame:
    """Every file under ``root`` (recursively) whose base name matches ``glob``.

    Columns: path, modificationTime, length and, when ``with_content``, content.
    Leaving content out lets Spark list and stat files without reading them.
    With ``relative`` the root is cut from the front of each path.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    cols = ["path", "modificationTime", "length"] + (["content"] if with_content else [])
    files = files.select(*cols)
    if relative:
        prefix = qualified(spark, root)
        files = files.withColumn("path", relative_path("path", prefix))
    return files


def file_listing(spark: SparkSession, root: str, relative: bool = False, include_hidden: bool = True) -> DataFrame:
    """One row per object under ``root`` with no name filter: path, length, modificationTime.

    Zero-byte objects are included, and so are hidden names unless
    ``include_hidden`` is False.  Paths are absolute (qualified) unless ``relative``.
    """
    listed = list_files(spark, root, include_hidden=include_hidden)
    if not relative:
        listed = listed.withColumn("path", F.concat(F.lit(qualified(spark, root)), F.col("path")))
    return listed.select("path", "length", "modificationTime")


def text_lines_per_file(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path relative to ``root``, n_lines) through the splittable text source, for files of any size.

    Large files are cut into splits and counted in parallel; the line rule is
    the text-mode one (LF, CR+LF or lone CR).  Files with no lines, zero-byte
    ones included, come from the listing with 0.
    """
    from quarry.sources.series_csv import decoded_file_path

    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    prefix = qualified(spark, root)
    counted = (
        reader.load(root)
        .select(relative_path(decoded_file_path(), prefix).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    listing = list_files(spark, root, glob=glob).select("path")
    return listing.join(counted, "path", "left").select("path", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def text_scan(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path, line) for every line of every file under ``root``, through the splittable text source."""
    from quarry.sources.series_csv import decoded_file_path

    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(decoded_file_path().alias("path"), F.col("value").alias("line"))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV part files with a header, ISO dates and empty fields for NULLs."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_checked(checked: DataFrame, path: str, reasons: str = "reasons", mode: str = "errorifexists") -> None:
    """Write checked rows as two tables in one pass: ``<path>/status=clean`` and ``<path>/status=quarantine``.

    ``reasons`` is an array column, empty for usable rows; rejected rows keep
    their reasons.  Partitioning the one write by status reads the input once,
    however large it is.
    """
    status = F.when(F.size(reasons) == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema, header: bool = True, **options) -> DataFrame:
    """CSV read against a declared schema, so no inference pass runs over the data."""
    reader = spark.read.schema(schema).option("header", header)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV read with a header and inferred types (costs an extra pass; prefer a schema)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


#: A listing task of a very wide tree takes about so many folders.
FOLDERS_PER_TASK = 1000
LISTING_SCHEMA = "path string, length bigint, modificationTime timestamp_ntz"


def _is_hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def _arrow_fs(root: str):
    import pyarrow.fs as pafs

    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
        return fs, base
    return pafs.LocalFileSystem(), root.removeprefix("file:")


def list_files(spark: SparkSession, root: str, glob: str | None = None, include_hidden: bool = False) -> DataFrame:
    """Every file below ``root`` with its size and time, zero-byte files included.

    The tree is listed level by level: each round lists the folders that the round
    before found, one folder at a time and spread over the cluster, whatever the
    shape of the tree.  ``glob`` is matched case-sensitively against base names;
    names starting with ``_`` or ``.`` (files or folders) are skipped unless
    ``include_hidden``.  Paths are given relative to ``root``, starting with ``/``.
    """
    import fnmatch

    import pyarrow as pa
    import pyarrow.fs as pafs

    def keep(info) -> bool:
        if not include_hidden and _is_hidden(info.base_name):
            return False
        return info.type == pafs.FileType.Directory or glob is None or fnmatch.fnmatchcase(info.base_name, glob)

    def list_folders(batches):
        fs, base = _arrow_fs(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = [i for i in fs.get_file_info(pafs.FileSelector(base + folder, recursive=False)) if keep(i)]
                # Whole microseconds, the precision of Spark timestamps.
                times = [None if i.mtime_ns is None else i.mtime_ns // 1000 for i in found]
                columns = [
                    pa.array([i.path[len(base):] for i in found], pa.string()),
                    pa.array([i.size for i in found], pa.int64()),
                    pa.array(times, pa.timestamp("us")),
                    pa.array([i.type == pafs.FileType.Directory for i in found], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "length", "modificationTime", "is_folder"])

    ensure_checkpoint_dir(spark)
    folders, n_folders = spark.createDataFrame([("",)], "path string"), 1
    files = spark.createDataFrame([], LISTING_SCHEMA)
    while n_folders:
        tasks = min(n_folders, max(spark.sparkContext.defaultParallelism, n_folders // FOLDERS_PER_TASK))
        # Listed once: later rounds and the result read what is kept.
        level = folders.repartition(tasks).mapInArrow(list_folders, LISTING_SCHEMA + ", is_folder boolean").checkpoint()
        files = files.unionByName(level.where("not is_folder").drop("is_folder"))
        folders = level.where("is_folder").select("path")
        n_folders = folders.count()
    return files


def fetch_objects(requests: DataFrame, mount: str, folder: str, path_col: str = "path") -> DataFrame:
    """Add ``content`` (the object's bytes) and ``error`` (``missing``) for the object each row names.

    Paths under ``mount`` are read from the same relative place under
    ``folder`` (any file system pyarrow can open), by the executors, one Arrow
    batch at a time; nothing passes through the driver.  A path outside the
    mount or naming no object gives NULL content and ``missing``; an object that
    cannot be read gives ``unreadable`` and the reason.
    """
    import pandas as pd

    mount = mount.rstrip("/") + "/"
    schema = requests.schema.simpleString()[len("struct<"):-1] + ",content:binary,error:string"

    def read(batches):
        fs, base = _arrow_fs(folder)
        base = base.rstrip("/") + "/"
        for batch in batches:
            contents, errors = [], []
            for path in batch[path_col]:
                if path is None or not path.startswith(mount):
                    contents.append(None)
                    errors.append("missing")
                    continue
                try:
                    with fs.open_input_stream(base + path[len(mount):]) as handle:
                        contents.append(handle.read())
                    errors.append(None)
                except (FileNotFoundError, IsADirectoryError):
                    contents.append(None)
                    errors.append("missing")
                except OSError as error:  # it may well be there
                    contents.append(None)
                    errors.append(f"unreadable: {error}")
            yield batch.assign(content=pd.Series(contents, dtype=object), error=pd.Series(errors, dtype=object))

    return requests.mapInPandas(read, schema)


def stored_line_counts(spark: SparkSession, root: str, rule: str = "text", glob: str | None = None) -> DataFrame:
    """``path, n_lines`` of every file under ``root``, hidden and empty ones included.

    ``text`` counts lines as a text-mode reader does, ``segments`` the LF bytes plus
    one.  Executors read each file in chunks, so its size does not matter.
    """
    if rule not in ("text", "segments"):
        raise ValueError("rule must be 'text' or 'segments'")

    def lines(stream) -> int:
        ends, last = 0, b""
        while chunk := stream.read(1 << 20):
            ends += chunk.count(b"\n")
            if rule == "text":  # a lone CR ends a line too, one before LF does not
                ends += chunk.count(b"\r") - chunk.count(b"\r\n") - (last == b"\r" and chunk[:1] == b"\n")
            last = chunk[-1:]
        return ends + (1 if rule == "segments" else last not in (b"", b"\n", b"\r"))

    def count(batches):
        fs, base = _arrow_fs(root)
        for batch in batches:
            counts = []
            for path in batch["path"]:
                with fs.open_input_stream(base.rstrip("/") + path, compression=None) as stream:
                    counts.append(lines(stream))
            yield batch.assign(n_lines=counts)

    return list_files(spark, root, glob=glob, include_hidden=True).select("path").mapInPandas(count, "path string, n_lines long")
