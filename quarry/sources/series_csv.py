"""Reading a folder of CSV files as ordered series, columns bound by each file's header.

Spark's CSV reader binds columns by position, and one file may order its
columns differently from another.  Here every line is read as text fields,
each line's position in its file is recovered, and the first line of each
file, its header, says which field holds which declared column.  A file whose
header does not name exactly the declared columns fails the query.

Positions are recovered without sorting or moving a file to one task: within
a file split lines arrive in file order, so a line's position is the number
of lines in earlier splits of the file (a small table with one row per
split) plus its index within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import qualified, relative_path


def decoded_file_path(col="_metadata.file_path"):
    """A file URI from ``_metadata`` with percent-escapes decoded (a literal ``+`` kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains("%"), F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))).otherwise(c)


def split_table(lines: DataFrame, first=None) -> DataFrame:
    """One row per (file, split): its row count, first row id, rows in earlier splits and,
    when ``first`` is given, that expression's value on the split's first row.

    Its size is bounded by the number of splits, not by the rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")]
    if first is not None:
        aggs.append(F.min_by(first, F.col("_row")).alias("_first"))
    splits = lines.groupBy("_file", "_block").agg(*aggs)
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def with_positions(lines: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in its file, to rows read from files.

    ``lines`` must carry ``_file``, ``_block`` (the split's start offset) and
    ``_row`` (``monotonically_increasing_id()`` taken right at the scan, so it
    rises with the file order inside a split).
    """
    splits = split_table(lines) if splits is None else splits
    return lines.join(splits.select("_file", "_block", "_first_row", "_before"), ["_file", "_block"]).withColumn(
        "_pos", F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    )


def scan_columns():
    """Columns taken at the scan that :func:`with_positions` needs."""
    return [
        decoded_file_path().alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ]


def read_series_csv(
    spark: SparkSession, root: str, columns: list[tuple[str, str]], glob: str = "*.csv"
) -> DataFrame:
    """Rows of every CSV file under ``root``: file_path (relative), seq (1-based data line) and typed columns."""
    width = len(columns)
    # One field more than declared shows whether a header has further columns.
    fields = [f"_f{i}" for i in range(width + 1)]
    lines = (
        spark.read.format("csv")
        .option("header", False)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("mode", "PERMISSIVE")
        .schema(", ".join(f"{f} string" for f in fields))
        .load(root)
        .select(*fields, *scan_columns())
    )
    values = F.array(*[F.col(f) for f in fields])
    # The header is the first row of the split that starts the file, so it
    # comes out of the same small per-split table as the row counts.
    splits = split_table(lines, first=values)
    positioned = with_positions(lines, splits)
    header = F.transform(F.slice("_first", 1, width), lambda v: F.trim(v))
    declared = sorted(name for name, _ in columns)
    headers = splits.where(F.col("_block") == 0).select(
        "_file",
        F.when(
            (F.array_sort(header) == F.array(*[F.lit(n) for n in declared])) & F.col("_first")[width].isNull(),
            F.array(*[F.array_position(header, name) for name, _ in columns]),
        )
        .otherwise(F.raise_error(F.concat(F.lit("CSV header does not match the declared columns: "), F.col("_file"))))
        .alias("_index"),
    )
    data = positioned.where(F.col("_pos") > 1).join(headers, "_file")
    prefix = qualified(spark, root) + "/"
    return data.select(
        relative_path("_file", prefix).alias("file_path"),
        (F.col("_pos") - 1).cast("long").alias("seq"),
        *[
            F.element_at(values, F.col("_index")[i].cast("int")).try_cast(spark_type).alias(name)
            for i, (name, spark_type) in enumerate(columns)
        ],
    )


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path relative to ``root``, line_no from 1, line) for every line of every file below ``root``.

    Lines end at LF, CR+LF or a lone CR; bytes that are not valid UTF-8 become
    U+FFFD.  Files of any size are read in splits, in parallel.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.load(root).select(F.col("value"), *scan_columns())
    prefix = qualified(spark, root)
    return with_positions(lines).select(
        relative_path("_file", prefix).alias("path"),
        F.col("_pos").cast("long").alias("line_no"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
