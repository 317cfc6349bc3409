"""Trailing row windows over ordered series, split so one long series is not one task.

A plain ``Window.partitionBy(series).orderBy(pos)`` sends a whole series to
one task; when one file holds a large share of all rows that task holds it too.
Here each series is cut into chunks of ``chunk_span`` consecutive positions:

1. one shuffle by (series, chunk) and one sort give every row the rows of its
   frame that lie in its own chunk;
2. only the first ``k - 1`` rows of a chunk can miss predecessors, which sit
   in the last ``k - 1`` rows of earlier chunks; those head and tail rows form
   a small table (at most ``2 (k - 1)`` rows per chunk) whose per-series window
   gives the heads their exact frames;
3. the fixed heads replace the chunk-local ones.

The result is exact for any gaps in the positions and any chunk size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_SPAN = 1 << 20


def with_chunks(df: DataFrame, order: str, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Add ``_chunk``, the range of ``chunk_span`` positions that a row lies in."""
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_span)))


def trailing_window(
    df: DataFrame,
    series: str,
    order: str,
    k: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    distinct: bool = False,
    copies_col: str | None = None,
) -> DataFrame:
    """Add the columns ``columns(frame)`` computes over each row's trailing frame of ``k`` rows.

    ``frame`` is the row frame (the row and up to ``k - 1`` before it, in
    ``order``) of the row's series.  ``order`` must be integral, since chunks
    are ranges of it, and unique within a series; with ``distinct`` rows
    repeating a (series, order) pair are reduced to one inside the same
    shuffle that forms the windows (they must be copies of each other), and
    ``copies_col`` (if given) receives how many rows each pair had.  Rows that
    have their ``_chunk`` already keep it, so a table that was dealt out by series
    and chunk is not shuffled again.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    staged = df if "_chunk" in df.columns else with_chunks(df, order, chunk_span)
    if distinct:
        # The chunk is a function of the position, so de-duplicating on
        # (series, chunk, position) after hashing on (series, chunk) needs no
        # second exchange.
        keys = [series, "_chunk", order]
        others = [c for c in staged.columns if c not in keys]
        staged = (
            staged.repartition(series, "_chunk")
            .groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias(copies_col or "_copies"))
        )
        if copies_col is None:
            staged = staged.drop("_copies")
    in_chunk = Window.partitionBy(series, "_chunk").orderBy(order)
    computed = columns(in_chunk.rowsBetween(-(k - 1), 0))
    staged = staged.withColumn("_pos", F.row_number().over(in_chunk)).withColumn(
        "_cnt", F.count(F.lit(1)).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    windowed = staged.withColumns(computed)
    if k == 1:
        return windowed.drop("_chunk", "_pos", "_cnt")
    interior = windowed.where(F.col("_pos") >= k)
    edges = staged.where((F.col("_pos") < k) | (F.col("_pos") > F.col("_cnt") - (k - 1)))
    across = Window.partitionBy(series).orderBy(order).rowsBetween(-(k - 1), 0)
    heads = edges.withColumns(columns(across)).where(F.col("_pos") < k)
    return interior.unionByName(heads).drop("_chunk", "_pos", "_cnt")


def trailing_rows(
    df: DataFrame,
    series: str,
    order: str,
    k: int,
    fields: list[str],
    out: str = "window",
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    distinct: bool = False,
    copies_col: str | None = None,
) -> DataFrame:
    """Add ``out``: the row and up to ``k - 1`` preceding rows of its series, oldest first.

    Each element is a struct of ``fields``; see :func:`trailing_window`.
    """
    item = F.struct(*[F.col(f) for f in fields])
    with_item = df.withColumn("_item", item)
    windowed = trailing_window(
        with_item, series, order, k, lambda frame: {out: F.collect_list("_item").over(frame)},
        chunk_span=chunk_span, distinct=distinct, copies_col=copies_col,
    )
    return windowed.drop("_item")


def previous_value(window_col: str, field: str) -> Column:
    """The ``field`` of the row before the current one in a trailing window (NULL for the first)."""
    w = F.col(window_col)
    return F.when(F.size(w) >= 2, F.element_at(w, -2)[field])
