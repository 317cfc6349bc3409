"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the corpus by weight, at most ``cap`` times its own
size.  A source that needs 2.4 times its words takes two certain copies of each
document and samples the remaining 0.4: documents are ranked by random odds
divided by inclusion odds, and the lowest ranks are taken until the words are
reached.  Only sums per block of ranks are ordered, so a source holding most of
the corpus is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import small_or_shuffled, stored

WEIGHTS = (1.0, 2.0, 3.0)
BLOCK_ROWS = 1000
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs without white space (space, tab to carriage return); null has none."""
    marks = F.regexp_replace(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), rf"[^{SPACE}]+[{SPACE}]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = 3.0) -> DataFrame:
    """Words each source should give: ``source, rows, source_size, target``.

    Sources in code point order, null last, take ``weights`` in turn.  Shares that
    exceed ``cap`` times the source are cut there and the excess is shared again
    by weight.  The result is the water level at which all shares add up.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(F.col("source_size") * cap).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return sources.withColumn("level", level).select(
        "source",
        "rows",
        "source_size",
        F.least(F.col("source_size") * cap, F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def _random_odds(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return uniform / (1 - uniform)


def by_length() -> Column:
    """How much a document is preferred when its source is sampled: longer ones more, within limits.

    The root of its size over its source's mean size, from 1/4 to 4.
    """
    return F.greatest(F.lit(0.25), F.least(F.lit(4.0), F.coalesce(F.sqrt(F.try_divide(F.col("size") * F.col("rows"), F.col("source_size"))), F.lit(1.0))))


def _ranked(docs: DataFrame, preference: Column | None, seed: int) -> DataFrame:
    """Add ``copies`` (certain ones), ``rank`` and its ``block`` from the source's plan columns."""
    odds = _random_odds(seed) / (by_length() if preference is None else preference)
    part = F.col("ratio") - F.floor("ratio")
    return docs.withColumns(
        {
            "copies": F.floor("ratio").cast("int"),
            "rank": F.when(part > 0, odds / (part / (1 - part))),
            "block": F.when(part > 0, F.floor(odds / (1 + odds) * F.ceil(F.col("rows") / BLOCK_ROWS))),
        }
    )


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = 3.0, preference: Column | None = None, seed: int = 7
) -> DataFrame:
    """How each source is taken: its target, copies per document and where sampling stops.

    ``sizes`` has ``doc_id, source, size``.  ``preference`` multiplies the odds of a
    document to be sampled, compared with others of its source (default: :func:`by_length`);
    it may use ``size``, ``rows`` and ``source_size``.  Sampled documents are taken in rank order as
    long as they still fit.  All of a block's documents fit until the target is reached
    in one; the plan lists those taken there.  What room is left goes to documents of later
    blocks that fit it, in the same way, until none does.  ``steps`` has one entry for each
    such pass.  A source without words has target 0 and gives no copies.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(source_targets(sizes, weights, cap).withColumn("ratio", ratio), "mix-sources")
    ranked = _ranked(_join_sources(sizes, small_or_shuffled(sources)), preference, seed).where("rank is not null")
    wanted = ((F.col("ratio") - F.floor("ratio")) * F.col("source_size")).alias("room")
    rooms = [(r["source"], r["room"], -1) for r in sources.select("source", wanted).collect() if r["room"] > 0]
    kind, steps = sizes.select("source").schema[0].dataType.simpleString(), {}
    while rooms:
        open_sources = sizes.sparkSession.createDataFrame(rooms, f"source {kind}, room double, after long")
        fitting = _join_sources(ranked.select("source", "block", "rank", "doc_id", "size"), open_sources)
        fitting = fitting.where("block > after and size <= room and (after < 0 or size > 0)")
        found = {r["source"]: r for r in _filled(fitting).collect()}
        for source, room, after in rooms:
            last = found.get(source)
            steps.setdefault(source, []).append((after, last["last_block"] if last else None, room, last["fitted"]["ids"] if last else []))
        rooms = [(source, r["fitted"]["room"], r["last_block"]) for source, r in found.items() if r["fitted"]["room"] > 0]
    step = "array<struct<after:long,last:long,room:double,ids:array<long>>>"
    return _join_sources(sources, sizes.sparkSession.createDataFrame(list(steps.items()), f"source {kind}, steps {step}"), "left")


def _filled(fitting: DataFrame) -> DataFrame:
    """Per source, the block in which ``room`` is used up, the documents taken there and the room left; none if all fit."""
    blocks = fitting.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
    last = blocks.withColumn("before", before).where("before <= room and before + words > room")
    last = last.select("source", F.col("block").alias("last_block"), (F.col("room") - F.col("before")).alias("left"))
    edge = _join_sources(fitting, last).where("block = last_block")
    start = F.struct(F.first("left").alias("room"), F.array().cast("array<long>").alias("ids"))
    fitted = F.aggregate(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "size"))),
        start,
        lambda taken, doc: F.when(
            doc["size"] <= taken["room"],
            F.struct((taken["room"] - doc["size"]).alias("room"), F.array_append(taken["ids"], doc["doc_id"]).alias("ids")),
        ).otherwise(taken),
    )
    return edge.groupBy("source", "last_block").agg(fitted.alias("fitted"))


def _join_sources(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def with_copies(docs: DataFrame, plan: DataFrame, preference: Column | None = None, seed: int = 7) -> DataFrame:
    """Add ``copies``: how often the mix takes each row of ``docs`` (``doc_id, source, size, ...``).

    Use the ``preference`` and ``seed`` the plan was made with.  Rows that repeat a
    ``doc_id`` share its rank and are taken or left together.  Columns of ``docs``
    named like the plan's are replaced by them.
    """
    def takes(step: Column) -> Column:
        fits = (F.col("block") > step["after"]) & (F.col("size") <= step["room"]) & ((step["after"] < 0) | (F.col("size") > 0))
        within = step["last"].isNull() | (F.col("block") < step["last"])
        return fits & (within | ((F.col("block") == step["last"]) & F.array_contains(step["ids"], F.col("doc_id"))))

    sampled = F.exists("steps", takes)
    docs = docs.drop(*[c for c in plan.columns if c != "source"])
    return (
        _ranked(_join_sources(docs, small_or_shuffled(plan)), preference, seed)
        .withColumn("copies", F.col("copies") + F.coalesce(sampled, F.lit(False)).cast("int"))
        .drop("ratio", "rank", "block", "steps", "rows")
    )


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = 3.0, seed: int = 7) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, all columns unchanged.

    Sizes are word counts of ``text``.  Documents without words take part, but weigh nothing.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = stored(mixing_plan(sizes, weights, cap, seed=seed), "mix-plan")
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    taken = with_copies(whole, plan, seed=seed).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
