"""Exact duplicates by skew-safe combining.

Rows are first combined inside their own task, then merged per (digest, salt),
then the winners of all salts of a digest are merged.  Texts are grouping keys at
every step, so two texts only ever merge when their whole content is equal.  A
text that fills a third of the table leaves each task as one row.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.stored import small_or_shuffled, stored

SALTS = 16


@F.arrow_udf(T.StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """Lower-case the letters A-Z and leave every other character as it is."""
    return pc.ascii_lower(text)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when they match after lower-casing A-Z; null counts as empty.
    The largest ``doc_id`` of a group stays.  Returns ``doc_id, keep_id,
    group_size, kept, digest``.  An empty table gives no rows.  Rows that repeat
    the staying ``doc_id`` itself are all marked as kept.  Should two different
    texts ever share a digest, the job fails instead of merging them.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("content"))
    # A digest that can't be null needs no check for nulls before the join, which would lower-case every text twice.
    texts = texts.withColumn("digest", F.coalesce(digest(F.col("content")), F.lit(""))).withColumn("salt", _salt(salts))
    salted = texts.groupBy("digest", "salt", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("contents"))
    )
    # Only texts that occur more than once need to be looked up again; each gets
    # a row per salt, so the rows of one large group meet in several tasks.
    repeated = winners.where("group_size > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (
        texts.select("doc_id", "digest", "salt")
        .join(repeated, ["digest", "salt"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.when(F.col("contents") > 1, F.raise_error(F.lit("different texts share a digest")).cast("long"))
            .otherwise(F.coalesce("group_size", F.lit(1)))
            .alias("group_size"),
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
            "digest",
        )
    )


def _salt(salts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay after exact deduplication, all columns unchanged."""
    dropped = stored(duplicate_groups(docs).where(~F.col("kept")).select("doc_id"), "exact-dropped")
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(docs.columns)
