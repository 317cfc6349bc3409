"""From raw documents to training tokens.

Bad documents go, then all but one of equal texts, then all but one of near
duplicates; the sources are mixed to their target weights and the texts encoded.
Each stage's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from quarry.llm.queries import rank_file
from quarry.llm.stored import stored
from quarry.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking puts above its threshold."""
    labels = read_table(spark, sf_dir, "labels").where(quality.in_training(F.col("doc_id")))
    return docs.where(quality.fit_quality(docs, labels).score(F.col("text")) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coder = byte_bpe.ByteBPE(spark, rank_file())
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", "text", coder.encode_and_decode(text).alias("coded")).select(
        "doc_id",
        "source",
        byte_bpe.token_count(F.col("coded.tokens")).alias("n_tokens"),
        "coded.tokens",
        (F.col("coded.decoded") == text.cast("binary")).alias("decodes"),
    )


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_sources),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
