"""One function per corpus job, from a folder of tables to its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    lexical_search,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    token_counts,
    url_filter,
    vector_search,
)
from quarry.llm.stored import stored
from quarry.session import fresh_work_dir
from quarry.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays of each group of equal texts, and the digest of the compared text."""
    return exact_dedup.duplicate_groups(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed to target weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = stored(docs, "document-sizes")
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rules_table(spark)).drop("url")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the known shapes, and all spans as text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *map(count, secret_scan.SHAPES),
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(quality.in_training(F.col("doc_id")))
    scored = docs.withColumn("score", quality.fit_quality(docs, labels).score(F.col("text")))
    held_out = (~quality.in_training(F.col("doc_id"))).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def rank_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of the token ids and of the text decoded from them."""
    coder = byte_bpe.ByteBPE(spark, rank_file())
    docs = read_table(spark, root, "documents").select("doc_id", coder.encode_and_decode(F.coalesce("text", F.lit(""))).alias("coded"))
    return docs.select(
        "doc_id",
        byte_bpe.token_count(F.col("coded.tokens")).alias("n_tokens"),
        F.sha2("coded.tokens", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_lengths(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens.

    ``cache`` is the folder of counts to use and extend; by default a new one.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = token_counts.TokenCounter(spark, path, drops_white_space=True)
    cache = cache or f"{fresh_work_dir(spark, 'token-counts')}/table"
    counts = token_counts.token_counts(read_table(spark, root, "documents"), counter, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read_table(spark, root, "documents"))
