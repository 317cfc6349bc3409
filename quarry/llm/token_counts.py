"""Token counts with a cache of text digests.

Every text is reduced to the digest of its normalised content.  Digests are joined to
the counts that a table keeps per content and tokenizer version; only contents it lacks
are encoded, each once, and appended to it.  The next run over a grown corpus encodes
just what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.terms import WHITE, utf8, word_slices
from quarry.sources.tables import is_directory

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
#: Twice so many words' token counts are what a task remembers at most, and the length up to which it does.
REMEMBERED, REMEMBERED_BYTES = 100_000, 64
#: A text that fills more than one in so many rows is common: there are fewer such texts than this.
COMMON = 1000

Encoder = Callable[[list[str]], list[int]]


@lru_cache(maxsize=1)  # the libraries do not give all memory back, so a worker loads a tokenizer once
def library_encoder(name: str, data: bytes) -> Encoder:
    """Token counts of texts by a tokenizer file: SentencePiece for ``.model``, else a JSON tokenizer."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task already; threads would only wait for each other
    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _by_words(encode: Encoder) -> Callable[[bytes], int]:
    """Count tokens word by word, remembering the words met lately."""
    spaces, known, older = bytes.maketrans(WHITE, b" " * len(WHITE)), {}, {}

    def count(text: bytes) -> int:
        nonlocal known, older
        total = 0
        for words in word_slices(text.translate(spaces)):
            if len(known) > REMEMBERED:
                known, older = {}, known  # frequent words come back from the older ones
            unknown = set(words).difference(known)
            new = list(unknown.difference(older))
            known.update((word, older[word]) for word in unknown.difference(new))
            if new:
                known.update(zip(new, encode([word.decode(errors="replace") for word in new]), strict=True))
            total += sum(map(known.__getitem__, words))
            for word in new:
                if len(word) > REMEMBERED_BYTES:
                    del known[word]
        return total

    return count


class TokenCounter:
    """Counts tokens by a tokenizer file, which every executor gets once.

    ``drops_white_space`` says that the tokenizer treats white space as nothing but the
    end of a word.  Then the counts of words add up to that of their text, and texts
    that differ only in the amount or kind of white space share one cached count.
    """

    def __init__(self, spark: SparkSession, path: str, drops_white_space: bool = False):
        with open(path, "rb") as file:
            data = file.read()
        self.version = hashlib.sha256(data).hexdigest()
        self.name, self.drops_white_space = path, drops_white_space
        self._data = spark.sparkContext.broadcast(data)

    def normalised(self, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")) if self.drops_white_space else text

    def count(self, texts: DataFrame) -> DataFrame:
        """``content, n_tokens`` of rows with ``content, text``."""
        name, data, by_words = self.name, self._data, self.drops_white_space

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = library_encoder(name, data.value)
            count = _by_words(encode) if by_words else lambda text: encode([text.decode(errors="replace")])[0]
            for batch in batches:
                counts = pa.array([count(text) for text in utf8(batch["text"])], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["content"], counts], ["content", "n_tokens"])

        return texts.select("content", "text").mapInArrow(counted, "content binary, n_tokens long")


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``content, n_tokens`` as far as the cache has them, one row per content."""
    if not is_directory(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, counter: TokenCounter, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``, by way of the table at ``cache``.

    The table is created if missing; runs that append at the same time at worst add the
    same counts twice.  Null counts as an empty text, which has no tokens.  Repeated
    rows give a row each, an empty table none; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2(counter.normalised(F.col("text")), 256)))
    digests = stored(texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    contents = stored(digests.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "text-contents")

    missing = contents.join(cached_counts(spark, cache, counter.version), "content", "left_anti")
    missing = stored(missing.select(F.col("content").alias("digest"), "first"), "text-misses")
    chosen = texts.join(missing, (F.col("content") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    counted = counter.count(chosen).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # repeated rows
    counted.withColumn("tokenizer", F.lit(counter.version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = cached_counts(spark, cache, counter.version)
    # A text that fills much of the table would gather its rows in one task.
    common = F.broadcast(contents.where(F.col("n") * COMMON > digests.count()).join(counts, "content").select("content", "n_tokens"))
    rest = digests.join(common, "content", "left_anti").join(counts, "content")
    return rest.unionByName(digests.join(common, "content")).select("doc_id", "n_bytes", "n_tokens")
