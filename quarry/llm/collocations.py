"""Collocations by sorting suffixes.

Every place where a phrase can begin is a suffix: the words from there on, up to the
longest phrase.  Suffixes are routed to tasks by their leading words, and each task
sorts pointers to its own by multikey quicksort: three-way partitions by the word at
one depth, where those equal to the pivot move on to the next depth.  All suffixes in
an equal partition begin with the same phrase, so its size is the phrase's count, and
partitions too small for a frequent phrase are left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.terms import LOWER, UPPER, utf8, word_slices

LONGEST = 3  # words
#: These end a piece, and no phrase crosses them.  They become END, a byte that UTF-8 never has.
BREAKS = b".,;:!?\n\v\f\r"
END = b"\xff"
WORDS = bytes.maketrans(BREAKS + b"\t" + UPPER, END * len(BREAKS) + b" " + LOWER)
#: A task sorts about so many suffixes.  A word that begins more of them is split by the words behind it.
TASK_SUFFIXES = 1 << 21
#: Frequent words are told to all tasks by the bits that their hashes set in a table of this many.
BITS = 1 << 26


class _Words:
    """Numbers the words of a batch of texts; 0 stands for the end of a piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {END: 0}

    def read(self, text: bytes) -> np.ndarray:
        numbers, found = self.numbers, [[0]]
        for words in word_slices(text.translate(WORDS).replace(END, b" \xff ")):
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        return np.concatenate(found)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For each language of a batch, its distinct words and all its word numbers in order."""
    for lang in batch["lang"].unique():
        words = _Words()
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        numbers = np.concatenate([*map(words.read, utf8(texts)), [0]])
        yield lang.as_py(), list(words.numbers), numbers


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, numbers in _by_language(batch):
            counts = np.bincount(numbers, minlength=len(words))[1:]
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])


def _slot(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, seed=42) % BITS  # as Spark's xxhash64 has it


def _suffixes(frequent: np.ndarray, leading: dict[str, set[bytes]]):
    """The suffixes of at least two frequent words, counted within each batch.

    ``depth`` is the number of leading words that route a suffix: up to the first one
    that is not ``leading`` far too many.  Pairs of two such words are counted apart.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, numbers in _by_language(batch):
                slots = np.fromiter(map(_slot, words), np.int64, len(words))
                kept = (frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                kept[0] = False
                hot = np.array([word in leading.get(lang, ()) for word in words])
                numbers = np.concatenate([np.where(kept[numbers], numbers, 0), np.zeros(LONGEST, np.int64)])
                a, b, c = (numbers[i : len(numbers) - LONGEST + i] for i in range(LONGEST))
                pairs = (a > 0) & (b > 0)
                found = pa.table({"a": a[pairs], "b": b[pairs], "c": c[pairs]})
                both = hot[a] & hot[b] & (c > 0) & pairs
                found = pa.concat_tables([found, pa.table({"a": a[both], "b": b[both], "c": np.zeros(both.sum(), np.int64)})])
                found = found.group_by(["a", "b", "c"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                if not found.num_rows:
                    continue
                a, b, c = (found[x].to_numpy() for x in "abc")
                names = pa.array([None, *words[1:]], pa.binary()).cast(pa.string())
                phrases = pc.binary_join_element_wise(*(names.take(pa.array(x)) for x in (a, b, c)), " ", null_handling="skip")
                depth = np.where(~hot[a], 1, np.where(~hot[b] | (c == 0), 2, 3)).astype(np.int32)
                columns = [pa.array([lang] * len(a), pa.string()), phrases, pa.array(depth), found["count_all"].combine_chunks()]
                for part in pa.table(columns, ["lang", "phrase", "depth", "f"]).to_batches(max_chunksize=1 << 16):
                    yield part

    return suffixes


def equal_partitions(keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every prefix that rows of ``keys`` begin with ``least`` times or more: one such row, length, count.

    Rows count as often as ``counts`` says; a key of 0 ends a row.
    """
    todo = [(np.arange(len(keys)), 0)]
    while todo:
        rows, depth = todo.pop()
        if counts[rows].sum() < least:
            continue
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        equal = rows[column == pivot]
        if len(equal) < len(rows):
            todo += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        if pivot and (size := int(counts[equal].sum())) >= least:
            yield int(equal[0]), depth + 1, size
            if depth + 1 < keys.shape[1]:
                todo.append((equal, depth + 1))


def _sorted_counts(least: int):
    """Counts of frequent phrases of two words or more among all suffixes routed to a task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, counts = {None: 0}, [], []
        for batch in batches:
            words = pc.split_pattern(batch["phrase"], " ")
            sizes = pc.list_value_length(words).to_numpy()
            flat = words.flatten().dictionary_encode()
            own = np.array([numbers.setdefault(word, len(numbers)) for word in flat.dictionary.to_pylist()], np.int32)
            keys = np.zeros((len(sizes), 1 + LONGEST), np.int32)
            keys[:, 1:][np.arange(LONGEST) < sizes[:, None]] = own[flat.indices.to_numpy()]
            langs = batch["lang"].dictionary_encode()
            own = np.array([numbers.setdefault((lang,), len(numbers)) for lang in langs.dictionary.to_pylist()], np.int32)
            # Phrases routed by another number of words are sorted apart: shorter ones are not complete here.
            keys[:, 0] = own[langs.indices.to_numpy()] * (LONGEST + 1) + batch["depth"].to_numpy()
            parts.append(keys)
            counts.append(batch["f"].to_numpy())
        if not parts:
            return
        keys, names = np.concatenate(parts), list(numbers)
        found = []
        for row, length, size in equal_partitions(keys, np.concatenate(counts), least):
            lang, depth = divmod(int(keys[row, 0]), LONGEST + 1)
            if length - 1 >= max(depth, 2):
                found.append((names[lang][0], " ".join(names[i] for i in keys[row, 1:length]), size))
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "phrase", "f"])

    return counted


def _frequent_bits(words: DataFrame) -> np.ndarray:
    slots = words.select(F.pmod(F.xxhash64("phrase"), F.lit(BITS)).alias("slot")).groupBy(F.shiftright("slot", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, int(slot % 8))")).alias("bits"))
    table = np.zeros(BITS >> 3, np.uint8)
    for byte, bits in slots.toLocalIterator():
        table[byte] = bits
    return table


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of all words, and of all phrases of two or three words that occur ``least`` times."""
    spark = docs.sparkSession
    words = stored(docs.mapInArrow(_word_counts, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "words")
    total = words.agg(F.sum("f")).first()[0] or 0
    leading: dict[str, set[bytes]] = {}
    for lang, word in words.where(F.col("f") > TASK_SUFFIXES).select("lang", "phrase").toLocalIterator():
        leading.setdefault(lang, set()).add(word.encode())
    shared = spark.sparkContext.broadcast((_frequent_bits(words.where(F.col("f") >= least)), leading))
    suffixes = docs.mapInArrow(lambda batches: _suffixes(*shared.value)(batches), "lang string, phrase string, depth int, f long")
    routed = suffixes.repartition(1 + total // TASK_SUFFIXES, "lang", F.expr("substring_index(phrase, ' ', depth)"))
    return words, stored(routed.mapInArrow(_sorted_counts(least), "lang string, phrase string, f long"), "phrases")


def _word(phrase: str, first: int, last: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words whose parts occur together most: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split at spaces and tabs, A-Z in lower case; no phrase crosses a line end
    or one of ``.,;:!?``.  ``a`` counts a phrase and must reach ``least``; ``n`` counts
    all words of the language (null: ``und``).  Cut in two parts that occur ``l`` and
    ``r`` times, a phrase scores ``1000000 a a / (l r)``, rounded down, at its worst cut.
    Phrases inside a longer one that has ``covered`` percent of their occurrences are
    left out.  The ``top`` ones of each language are returned.  Null and empty texts
    have no words; repeated rows count again; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words, phrases = phrase_counts(docs, least)
    parts = words.where(F.col("f") >= least).unionByName(phrases.where("phrase not like '% % %'"))
    triple = F.size(F.split("phrase", " ")) == 3
    cuts = F.when(triple, F.array(*[F.struct(F.lit(k).alias("k"), _word("phrase", 1, k).alias("left"), _word("phrase", k + 1, 3).alias("right")) for k in (1, 2)]))
    cuts = cuts.otherwise(F.array(F.struct(F.lit(1).alias("k"), _word("phrase", 1, 1).alias("left"), _word("phrase", 2, 2).alias("right"))))
    cut = phrases.select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    big = {x: F.col(x).cast("decimal(18,0)") for x in "alr"}
    cut = cut.withColumn("square", F.lit(1_000_000).cast("decimal(7,0)") * (big["a"] * big["a"]).cast("decimal(31,0)")).withColumn("both", big["l"] * big["r"])
    cut = cut.withColumn("score", F.expr("square div both"))
    scored = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("worst")).select("lang", "phrase", "worst.*")

    longer = phrases.where(triple).select("lang", F.explode(F.array(_word("phrase", 1, 2), _word("phrase", 2, 3))).alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    inside = F.coalesce(100 * F.col("longer") >= covered * F.col("a"), F.lit(False))
    n = words.groupBy("lang").agg(F.sum("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(longer, ["lang", "phrase"], "left").where(~inside).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
