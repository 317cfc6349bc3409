"""Near duplicates by HyperMinHash.

A document is the set of its five-word shingles.  Its sketch keeps, per bucket, the
smallest hash that fell there, compressed to the count of leading zeros and a few
bits behind them.  Documents whose sketches agree on a band of registers are
candidates; the share of equal registers, less what compression makes equal by
chance, estimates their similarity; the full sets decide.

Documents with equal sets are one node throughout.  In each bucket of a band, nodes
are first compared with one of them only, and in crowded buckets with a few others
met by chance.  Then just those pairs are left that the links found so far do not
connect and that can be similar by what they share at all, and by bitmaps of their
sets: the bits in which two bitmaps differ never outnumber the shingles that only one
of the texts has.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.llm.stored import small_or_shuffled, stored
from quarry.llm.words import hashed_words, mixed, shingles

SHINGLE_WORDS = 5
SIMILAR = 75  # percent of the union that two sets must share
#: 40 bands of 5 registers miss a pair of similarity 0.75 with a chance of 0.00002.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 8
#: Chance that compression makes two different registers equal: same zeros, same bits behind.
COLLISION = 0.4 / (1 << MANTISSA_BITS)
#: Estimates from 200 registers miss the truth by more with a chance of 0.00001.
ESTIMATE_MARGIN = 0.13
#: Buckets are crowded while comparing all their pairs takes so many comparisons a row.
CROWDED = 16
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 16
#: Full sets are handed over in slices of so many texts, which bounds the memory they need.
SLICE_ROWS = 500
#: Meetings end when a round links less than this share of the texts.
FEW_LINKS = 0.01


def sketch(hashes: np.ndarray) -> bytes:
    """Compressed registers of a set of distinct hashes, 16 bits each.

    Every round throws all hashes anew into random buckets, until no bucket is
    empty; a bucket keeps its first round's smallest value.  So small sets fill
    their sketch too, and equal shares of registers still mean equal sets.
    """
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    begin, count = 0, 1 + 3 * REGISTERS // len(hashes)
    while lowest.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(begin, begin + count, dtype=np.uint64)[:, None]
        thrown = mixed(hashes[None, :] + mixed(rounds + np.uint64(1)))
        bucket = (thrown & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)
        np.minimum.at(lowest, bucket.ravel(), (rounds << np.uint64(48) | thrown >> np.uint64(16)).ravel())
        begin, count = begin + count, 2 * count
    value, rounds = (lowest & np.uint64((1 << 48) - 1)) + np.uint64(1), lowest >> np.uint64(48)
    top = np.floor(np.log2(value.astype(np.float64))).astype(np.int64)
    behind = (value << (63 - top).astype(np.uint64)) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
    zeros = np.clip(48 - top, 0, 31).astype(np.uint64)
    return ((rounds & np.uint64(7)) << np.uint64(13) | zeros << np.uint64(8) | behind).astype("<u2").tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for _, words in hashed_words(batch["text"]):
            found = np.unique(shingles(words, SHINGLE_WORDS))
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            sketches.append(sketch(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(begin, SLICE_ROWS)
            sets = [np.unique(shingles(words, SHINGLE_WORDS)).view(np.int64) for _, words in hashed_words(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


@F.arrow_udf(T.DoubleType())
def estimated_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two sketches, corrected for registers equal by chance."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (left, right))
    return pa.array(((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION))


def _similar(left: str, right: str) -> Column:
    """Whether two sets, as arrays without repeats, are near duplicates."""
    shared = F.size(F.array_intersect(left, right))
    return (100 + SIMILAR) * shared.cast("long") >= SIMILAR * (F.size(left).cast("long") + F.size(right))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bitmap(sets: pa.Array) -> pa.Array:
    """A bitmap per set: every shingle turns over the one bit that its hash names."""
    out = []
    for found in sets:
        bit = found.values.to_numpy().view(np.uint64) & np.uint64(64 * BITMAP_WORDS - 1)
        odd = np.bincount(bit.astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


class _Links:
    """Confirms candidate pairs on the full sets of their documents, each read once."""

    def __init__(self, docs: DataFrame, nodes: DataFrame):
        self.docs, self.nodes, self.sets = docs.select("doc_id", "text"), nodes, None

    def sets_of(self, nodes: DataFrame) -> DataFrame:
        """``node, shingles`` of at least the given ``node``s."""
        needed = nodes.select(F.col("node").alias("doc_id")).distinct()
        if self.sets is not None:
            needed = needed.join(self.sets.select(F.col("node").alias("doc_id")), "doc_id", "left_anti")
        needed = stored(needed, "near-needed")
        if self.sets is not None and needed.isEmpty():
            return self.sets
        texts = self.docs.join(small_or_shuffled(needed), "doc_id", "left_semi")
        sets = stored(texts.mapInArrow(_sets, "node long, shingles array<long>"), "near-sets")
        self.sets = sets if self.sets is None else self.sets.union(sets)
        return self.sets

    def overlaps(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What can be shared among ``nodes``: ``node, size, common, bits`` and pairs ``a, b``.

        ``common`` counts a node's shingles that more than three of the nodes have.
        The pairs share rarer ones too, and enough of both kinds to be similar.
        """
        sets = self.sets_of(nodes).join(nodes, "node", "left_semi")
        holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b"), F.bit_xor("node").alias("all")
        )
        third = F.when(F.col("n") == 3, F.col("all").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("b"))).otherwise(F.col("a"))
        rare = stored(holders.where("n <= 3").select("n", "a", "b", third.alias("c")), "near-rare")
        held = F.when(F.col("n") == 1, F.array("a")).when(F.col("n") == 2, F.array("a", "b")).otherwise(F.array("a", "b", "c"))
        counts = rare.select(F.explode(held).alias("node")).groupBy("node").agg(F.count("*").alias("rare"))
        sizes = sets.select("node", F.size("shingles").alias("size"), _bitmap("shingles").alias("bits")).join(counts, "node", "left")
        common = F.col("size") - F.coalesce("rare", F.lit(0))
        sizes = stored(sizes.select("node", "size", common.alias("common"), "bits"), "near-sizes")
        held_by = rare.where("n > 1")
        for x in "abc":
            held_by = held_by.join(sizes.select(F.col("node").alias(x), F.struct("node", "size", "common").alias(f"of_{x}")), x)
        held_by = stored(held_by.select("n", "of_a", "of_b", "of_c"), "near-rare-holders")
        pairs = held_by.select(F.col("of_a").alias("x"), F.col("of_b").alias("y"))
        for x, y in (("of_a", "of_c"), ("of_c", "of_b")):
            pairs = pairs.union(held_by.where("n = 3").select(x, y))
        shared = pairs.groupBy("x", "y").agg(F.count("*").alias("rare")).where(_possible("x.size", "x.common", "y.size", "y.common", F.col("rare")))
        return sizes, shared.select(*_pairs(F.col("x.node"), F.col("y.node"))).distinct()

    def _both(self, pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        near = estimated_similarity("sketch_a", "sketch_b") >= SIMILAR / 100 - ESTIMATE_MARGIN
        pairs = stored(self._both(pairs, self.nodes, "sketch").where(near).select("a", "b"), "near-pairs")
        sets = self.sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        return stored(self._both(pairs, sets, "shingles").where(_similar("shingles_a", "shingles_b")).select("a", "b"), "near-links")


def _pairs(left, right) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _possible(size, common, size2, common2, rare=0):
    """Whether two sets can be similar when they share at most their common shingles and ``rare`` others."""
    return (100 + SIMILAR) * (F.least(common, common2) + rare) >= SIMILAR * (F.col(size) + F.col(size2))


def _alike(size, bits, size2, bits2):
    """Whether two bitmaps differ in no more bits than similar sets of these sizes have shingles of their own."""
    words = [F.bit_count(F.get(bits, F.lit(i)).bitwiseXOR(F.get(bits2, F.lit(i)))) for i in range(BITMAP_WORDS)]
    return (100 + SIMILAR) * sum(words[1:], words[0]) <= (100 - SIMILAR) * (F.col(size) + F.col(size2))


def _undecided(buckets: DataFrame, able: bool = False) -> DataFrame:
    """The rows of buckets that hold nodes of several components; if ``able``, those that can be similar to the smallest set there."""
    least = [F.min("size").alias("least")] if able else []
    keys = buckets.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), *least)
    rows = buckets.join(keys.where("x <> y").drop("x", "y"), "key")
    return rows.where(_possible("size", "common", "least", F.col("common"))).drop("least") if able else rows


def _joined_by_meetings(links: _Links, rest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join components that meet in crowded buckets: the rows still undecided, and the links found.

    A text that is similar to many others of its bucket needs one link only.  In every
    round the rows of a bucket are thrown into cells of about two, and two of a cell are
    compared if their components differ.  So a round's work is in proportion to the rows.
    Rounds end when buckets are small or hardly any link is found; the caller compares
    all pairs that are left.
    """
    found = links.nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false")
    for n_round in itertools.count():
        # A node whose common shingles can't make it similar to even the smallest set of its bucket is done.
        rest = stored(_undecided(rest, able=True), "near-undecided")
        buckets = rest.groupBy("key").agg(F.count("*").alias("n"))
        rows, pairs = buckets.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
        if not rows or pairs <= CROWDED * rows:
            return rest, found
        who = F.struct("component", "node", "size", "common", "bits")
        cell = F.pmod(F.xxhash64("node", F.lit(n_round)), F.ceil(F.col("n") / 2))
        cells = rest.join(buckets, "key").groupBy("key", cell.alias("cell")).agg(F.min(who).alias("x"), F.max(who).alias("y"))
        able_pairs = _possible("x.size", "x.common", "y.size", "y.common") & _alike("x.size", "x.bits", "y.size", "y.bits")
        met = links.confirmed(cells.where("x.component <> y.component").where(able_pairs).select(*_pairs("x.node", "y.node")).distinct())
        found = found.union(met)
        few = met.count() < FEW_LINKS * rest.select("node").distinct().count()
        joined = connected_components(met.union(rest.select(*_pairs("node", "component")).distinct())).withColumnRenamed("component", "joined")
        rest = rest.join(joined, "node", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
        if few:
            return rest, found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when they share at least 75 % of all their distinct
    five-word shingles (A-Z in lower case; a shorter text is one shingle).
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts that are
    null or without words have no links.  Rows without ``doc_id`` are left out of
    links and kept.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, sketch binary"), "near-sketches")
    nodes = stored(
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")),
        "near-nodes",
    )
    width = 2 * BAND_REGISTERS
    band = F.explode(F.array(*[F.xxhash64(F.substring("sketch", 1 + i * width, width), F.lit(i)) for i in range(BANDS)]))
    bands = nodes.select(band.alias("key"), "node", "copies")
    # The text with most copies is the likeliest origin of the others.
    shared = bands.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("copies", "node")).alias("first")).where("n > 1")
    crowded = stored(bands.join(shared, "key").select("key", "node", F.col("first.node").alias("first")), "near-buckets")
    links = _Links(docs, nodes)
    found = links.confirmed(crowded.where("node <> first").select(*_pairs("node", "first")).distinct())
    grouped = crowded.join(connected_components(found), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    rest = stored(_undecided(grouped), "near-rest")
    # Edited copies of one text can fill a bucket and yet be too different from each other.
    # Either they share a rare shingle, or what they can share at all bounds their similarity.
    sizes, rare = links.overlaps(stored(rest.select("node").distinct(), "near-rest-nodes"))
    rest, met = _joined_by_meetings(links, rest.join(sizes, "node"))
    other = rest.select("key", *[F.col(c).alias(f"{c}2") for c in ("node", "component", "size", "common", "bits")])
    possible = _possible("size", "common", "size2", "common2") & _alike("size", "bits", "size2", "bits2")
    apart = rest.join(other, "key").where(F.col("component") < F.col("component2")).where(possible).select(*_pairs("node", "node2"))
    apart = apart.union(rare).distinct()
    found = found.union(met)
    components = connected_components(found.union(links.confirmed(apart)))
    of_sets = nodes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(of_sets, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps its smallest ``doc_id``."""
    dropped = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "near-dropped")
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(docs.columns)
