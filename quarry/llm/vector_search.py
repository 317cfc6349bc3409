"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: signs of their principal components after rotations
learned so that signs lose little.  Codes are cut into substrings, each with its own
index.  Two codes within a Hamming radius must be close in at least one substring,
so looking up the close values of every substring finds all codes within it.  Those
are ranked by the exact distance of the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored

#: Codes are learned from at most so many vectors, those with the smallest hashes of their id.
MAX_SAMPLE = 20_000
ROTATIONS = 4
SUBSTRING_BITS = 16
#: The radius holds this share of the true neighbours within the sample.
RADIUS_SHARE = 0.98
#: The radius is measured on so many sample vectors at most.
RADIUS_ROWS = 500
INDEX_ROWS, QUERY_ROWS = 8192, 1024
_SET_BITS = np.array([bin(i).count("1") for i in range(1 << SUBSTRING_BITS)], np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """Learned codes: center, projection to one value per bit, and the search radius."""

    center: np.ndarray
    projection: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.center) @ self.projection > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _spread_rows(packed: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Random positions of codes, each with another first substring, so that a dense group counts little."""
    order = random.permutation(len(packed))
    first = np.unique(packed[order, 0], return_index=True)[1]
    return order[np.sort(first)[:RADIUS_ROWS]]


def fit_codes(sample: np.ndarray, k: int, seed: int = 7) -> BinaryCodes:
    """Learn codes from sample vectors, and the radius that their ``k`` nearest need."""
    random = np.random.default_rng(seed)
    center = sample.mean(axis=0)
    centered = sample - center
    values, axes = np.linalg.eigh(centered.T @ centered)
    size = min(64, 16 * math.ceil(sample.shape[1] / 16))
    axes = axes[:, np.argsort(-values)[:size]]
    axes = np.hstack([axes, np.zeros((len(axes), size - axes.shape[1]))])  # short vectors leave bits unused
    reduced = centered @ axes
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(30):  # turn the axes so that signs are as near to the values as can be
            left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        rotations.append(axes @ rotation)
    codes = BinaryCodes(center, np.hstack(rotations), 0)
    packed, needed = codes.encode(sample), []
    for i in _spread_rows(packed, random):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        near = np.argsort(distance)[1 : k + 1]
        needed.extend(_SET_BITS[packed[near] ^ packed[i]].sum(axis=1, dtype=int))
    return BinaryCodes(center, codes.projection, int(np.quantile(needed or [0], RADIUS_SHARE)))


def _probe(index: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which indexed codes lie within ``radius`` of which query: queries by rows, codes by columns.

    With ``radius = a * substrings + b``, one of the first ``b + 1`` substrings
    differs in at most ``a`` bits, or one of the others in fewer.
    """
    parts = index.shape[1]
    each, more = divmod(radius, parts)
    found = np.zeros((len(queries), len(index)), bool)
    for i in range(parts):
        values, rows = np.unique(index[:, i], return_inverse=True)
        close = _SET_BITS[values[None, :] ^ queries[:, i, None]] <= (each if i <= more else each - 1)
        found |= close[:, rows]
    return found


def _search(codes: BinaryCodes, k: int, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray):
    index, asked = codes.encode(vectors), codes.encode(queries)
    probed = _probe(index, asked, codes.radius)
    for i, query_id in enumerate(query_ids):
        at = np.flatnonzero(probed[i] & (ids != query_id))
        at = at[_SET_BITS[index[at] ^ asked[i]].sum(axis=1, dtype=int) <= codes.radius]
        if len(at) < k:  # widen the radius until enough codes lie within
            distance = np.where(ids != query_id, _SET_BITS[index ^ asked[i]].sum(axis=1, dtype=int), 1 << 20)
            widest = np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
            at = np.flatnonzero((distance <= widest) & (ids != query_id))
        exact = np.sqrt(((vectors[at] - queries[i]) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], exact))[:k]
        yield np.full(len(best), query_id), ids[at][best], exact[best]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return ids, values.reshape(table.num_rows, -1)[first]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that are null, zero, or hold null or non-finite components."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank, vec_id, score``, the score being the Euclidean distance;
    ties go to the smaller ``vec_id``, and a vector is no neighbour of itself.  Vectors
    that :func:`usable_vectors` leaves out, or whose length is not the commonest one,
    take no part.  Of rows with the same ``vec_id`` one counts.
    """
    spark = vectors.sparkSession
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    length = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_length = F.size("embedding") == length["length"]
    vectors, queries = vectors.where(same_length), queries.where(same_length)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).orderBy("vec_id").toArrow()
    codes = fit_codes(_columns(sample)[1], k)
    parts, blocks = (math.ceil(max(1, table.count()) / rows) for table, rows in ((vectors, INDEX_ROWS), (queries, QUERY_ROWS)))

    def dealt(table: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, every)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_search(codes, k, *_columns(left), *_columns(right))) if left.num_rows and right.num_rows else []
        found.append((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    pairs = dealt(vectors, "part", parts, "block", blocks).groupBy("part", "block").cogroup(dealt(queries, "block", blocks, "part", parts).groupBy("part", "block"))
    found = stored(pairs.applyInArrow(search, "query_id long, vec_id long, score double"), "neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
