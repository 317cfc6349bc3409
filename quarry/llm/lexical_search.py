"""Ranked lexical search by two trees.

Items and documents are vectors over the terms of the items.  Both are put into a
hierarchy whose nodes hold the largest value of every coordinate below them, so the
product of two nodes bounds the score of every item with every document below.  A
pair of nodes whose bound is under the weakest kth score of its items is left out
with all it holds.  No document that belongs to a result is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.terms import LOWER, UPPER, utf8, word_slices

#: Everything in ASCII but letters and digits separates terms.
OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
TERMS = bytes.maketrans(OTHER + UPPER, b" " * len(OTHER) + LOWER)
#: Children of a tree node.
FAN = 8
#: Items are searched in blocks, and documents entered in trees, of about so many vector cells.
CELLS = 1 << 22
#: The first search runs over one in so many documents, and only finds scores to start from.
FIRST_SHARE = 64


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[set[bytes]], dict[bytes, int]]]:
    """Items with their terms, block by block: ids, terms of each, and numbered terms of the block."""
    ids, terms, numbers = [], [], {}
    for item_id, text in items.toLocalIterator():
        found = set().union(*word_slices(text.encode().translate(TERMS)))
        if ids and (len(ids) + 1) * len(numbers.keys() | found) > CELLS:
            yield ids, terms, numbers
            ids, terms, numbers = [], [], {}
        ids.append(item_id)
        terms.append(found)
        for term in sorted(found):
            numbers.setdefault(term, len(numbers))
    if numbers:
        yield ids, terms, numbers


def document_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: how many terms a document has, and how often it has the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in utf8(batch["text"]):
                size, tf = 0, np.zeros(len(shared.value), np.int64)
                for words in word_slices(text.translate(TERMS)):
                    size += len(words)
                    found = [i for i in map(number, words) if i is not None]
                    tf += np.bincount(found, minlength=len(tf)) if found else 0
                sizes.append(size)
                terms.append(np.flatnonzero(tf).astype(np.int32))
                counts.append(tf[terms[-1]])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(vectors, "doc_id long, n long, terms array<int>, counts array<long>")


def hierarchy(rows: np.ndarray, height: int, combine: np.ufunc = np.maximum) -> list[np.ndarray]:
    """The rows, then groups of ``FAN`` of them, then groups of groups, ``height`` times."""
    levels = [rows]
    for _ in range(height):
        levels.append(combine.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def _height(n: int) -> int:
    height = 1
    while FAN**height < n:
        height += 1
    return height


def dual_search(items: list[np.ndarray], weakest: list[np.ndarray], docs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Items, documents and scores of all pairs that reach the item's weakest score.

    The arguments are hierarchies of one height, each with a single node on top.
    """
    todo = [(len(items) - 1, np.zeros(1, np.int64), 0)]
    while todo:
        level, nodes, doc = todo.pop()
        terms = np.flatnonzero(docs[level][doc])
        level -= 1
        below = np.arange(doc * FAN, min((doc + 1) * FAN, len(docs[level])))
        nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        nodes = nodes[nodes < len(items[level])]
        bounds = items[level][np.ix_(nodes, terms)] @ docs[level][np.ix_(below, terms)].T
        alive = bounds >= weakest[level][nodes][:, None]
        if level:
            todo += [(level, nodes[alive[:, i]], doc) for i, doc in enumerate(below) if alive[:, i].any()]
        else:
            item, doc = np.nonzero(alive)
            yield nodes[item], below[doc], bounds[item, doc].astype(np.int64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of each item among columns of item, document id and score."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def _searcher(terms: list[np.ndarray], weights: np.ndarray, floor: np.ndarray, k: int) -> Callable:
    """A task's search: its documents' best for every item, as far as they reach the item's ``floor``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums of fewer than 2**18 terms stay below 2**53, so floating point is exact.
        kind = np.float64 if len(weights) < 1 << 18 else np.int64
        vectors = np.zeros((len(terms), len(weights)), kind)
        for row, own in zip(vectors, terms, strict=True):
            row[own] = weights[own]
        order = np.argsort(vectors.argmax(axis=1), kind="stable")  # items that share their rarest term side by side
        size = max(1, CELLS // len(weights))
        height = max(_height(len(terms)), _height(size))
        items, weakest, best = hierarchy(vectors[order], height), floor[order], np.empty((3, 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                rows = np.zeros((part.num_rows, len(weights)), kind)
                at = np.repeat(np.arange(part.num_rows), np.diff(part["terms"].offsets))
                tf, m = part["counts"].flatten().to_numpy(), part["m"].to_numpy()[at]
                rows[at, part["terms"].flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * m)
                alike = np.argsort((rows * weights).argmax(axis=1), kind="stable")
                doc_ids, docs = part["doc_id"].to_numpy()[alike], hierarchy(rows[alike], height)
                found = [np.stack([i, doc_ids[d], s]) for i, d, s in dual_search(items, hierarchy(weakest, height, np.minimum), docs)]
                best = _best(np.concatenate([best, *found], axis=1), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(terms)) == k)
                weakest[full] = np.maximum(weakest[full], best[2, np.searchsorted(best[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (order[best[0]], *best[1:])], ["item", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters outside ASCII, A-Z in lower case.
    A term weighs more the fewer documents have it, and counts less the longer the
    document is.  Equal scores rank by ``doc_id``; scores of 0 are left out.  Rows that
    share an ``item_id`` are one item with the terms of all; an item without terms, or
    an empty table, gives no rows.  Rows without ``doc_id`` count towards the weights
    but cannot be found; a row that repeats another ranks beside it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    one = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    item_id = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    ranked = docs.sparkSession.createDataFrame([], f"{item_id}, rank int, doc_id long, score long")
    for block in item_blocks(one):
        ranked = ranked.union(_search_block(docs, *block, item_id, k))
    return ranked


def _search_block(docs: DataFrame, ids: list, terms: list[set[bytes]], numbers: dict[bytes, int], item_id: str, k: int) -> DataFrame:
    vectors = stored(document_vectors(docs, numbers), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    weights = np.zeros(len(numbers), np.int64)
    for term, value in held.select("term", weight).toLocalIterator():
        weights[term] = value
    length = (90 * F.col("n")).cast("decimal(20,0)") * F.lit(n_docs).cast("decimal(18,0)")
    vectors = vectors.where("doc_id is not null and size(terms) > 0").withColumn("length", length)
    vectors = vectors.select("doc_id", "terms", "counts", F.expr(f"10 + length div {max(n_terms, 1)}").alias("m"))
    own = [np.array(sorted(map(numbers.__getitem__, found)), np.int64) for found in terms]

    spark = docs.sparkSession

    def search(part: DataFrame, floor: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast((own, weights, floor, k))
        found = part.mapInArrow(lambda batches: _searcher(*shared.value)(batches), "item long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    # Scores that any documents reach are a safe start for the search over all of them.
    floor = np.ones(len(ids), np.int64)
    first = search(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), floor)
    for item, score in first.where(F.col("rank") == k).select("item", "score").toLocalIterator():
        floor[item] = score
    names = spark.createDataFrame(list(enumerate(ids)), f"item long, {item_id}")
    return search(vectors, floor).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
