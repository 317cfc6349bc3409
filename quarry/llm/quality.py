"""Text quality by pairwise ranking.

A Bradley-Terry model learns from preference pairs, a good and a bad document
each: the chance that the good one wins is the logistic function of the weighted
difference of their features.  Every good document is paired with every bad one.
Every document then has a strength; the threshold is the quantile of the labelled
strengths at the share of bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.stored import small_or_shuffled, stored

FEATURES = (
    "repeated neighbours",
    "distinct words",
    "words without letters or digits",
    "symbols",
    "symbol runs",
    "capitals",
    "digits",
    "repeated lines",
    "word length",
    "words",
)
#: Documents of about equal strength are summed up together, in so many steps from the least to the greatest.
STEPS = 2000
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"


def text_features(text: str) -> list[float]:
    """Shares and logarithms that describe the whole text; all 0 for an empty one."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    data = text.encode()
    size = len(data)
    symbols = size - len(data.translate(None, SYMBOLS))
    lines = text.splitlines()
    distinct = set(words)
    bare = {w for w in distinct if not any(map(str.isalnum, w))} if symbols else set()
    letters = max(1, size - text.count(" ") - symbols)
    return [
        sum(map(eq, words, words[1:])) / n,
        log1p(len(distinct)) / log1p(n),
        sum(map(bare.__contains__, words)) / n if bare else 0.0,
        min(1.0, symbols / n),
        min(1.0, sum(map(data.count, (b"!!", b"##", b"$$", b"%%", b"&&", b"**", b"??"))) / n),
        (size - len(data.translate(None, CAPITALS))) / letters,
        (size - len(data.translate(None, DIGITS))) / letters,
        1 - len(set(lines)) / len(lines),
        min(3.0, len(text) / n / 10),
        log1p(n) / 10,
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def features(text: pa.Array) -> pa.Array:
    rows = [text_features(t.as_py() or "") for t in text]
    return pa.array(rows, pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength from which on a document is good."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is better than one at the threshold; null counts as empty."""
        return self.score_features(features(text))

    def score_features(self, values: Column) -> Column:
        @F.arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            table = np.asarray(rows.flatten(), dtype=float).reshape(len(rows), len(self.weights))
            return pa.array(_logistic(table @ np.array(self.weights) - self.threshold))

        return scored(values)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id, quality``: 1 good, 0 bad; others are ignored).

    Without labels of both kinds every document scores at least 0.5.
    """
    known = small_or_shuffled(stored(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality-labels"))
    # Features are taken before the join, so that it never moves texts.
    described = docs.select("doc_id", features("text").alias("x")).join(known, "doc_id")
    values = [F.col("x")[i].alias(f"x{i}") for i in range(len(FEATURES))]
    rows = stored(described.select((F.col("quality") == 1).alias("good"), *values), "labelled-features")
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    weights = _bradley_terry(rows)
    ordered = rows.select(_strength(weights).alias("strength")).sort("strength").rdd.zipWithIndex()
    cut = sizes[False]
    around = ordered.filter(lambda r: cut - 1 <= r[1] <= cut).map(lambda r: r[0][0]).collect()
    return QualityModel(tuple(weights), float(np.mean(around)))


def _strength(weights: np.ndarray) -> Column:
    return sum((F.col(f"x{i}") * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _bradley_terry(rows: DataFrame, penalty: float = 1e-4) -> np.ndarray:
    """Weights by Newton's method: mean logistic loss of all pairs, good minus bad, and a small penalty.

    Each round sums up the rows of either kind by strength, so that pairs of sums stand
    for all pairs of documents.
    """
    n = len(FEATURES)
    corners = rows.agg(*[f(f"x{i}") for f in (F.min, F.max) for i in range(n)]).first()
    low, high = np.array(corners[:n]), np.array(corners[n:])
    products = list(combinations_with_replacement(range(n), 2))
    sums = [F.sum(f"x{i}") for i in range(n)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in products]

    def summed(w: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per kind, bad first: sizes, feature sums and sums of feature products of each step."""
        least, most = np.minimum(w * low, w * high).sum(), np.maximum(w * low, w * high).sum()
        step = F.floor((_strength(w) - float(least)) * (STEPS / max(float(most - least), 1e-9)))
        found = rows.groupBy("good", step.alias("step")).agg(F.count("*"), *sums).orderBy("good", "step").collect()
        kinds = []
        for good in (False, True):
            table = np.array([r[2:] for r in found if r["good"] == good], dtype=float)
            squares = np.zeros((len(table), n, n))
            for k, (i, j) in enumerate(products):
                squares[:, i, j] = squares[:, j, i] = table[:, 1 + n + k]
            kinds.append((table[:, 0], table[:, 1 : 1 + n], squares))
        return kinds

    w, scale = np.zeros(n), None
    for _ in range(25):
        (bad, bad_x, bad_xx), (good, good_x, good_xx) = summed(w)
        pairs = bad.sum() * good.sum()
        p = _logistic((good_x @ w / good)[:, None] - (bad_x @ w / bad)[None, :])
        lost, slope = 1 - p, p * (1 - p)
        gradient = ((lost @ bad) @ good_x - (good @ lost) @ bad_x) / pairs
        mixed = good_x.T @ slope @ bad_x
        curvature = (np.tensordot(slope @ bad, good_xx, 1) + np.tensordot(good @ slope, bad_xx, 1) - mixed - mixed.T) / pairs
        if scale is None:  # before the first step all slopes are 1/4, so this is the spread of the differences
            mean = good_x.sum(axis=0) / good.sum() - bad_x.sum(axis=0) / bad.sum()
            scale = np.sqrt(np.maximum(4 * np.diag(curvature) - mean**2, 0)) + 1e-9
        change = np.linalg.solve(
            curvature / np.outer(scale, scale) + penalty * np.eye(n), gradient / scale - penalty * w * scale
        )
        w = w + change / scale
        if np.abs(change).max() < 1e-3:  # the next step would change the weights by far less
            break
    return w


def in_training(doc_id: Column) -> Column:
    """Documents whose labels may be learned: two thirds, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1
