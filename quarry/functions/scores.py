"""Expressions over model score arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_class(scores) -> Column:
    """struct(index, score) of the highest score, zero-based; the first of tied scores wins."""
    s = F.col(scores) if isinstance(scores, str) else scores
    best = F.array_max(s)
    return F.struct((F.array_position(s, best) - 1).cast("int").alias("index"), best.alias("score"))


def class_label(index, labels: list[str]) -> Column:
    """The name of a zero-based class index (NULL when out of range)."""
    i = F.col(index) if isinstance(index, str) else index
    return F.get(F.array(*[F.lit(x) for x in labels]), i)
