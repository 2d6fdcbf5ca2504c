"""Turning scores into labels and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality score edges of the three wine classes; bins close on the right.
QUALITY_CLASS_EDGES = (4, 6)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_label(score: Column | str, edges: tuple[float, ...] = QUALITY_CLASS_EDGES) -> Column:
    """Score to class: ``<= edges[0]`` is 0, ``<= edges[1]`` is 1, ..., anything else (null too) is last."""
    s = _c(score)
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(s <= edge, F.lit(i)) if expr is None else expr.when(s <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges))).cast("int")


def threshold_label(prob: Column | str, threshold: float = 0.5) -> Column:
    """Class 1 when the probability reaches the threshold (``>=``), 0 below it, null when missing."""
    p = _c(prob)
    return F.when(p.isNotNull(), (p >= F.lit(threshold)).cast("int"))


def argmax_index(scores: Column | str) -> Column:
    """0-based index of the first largest element of an array column; null for a null array."""
    a = _c(scores)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def sigmoid(score: Column | str, clip: float = 500.0) -> Column:
    """Logistic function of a score clipped to ``[-clip, clip]``."""
    s = F.least(F.greatest(_c(score), F.lit(-clip)), F.lit(clip))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


def softmax(scores: Column | str) -> Column:
    """Softmax of an array column, shifted by its maximum for stability."""
    a = F.transform(_c(scores), lambda z: z.cast("double"))
    top = F.array_max(a)
    shifted = F.transform(a, lambda z: F.exp(z - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, z: acc + z)
    return F.transform(shifted, lambda z: z / total)
