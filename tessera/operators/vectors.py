"""Summing per-task vectors (co-moments, gradients, weights) without a per-element shuffle.

Each input row holds one array. Partitions are first folded into one array each; when there
are many, they are regrouped into about sqrt(P) partitions and folded again, so the driver
receives a bounded number of arrays (a two-level tree, like MLlib's tree aggregation).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.session import ship_package

FAN_IN = 64


def _fold(col: str):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            for v in pdf[col]:
                arr = np.asarray(v, dtype=np.float64)
                total = arr.copy() if total is None else total + arr
        if total is not None:
            yield pd.DataFrame({col: [total.tolist()]})
    return apply


def tree_sum(df: DataFrame, col: str) -> np.ndarray | None:
    """Element-wise sum of the array column ``col`` over all rows (None when there are none)."""
    ship_package(df.sparkSession)
    schema = f"{col} array<double>"
    folded = df.select(col).mapInPandas(_fold(col), schema)
    parts = df.rdd.getNumPartitions()
    if parts > FAN_IN:
        folded = folded.repartition(max(1, math.isqrt(parts))).mapInPandas(_fold(col), schema)
    total = None
    for r in folded.collect():
        arr = np.asarray(r[col], dtype=np.float64)
        total = arr if total is None else total + arr
    return total
