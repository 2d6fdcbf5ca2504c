"""Pairwise Pearson correlation and one-pass pruning of correlated columns.

Correlations are pairwise-complete: each pair uses the rows where both columns are present.
Every task reduces its partition to d x d co-moment matrices with NumPy (counts, sums, sums
of squares and cross products, after shifting each column by its mean for numerical
stability). Only d^2 numbers reach the driver, however
many rows there are: the matrices are folded per partition and summed in a shallow tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.vectors import tree_sum
from tessera.session import ship_package

# A variance below this share of the sum of squares counts as zero (a constant column).
CONSTANT_TOLERANCE = 1e-12


def _moments(columns: list[str], shift: np.ndarray):
    d = len(columns)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((d, d))
        sx = np.zeros((d, d))
        sxx = np.zeros((d, d))
        sxy = np.zeros((d, d))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64) - shift
            present = (~np.isnan(x)).astype(np.float64)
            x0 = np.nan_to_num(x, nan=0.0)
            n += present.T @ present
            sx += x0.T @ present
            sxx += (x0 * x0).T @ present
            sxy += x0.T @ x0
        yield pd.DataFrame({"m": [np.concatenate([n.ravel(), sx.ravel(), sxx.ravel(), sxy.ravel()]).tolist()]})

    return apply


def comoment_matrices(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """Summed pairwise-complete co-moments ``n, sx, sxx, sxy`` (each d x d) of mean-shifted columns.

    ``sx[i, j]`` sums column i over rows where i and j are present; ``sxx[i, j]`` its squares;
    ``sxy[i, j]`` the cross products.
    """
    cols = list(columns)
    d = len(cols)
    ship_package(df.sparkSession)
    typed = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(d)]
    means = typed.agg(*[F.avg(c).alias(c) for c in names]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in names])
    partial = typed.mapInPandas(_moments(names, shift), "m array<double>")
    flat = tree_sum(partial, "m")
    if flat is None:
        flat = np.zeros(4 * d * d)
    n, sx, sxx, sxy = (flat[k * d * d:(k + 1) * d * d].reshape(d, d) for k in range(4))
    return {"n": n, "sx": sx, "sxx": sxx, "sxy": sxy}


def correlation_rows(columns: Sequence[str], m: dict[str, np.ndarray]) -> list[tuple]:
    """``(col_a, col_b, pos_a, pos_b, r, abs_r, n_pairs)`` for every pair ``pos_a < pos_b``."""
    rows = []
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            n = m["n"][i, j]
            r = None
            if n >= 2:
                sx, sy = m["sx"][i, j], m["sx"][j, i]
                vx = m["sxx"][i, j] - sx * sx / n
                vy = m["sxx"][j, i] - sy * sy / n
                cov = m["sxy"][i, j] - sx * sy / n
                if vx > CONSTANT_TOLERANCE * max(m["sxx"][i, j], 1e-300) and \
                        vy > CONSTANT_TOLERANCE * max(m["sxx"][j, i], 1e-300):
                    r = float(min(1.0, max(-1.0, cov / np.sqrt(vx * vy))))
            rows.append((columns[i], columns[j], i + 1, j + 1, r, None if r is None else abs(r), int(round(n))))
    return rows


CORRELATION_SCHEMA = ("col_a string, col_b string, pos_a int, pos_b int, r double, abs_r double, "
                      "n_pairs bigint")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table ``(col_a, col_b, pos_a, pos_b, r, abs_r, n_pairs)`` for every pair ``pos_a < pos_b``.

    ``r`` is null when fewer than two pairs exist or either column is constant over them.
    """
    rows = correlation_rows(list(columns), comoment_matrices(df, columns))
    return df.sparkSession.createDataFrame(rows, CORRELATION_SCHEMA)


def prune_decisions(corr: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Per candidate: the largest |r| with any earlier candidate, and whether it exceeds ``threshold``.

    One pass, not greedy: a candidate that is itself dropped still removes later ones. Undefined
    correlations drop nothing.
    """
    spark = corr.sparkSession
    names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)],
                                  "column_name string, position int")
    best = corr.groupBy(F.col("col_b").alias("column_name")).agg(F.max("abs_r").alias("max_abs_r"))
    out = names.join(F.broadcast(best), "column_name", "left")
    return out.select("column_name", "position", "max_abs_r",
                      F.coalesce(F.col("max_abs_r") > threshold, F.lit(False)).alias("dropped")
                      ).orderBy("position")


def prune_correlated(df: DataFrame, columns: Sequence[str], threshold: float) -> tuple[list[str], list[str]]:
    """Kept and dropped column names, in order. Only the decisions (column names) reach the driver."""
    decisions = prune_decisions(correlation_matrix(df, columns), columns, threshold).collect()
    kept = [r["column_name"] for r in decisions if not r["dropped"]]
    dropped = [r["column_name"] for r in decisions if r["dropped"]]
    return kept, dropped
