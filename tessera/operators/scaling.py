"""Standardisation with training statistics (population standard deviation)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, n, mean, std)`` over non-null values; a deviation of 0 becomes 1.

    Uses the population deviation, not the sample one; all columns in one aggregation.
    """
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        aggs.append(F.struct(F.lit(c).alias("feature"), F.count(x).alias("n"), F.avg(x).alias("mean"),
                             F.stddev_pop(x).alias("std")))
    wide = df.agg(F.array(*aggs).alias("s"))
    stats = wide.select(F.inline("s"))
    return stats.select("feature", F.col("n").cast("long"), "mean",
                        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("std"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """Fitted statistics as ``{feature: (mean, std)}``: a few numbers per column."""
    return {r["feature"]: (r["mean"], r["std"]) for r in scaler.collect()}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], columns: Sequence[str] | None = None) -> DataFrame:
    """``(x - mean) / std`` for each fitted column; null stays null."""
    cols = list(columns) if columns is not None else list(stats)
    missing = [c for c in cols if c not in stats]
    if missing:
        raise ValueError(f"scaler was not fitted on {missing}")
    return df.withColumns({c: (F.col(f"`{c}`").cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])
                           for c in cols})


def unstandardize(df: DataFrame, column: str, mean: float, std: float) -> DataFrame:
    """Return a standardised column to its original units: ``z * std + mean``."""
    return df.withColumn(column, F.col(column) * F.lit(std) + F.lit(mean))
