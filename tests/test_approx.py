"""Approximate bins and quantiles keep the promised rank error."""

import math

import numpy as np

from tessera.operators.approx import approx_rank_bins
from tessera.operators.profile import approx_distinct_counts, approx_quantiles
from tessera.operators.ranking import quantile_bins_long


def _long(spark, n=4000, seed=0):
    rng = np.random.default_rng(seed)
    vals = {
        "ties": np.where(rng.random(n) < 0.4, 3.0, rng.integers(0, 20, n)).astype(float),  # a value holding 40%
        "smooth": rng.normal(size=n),
        "two": rng.integers(0, 2, n).astype(float),
    }
    rows = []
    for name, v in vals.items():
        v = v.copy()
        v[rng.choice(n, 25, replace=False)] = np.nan
        rows += [(i, name, None if np.isnan(x) else float(x)) for i, x in enumerate(v)]
    return spark.createDataFrame(rows, "row_order long, column_name string, value double").repartition(6)


def test_approx_bins_follow_the_error_rule(spark):
    df = _long(spark)
    exact = quantile_bins_long(df, "row_order", 4).withColumnRenamed("bin", "exact")
    approx = approx_rank_bins(df, "row_order", 4, accuracy=10000).withColumnRenamed("bin", "approx")
    got = exact.join(approx.select("column_name", "row_order", "approx"), ["column_name", "row_order"]).toPandas()
    assert len(got) == df.count()
    assert (got.exact.isna() == got.approx.isna()).all()
    got = got.dropna(subset=["exact"])
    for name, g in got.groupby("column_name"):
        n = len(g)
        g = g.sort_values(["value", "row_order"]).reset_index(drop=True)
        change = np.flatnonzero(np.diff(g.exact.to_numpy())) + 1  # 0-based ranks where the exact bin changes
        diff = (g.approx - g.exact).abs()
        assert diff.max() <= 1
        for pos in np.flatnonzero(diff.to_numpy()):
            assert np.min(np.abs(change - pos)) <= 0.01 * n
        assert g.approx.is_monotonic_increasing


def test_approx_quantiles_rank_error(spark):
    df = _long(spark)
    wide = df.groupBy("row_order").pivot("column_name").agg({"value": "first"})
    q = approx_quantiles(wide, ["ties", "smooth", "two"], [0.25, 0.5, 0.75]).collect()
    pdf = wide.toPandas()
    for r in q:
        vals = np.sort(pdf[r.column_name].dropna().to_numpy())
        n = len(vals)
        target = math.ceil(r.p * n)
        lo = np.searchsorted(vals, r.value, "left") + 1
        hi = np.searchsorted(vals, r.value, "right")
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    rng = np.random.default_rng(1)
    cells = [str(x) for x in rng.integers(0, 3000, 20000)] + [None] * 10
    df = spark.createDataFrame([(c, " x ") for c in cells], "a string, b string")
    got = {r.column_name: r.approx_distinct for r in approx_distinct_counts(df, ["a", "b"]).collect()}
    exact = len({c for c in cells if c is not None})
    assert abs(got["a"] - exact) <= 0.05 * exact and got["b"] == 1
