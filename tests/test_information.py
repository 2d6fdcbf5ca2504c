"""Entropy and gain ratio from count tables."""

import math

import pytest

from tessera.operators.information import bin_class_counts, entropy, gain_ratio_from_counts


def test_gain_ratio_small_cases(spark):
    y = [0, 0, 1, 1]
    features = {"same": [0, 0, 1, 1], "cross": [0, 1, 0, 1], "fine": [0, 1, 2, 3], "const": [5, 5, 5, 5]}
    rows = [(name, b, c) for name, xs in features.items() for b, c in zip(xs, y)]
    df = spark.createDataFrame(rows, "column_name string, bin int, y int")
    got = {r.column_name: r for r in gain_ratio_from_counts(bin_class_counts(df, "y")).collect()}
    assert got["same"].gain_ratio == pytest.approx(1.0, abs=1e-9)
    assert got["cross"].gain_ratio == pytest.approx(0.0, abs=1e-9)
    assert got["fine"].gain_ratio == pytest.approx(0.5, abs=1e-9)
    assert got["const"].gain_ratio == 0.0 and got["const"].n_bins == 1


def test_entropy_keeps_the_epsilon(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (2,)], "y int")
    r = entropy(df, "y").first()
    want = -sum(p * math.log2(p + 1e-12) for p in (0.5, 0.25, 0.25))
    assert r.n == 4 and r.entropy == pytest.approx(want, rel=1e-12)


def test_null_bins_are_left_out(spark):
    df = spark.createDataFrame([("a", 0, 0), ("a", 1, 1), ("a", None, 1)], "column_name string, bin int, y int")
    r = gain_ratio_from_counts(bin_class_counts(df, "y")).first()
    assert r.gain_ratio == pytest.approx(1.0, abs=1e-9)
