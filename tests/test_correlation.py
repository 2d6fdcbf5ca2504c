"""Pairwise-complete Pearson correlation and one-pass pruning."""

import numpy as np
import pytest

from tessera.operators.correlation import correlation_matrix, prune_correlated, prune_decisions


def _abc(spark):
    rows = [(3.0, 1.0, 1.0, 2.0), (-1.0, -1.0, -3.0, 2.0), (1.0, 1.0, 3.0, 2.0), (-3.0, -1.0, -1.0, 2.0)]
    return spark.createDataFrame(rows, "a double, b double, c double, k double")


def test_pairs_and_pruning_example(spark):
    df = _abc(spark)
    corr = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    assert corr[("a", "b")].r == pytest.approx(0.894427, abs=1e-6)
    assert corr[("b", "c")].r == pytest.approx(0.894427, abs=1e-6)
    assert corr[("a", "c")].r == pytest.approx(0.6, abs=1e-9)
    assert corr[("a", "k")].r is None and corr[("a", "k")].n_pairs == 4
    assert prune_correlated(df, ["a", "b", "c", "k"], 0.85) == (["a", "k"], ["b", "c"])
    assert prune_correlated(df, ["a", "b", "c", "k"], 0.90) == (["a", "b", "c", "k"], [])


def test_pairwise_complete_rows_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1, 1e5, 3] + [0, 1e6, -2]
    x[:, 2] += 0.5 * x[:, 0]
    x[rng.choice(400, 30), 1] = np.nan
    x[rng.choice(400, 30), 2] = np.nan
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in x],
                               "p double, q double, r double").repartition(5)
    got = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["p", "q", "r"]).collect()}
    for (a, b), (i, j) in {("p", "q"): (0, 1), ("p", "r"): (0, 2), ("q", "r"): (1, 2)}.items():
        ok = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
        assert got[(a, b)].n_pairs == ok.sum()
        assert got[(a, b)].r == pytest.approx(np.corrcoef(x[ok, i], x[ok, j])[0, 1], abs=1e-9)


def test_first_column_has_no_earlier_partner(spark):
    df = _abc(spark)
    decisions = prune_decisions(correlation_matrix(df, ["a", "b"]), ["a", "b"], 0.85).collect()
    assert decisions[0].max_abs_r is None and decisions[0].dropped is False
