"""Evaluation operators, including two saved confusion matrices and their reports."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics as M

# Saved confusion matrices of two digit classifiers (rows = truth, columns = prediction).
LENET_MATRIX = [
    [969, 0, 0, 0, 0, 2, 4, 0, 4, 1],
    [0, 1125, 2, 1, 0, 1, 3, 0, 3, 0],
    [2, 4, 1015, 2, 1, 0, 2, 2, 4, 0],
    [0, 0, 2, 995, 0, 9, 0, 0, 3, 1],
    [0, 1, 0, 0, 971, 0, 5, 2, 0, 3],
    [0, 0, 0, 1, 0, 889, 1, 0, 0, 1],
    [1, 1, 1, 0, 2, 2, 950, 0, 1, 0],
    [0, 7, 9, 9, 0, 0, 0, 997, 3, 3],
    [1, 0, 1, 2, 0, 2, 0, 1, 966, 1],
    [0, 2, 0, 5, 10, 5, 0, 3, 6, 978],
]
SMALL_CNN_MATRIX = [
    [216, 0, 2, 1, 0, 0, 1, 0, 2, 0],
    [0, 184, 9, 0, 0, 0, 84, 2, 0, 0],
    [12, 0, 220, 6, 0, 0, 9, 0, 1, 0],
    [31, 4, 56, 102, 0, 0, 11, 13, 25, 0],
    [4, 0, 61, 0, 34, 0, 46, 2, 96, 2],
    [109, 5, 2, 34, 0, 0, 37, 13, 30, 0],
    [17, 1, 95, 0, 0, 0, 144, 0, 3, 0],
    [16, 8, 14, 0, 2, 0, 4, 182, 9, 9],
    [19, 3, 23, 20, 0, 0, 28, 7, 155, 0],
    [25, 6, 21, 3, 0, 0, 2, 59, 144, 15],
]
# The reports saved beside them: (precision, recall, f1, support) per row label.
LENET_REPORT = {
    "0": (0.9959, 0.9888, 0.9923, 980), "5": (0.9769, 0.9966, 0.9867, 892), "9": (0.9899, 0.9693, 0.9795, 1009),
    "accuracy": (None, None, 0.9855, 10000), "macro avg": (0.9854, 0.9857, 0.9855, 10000),
    "weighted avg": (0.9856, 0.9855, 0.9855, 10000),
}
SMALL_CNN_REPORT = {
    "0": (0.4811, 0.9730, 0.6438, 222), "5": (0.0, 0.0, 0.0, 230), "9": (0.5769, 0.0545, 0.0997, 275),
    "accuracy": (None, None, 0.5008, 2500), "macro avg": (0.5308, 0.5042, 0.4410, 2500),
    "weighted avg": (0.5377, 0.5008, 0.4420, 2500),
}


def _pairs(spark, matrix):
    rows = [("run", i, j, n) for i, row in enumerate(matrix) for j, n in enumerate(row) if n]
    return spark.createDataFrame(rows, "run string, label int, prediction int, n long")


@pytest.mark.parametrize("matrix,report", [(LENET_MATRIX, LENET_REPORT), (SMALL_CNN_MATRIX, SMALL_CNN_REPORT)])
def test_saved_reports_are_reproduced(spark, matrix, report):
    got = {r.row_label: r for r in M.report_from_pairs(_pairs(spark, matrix), ["run"]).collect()}
    assert len(got) == 13
    for label, (p, r, f, s) in report.items():
        row = got[label]
        assert row.support == s
        assert row.f1 == pytest.approx(f, abs=5e-5)
        if p is None:
            assert row.precision is None and row.recall is None
        else:
            assert row.precision == pytest.approx(p, abs=5e-5) and row.recall == pytest.approx(r, abs=5e-5)


def _binary(spark):
    rows = [(1.0, 0.9), (1.0, 0.5), (1.0, 0.2), (0.0, 0.6), (0.0, 0.1)]
    df = spark.createDataFrame([("g", y, p) for y, p in rows], "g string, y double, p double")
    return df.withColumn("pred", (F.col("p") >= 0.5).cast("int"))


def test_binary_metrics_example(spark):
    df = _binary(spark)
    r = M.precision_recall_f1(df, ["g"], "y", "pred").first()
    assert (r.tn, r.fp, r.fn, r.tp) == (1, 1, 1, 2)
    assert r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(2 / 3) and r.f1 == pytest.approx(2 / 3)
    assert M.accuracy(df, ["g"], "y", "pred").first().accuracy == pytest.approx(0.6)
    assert M.binary_log_loss(df, ["g"], "y", "p").first().log_loss == pytest.approx(0.685919, abs=1e-6)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([("g", 0.0, 0)], "g string, y double, pred int")
    r = M.precision_recall_f1(df, ["g"], "y", "pred").first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_softmax_loss_of_equal_scores(spark):
    df = spark.createDataFrame([("g", 3.0, [0.0] * 10)], "g string, y double, z array<float>")
    assert M.softmax_log_loss(df, ["g"], "y", "z").first().log_loss == pytest.approx(2.302585, abs=1e-6)


def test_regression_example_and_constant_truth(spark):
    df = spark.createDataFrame([("g", 3.0, 4.0), ("g", 5.0, 5.0), ("g", 7.0, 5.0), ("h", 1.0, 2.0)],
                               "g string, y double, p double")
    got = {r.g: r for r in M.regression_metrics(df, ["g"], "y", "p").collect()}
    r = got["g"]
    assert r.mse == pytest.approx(1.666667, abs=1e-6) and r.rmse == pytest.approx(1.290994, abs=1e-6)
    assert r.mae == pytest.approx(1.0) and r.r2 == pytest.approx(0.375)
    assert got["h"].r2 is None
    pva = M.predicted_vs_actual(df, ["g"], "y", "p", "y").filter("g = 'g'").collect()
    assert {(r.lo, r.hi) for r in pva} == {(3.0, 7.0)}


def test_confusion_matrix_fills_zeros(spark):
    df = spark.createDataFrame([("g", 1.0, 1), ("g", 0.0, 1)], "g string, y double, pred int")
    classes = spark.createDataFrame([("g", 3)], "g string, n_classes int")
    got = M.confusion_matrix(df, ["g"], "y", "pred", classes)
    assert got.count() == 9 and got.agg(F.sum("n")).first()[0] == 2


def test_discrimination_with_ties_and_missing_classes(spark):
    rng = np.random.RandomState(4)
    groups = {"example": [(1, .9), (1, .5), (1, .2), (0, .6), (0, .1)], "no positives": [(0, .3)], "one score": [(1, .5), (0, .5)],
              "many": [(int(rng.rand() < s), s) for s in rng.randint(0, 40, 3000) / 40]}
    df = spark.createDataFrame([(g, y, float(s)) for g, rows in groups.items() for y, s in rows], "g string, y int, s double")
    got = {r.g: r for r in M.discrimination(df, ["g"], "y", "s").collect()}
    assert (round(got["example"].auc, 6), got["example"].ks, got["example"].ks_threshold) == (0.666667, 0.5, 0.2)
    assert got["no positives"].auc is None and got["no positives"].ks_threshold is None and got["no positives"].n_neg == 1
    assert (got["one score"].auc, got["one score"].ks, got["one score"].ks_threshold) == (0.5, 0.0, 0.5)
    pos, neg = (np.array([s for y, s in groups["many"] if y == c]) for c in (1, 0))
    wins = (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2
    gaps = {t: (pos >= t).sum() * len(neg) - (neg >= t).sum() * len(pos) for t in {*pos, *neg}}
    assert np.isclose(got["many"].auc, wins / len(pos) / len(neg))
    assert got["many"].ks_threshold == max(t for t, gap in gaps.items() if gap == max(gaps.values()))
