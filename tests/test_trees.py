"""Decision trees as node tables: scoring, rules, importances and fitting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.trees import (
    feature_importance,
    fit_tree,
    leaf_expression,
    predict_trees,
    predictions_by_depth,
    tree_expression,
    tree_rules,
    with_impurity,
)
from tessera.plans import trees, wine

NODES = [  # tree_id, node_id, depth, feature, threshold, left, right, n_rows, impurity, counts, prediction
    ("t", 0, 0, "x", 0.5, 1, 2, 10, 1.0, [5, 5], 0),
    ("t", 1, 1, None, None, None, None, 4, 0.0, [4, 0], 0),
    ("t", 2, 1, "y", 0.1, 3, 4, 6, 0.65, [1, 5], 1),
    ("t", 3, 2, None, None, None, None, 1, 0.0, [1, 0], 0),
    ("t", 4, 2, None, None, None, None, 5, 0.0, [0, 5], 1),
]
SCHEMA = ("tree_id string, node_id int, depth int, feature string, threshold double, left_child int, "
          "right_child int, n_rows bigint, impurity double, class_counts array<bigint>, prediction int")


def test_predict_follows_splits_and_nulls(spark):
    nodes = spark.createDataFrame(NODES, SCHEMA)
    rows = spark.createDataFrame([(1, 0.5, 9.0), (2, 0.6, 0.1), (3, 0.6, 0.2), (4, None, 1.0), (5, 0.9, None)],
                                 "k int, x double, y double")
    got = {r.k: r.prediction for r in predict_trees(nodes, rows, ["k"]).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: None, 5: None}


def test_rules_and_importance(spark):
    nodes = spark.createDataFrame(NODES, SCHEMA)
    rules = {r.node_id: r for r in tree_rules(nodes).collect()}
    assert rules[0].rule == "" and rules[1].rule == "x <= 0.5" and rules[4].rule == "x > 0.5 and y > 0.1"
    assert rules[1].is_leaf and not rules[2].is_leaf
    imp = {r.feature: r for r in feature_importance(nodes).collect()}
    dx = 10 * 1.0 - 4 * 0.0 - 6 * 0.65
    dy = 6 * 0.65
    assert imp["x"].importance == pytest.approx(dx / (dx + dy)) and imp["x"].rank == 1
    assert sum(r.importance for r in imp.values()) == pytest.approx(1.0)


def test_fit_obeys_depth_and_minimum_split(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 3))
    y = np.where(x[:, 0] > 0.3, 2, np.where(x[:, 1] > 0, 1, 0))
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y int")
    nodes = fit_tree(spark, df, ["a", "b", "c"], "y", 3, str(tmp_path / "model"), max_depth=5, min_split_rows=50)
    table = {r.node_id: r for r in nodes.collect()}
    root = table[0]
    assert root.n_rows == 2000 and list(root.class_counts) == [int((y == c).sum()) for c in range(3)]
    for r in table.values():
        assert r.depth <= 5
        assert r.prediction == max(range(3), key=lambda c: (r.class_counts[c], -c))
        if r.feature is not None:
            assert r.n_rows >= 50
            left, right = table[r.left_child], table[r.right_child]
            assert [a + b for a, b in zip(left.class_counts, right.class_counts)] == list(r.class_counts)
    scored = predict_trees(with_impurity(nodes).withColumn("tree_id", F.lit("t")),
                           df.withColumn("k", F.monotonically_increasing_id()), ["k", "y"])
    acc = scored.filter(F.col("prediction") == F.col("y")).count() / 2000
    assert acc > 0.9


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tree_depth_is_chosen_on_held_out_rows(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    rows = {r.depth: r for r in trees.wine_tree_tuning(spark, data_dir, str(tmp_path)).collect()}
    classes = [r["count"] for r in wine.prepared_wine(spark, data_dir).groupBy("quality_class").count().collect()]
    assert sorted(rows) == list(range(1, 11)) and {r.n for r in rows.values()} == {sum(classes)}
    fitted = [rows[d].train_accuracy for d in range(1, 11)]
    assert fitted == sorted(fitted)
    (best,) = [r for r in rows.values() if r.selected]
    assert best.depth == min(d for d, r in rows.items() if r.accuracy == max(x.accuracy for x in rows.values()))
    if sum(classes) >= 2000:
        assert best.accuracy >= max(classes) / sum(classes) - 0.01
    nodes = spark.read.parquet(f"{tmp_path}/nodes").collect()
    assert max(r.depth for r in nodes) <= best.depth
    assert all(r.n_rows >= 50 for r in nodes if r.feature is not None)
    assert sum(r.n_rows for r in nodes if r.feature is None) == sum(classes)


def test_cut_tree_equals_the_tree_of_that_depth(spark, small_dir, tmp_path):
    rows = wine.prepared_wine(spark, small_dir).cache()
    features = ["alcohol", "density", "ph", "sulphates", "chlorides"]

    def fit(depth):
        nodes = fit_tree(spark, rows, features, "quality_class", 3, str(tmp_path / f"d{depth}"), depth, 20)
        return {r.node_id: r.asDict() for r in nodes.collect()}

    deep = fit(6)
    told = spark.createDataFrame(predictions_by_depth(deep, 6), "leaf int, depth int, cut int")
    for depth in (1, 3, 5):
        both = rows.select(leaf_expression(deep, "right").alias("leaf"), tree_expression(fit(depth), "right").alias("own"))
        joined = both.join(told.filter(told.depth == depth), "leaf")
        assert joined.count() == rows.count() and joined.filter("own <> cut").count() == 0
