"""Tree jobs: score wine rows with saved trees, list their rules and importances, and fit,
save and evaluate a new entropy tree for the wine quality class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as M
from tessera.operators.sampling import class_folds, stratified_split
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
from tessera.plans import wine
from tessera.session import output_dir, scratch_dir, stored

SEED = 42
TREE_TEST_FRACTION = 0.2
MAX_DEPTH = 5
MIN_SPLIT_ROWS = 50
TUNED_DEPTHS = 10


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/tree_nodes.parquet")


def saved_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of every saved tree for every wine row (null when the path meets a null)."""
    rows = wine.wine_table(spark, data_dir)
    return predict_trees(tree_nodes(spark, data_dir), rows, ["color", "line_no"]).select(
        "tree_id", "color", "line_no", "prediction")


def saved_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of each saved tree with the readable conditions on its path, prediction and size."""
    return tree_rules(tree_nodes(spark, data_dir))


def saved_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each saved tree ranked by their normalised impurity decrease."""
    return feature_importance(tree_nodes(spark, data_dir))


def _tree_rows(spark: SparkSession, data_dir: str, out: str):
    prepared = wine.prepared_wine(spark, data_dir).cache()
    kept, dropped = wine.pruned_candidates(prepared)
    spark.createDataFrame([(c,) for c in dropped], "column_name string").write.mode("overwrite").parquet(
        f"{out}/dropped_columns")
    features = [c for c in kept if c != "quality"]
    split = stratified_split(prepared, "quality_class", ["color", "line_no"], TREE_TEST_FRACTION, SEED)
    return features, split.cache()


def fit_wine_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the entropy tree on the training rows and save it as a node table."""
    out = output_dir(spark, "fit_decision_tree", out_dir, data_dir)
    features, split = _tree_rows(spark, data_dir, out)
    train = split.filter(F.col("split") == "train")
    nodes = fit_tree(spark, train, features, "quality_class", 3, scratch_dir(spark, "tree_model"),
                     MAX_DEPTH, MIN_SPLIT_ROWS, seed=SEED)
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    return spark.read.parquet(f"{out}/nodes")


def wine_tree_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the tree, save it with its importances and rules, and report held-out quality per class.

    A missing value goes right at a split, in fitting as in scoring, so every row takes part.
    """
    out = output_dir(spark, "wine_tree_job", out_dir, data_dir)
    features, split = _tree_rows(spark, data_dir, out)
    train = split.filter(F.col("split") == "train")
    nodes = fit_tree(spark, train, features, "quality_class", 3, scratch_dir(spark, "tree_model"),
                     MAX_DEPTH, MIN_SPLIT_ROWS, seed=SEED)
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    saved = with_impurity(spark.read.parquet(f"{out}/nodes")).withColumn("tree_id", F.lit("wine_tree"))
    feature_importance(saved).write.mode("overwrite").parquet(f"{out}/importance")
    tree_rules(saved).write.mode("overwrite").parquet(f"{out}/rules")
    node_map = {int(r["node_id"]): r.asDict() for r in saved.collect()}
    test = split.filter(F.col("split") == "test").withColumn(
        "prediction", tree_expression(node_map, missing="right"))
    confusion = M.confusion_matrix(test.withColumn("g", F.lit(1)), ["g"], "quality_class", "prediction",
                                   spark.createDataFrame([(1, 3)], "g int, n_classes int"))
    report = M.report_from_pairs(confusion, ["g"])
    report.drop("g").write.mode("overwrite").parquet(f"{out}/test_report")
    return spark.read.parquet(f"{out}/test_report")


def wine_tree_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5,
                     max_depth: int = TUNED_DEPTHS) -> DataFrame:
    """Choose the depth of the wine quality tree by cross-validation, then fit that tree on all wines.

    Returns accuracy on held-out and on training rows for every depth limit, and which one is selected: the
    most accurate, the smallest on a tie. Writes ``<out>/depths`` (the returned table) and ``<out>/nodes``
    (the final tree). Each fold needs one tree, which is read at every depth, and all folds are scored in
    one pass. Missing values go right at a split, in fitting as in scoring.
    """
    out = output_dir(spark, "wine_tree_tuning", out_dir, data_dir)
    prepared = wine.prepared_wine(spark, data_dir).cache()
    kept, _ = wine.pruned_candidates(prepared)
    features = [c for c in kept if c != "quality"]
    rows = stored(class_folds(prepared, "quality_class", ["color", "line_no"], folds, SEED), "wine-folds")
    prepared.unpersist()

    def fit(train: DataFrame, depth: int) -> DataFrame:
        return fit_tree(spark, train, features, "quality_class", 3, scratch_dir(spark, "tree_model"), depth,
                        MIN_SPLIT_ROWS, seed=SEED)

    leaves, predictions = [], []
    for fold in range(1, folds + 1):
        nodes = {int(r["node_id"]): r.asDict() for r in fit(rows.filter(F.col("fold") != fold), max_depth).collect()}
        leaves.append(F.struct(F.lit(fold).alias("tree"), leaf_expression(nodes, "right").alias("leaf")))
        predictions += [(fold, *p) for p in predictions_by_depth(nodes, max_depth)]
    reached = rows.select("fold", "quality_class", F.inline(F.array(*leaves))).groupBy(
        "tree", "leaf", "quality_class", (F.col("fold") == F.col("tree")).alias("held_out")).agg(
        F.count(F.lit(1)).alias("rows"))
    # One row per leaf and depth.
    told = spark.createDataFrame(predictions, "tree int, leaf int, depth int, prediction int")
    right = F.when(F.col("prediction") == F.col("quality_class"), F.col("rows")).otherwise(0)
    held_out = F.col("held_out")
    sums = reached.join(told, ["tree", "leaf"]).groupBy("depth").agg(
        F.sum(F.when(held_out, F.col("rows"))).alias("n"), F.sum(F.when(held_out, right)).alias("right"),
        F.sum(F.when(~held_out, F.col("rows"))).alias("n_train"), F.sum(F.when(~held_out, right)).alias("right_train"))
    depths = sums.collect()
    best = min(depths, key=lambda r: (-r["right"], r["depth"]))["depth"]
    table = [(r["depth"], r["n"], r["right"] / r["n"], r["right_train"] / r["n_train"], r["depth"] == best) for r in depths]
    spark.createDataFrame(table, "depth int, n bigint, accuracy double, train_accuracy double, selected boolean").coalesce(
        1).write.mode("overwrite").parquet(f"{out}/depths")
    fit(rows, best).write.mode("overwrite").parquet(f"{out}/nodes")
    return spark.read.parquet(f"{out}/depths")


# DuckDB statement for the importance of saved trees, over a view named tree_nodes.
TREE_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT ON (tree_id, node_id) * FROM tree_nodes),
d AS (
  SELECT p.tree_id, p.feature,
         p.n_rows * p.impurity - l.n_rows * l.impurity - r.n_rows * r.impurity AS dec
  FROM n p JOIN n l ON l.tree_id = p.tree_id AND l.node_id = p.left_child
           JOIN n r ON r.tree_id = p.tree_id AND r.node_id = p.right_child
  WHERE p.feature IS NOT NULL),
f AS (SELECT tree_id, feature, sum(dec) AS raw FROM d GROUP BY ALL),
i AS (SELECT tree_id, feature,
             CASE WHEN sum(raw) OVER (PARTITION BY tree_id) = 0 THEN 0.0
                  ELSE raw / sum(raw) OVER (PARTITION BY tree_id) END AS importance FROM f)
SELECT tree_id, feature, importance,
       CAST(row_number() OVER (PARTITION BY tree_id ORDER BY importance DESC, feature) AS INT) AS rank
FROM i
"""

# DuckDB statement for the readable rules of saved trees, over a view named tree_nodes.
TREE_RULES_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT ON (tree_id, node_id) * FROM tree_nodes),
p(tree_id, node_id, rule) AS (
  SELECT tree_id, node_id, '' FROM n WHERE node_id = 0
  UNION ALL
  SELECT c.tree_id, c.node_id,
         CASE WHEN p.rule = '' THEN '' ELSE p.rule || ' and ' END || par.feature
         || CASE WHEN c.node_id = par.left_child THEN ' <= ' ELSE ' > ' END
         || coalesce(CAST(par.threshold AS VARCHAR), 'null')
  FROM p JOIN n par ON par.tree_id = p.tree_id AND par.node_id = p.node_id
         JOIN n c ON c.tree_id = par.tree_id AND (c.node_id = par.left_child OR c.node_id = par.right_child)
  WHERE par.feature IS NOT NULL)
SELECT n.tree_id, n.node_id, n.depth, n.feature IS NULL AS is_leaf, p.rule, n.prediction, n.n_rows
FROM n LEFT JOIN p USING (tree_id, node_id)
"""
