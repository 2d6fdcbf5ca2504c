"""Decision trees as node tables: ``(tree_id, node_id, depth, feature, threshold, left_child,
right_child, n_rows, impurity, class_counts, prediction)``.

Scoring compiles a tree into one nested ``CASE WHEN`` column expression, so it runs inside
generated code with no Python and no shuffle. Fitting uses MLlib's entropy tree and then turns
nodes that hold fewer than the minimum split size into leaves, because MLlib's own minimum
applies to children, not to the node being split.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

NODE_SCHEMA = ("node_id int, depth int, feature string, threshold double, left_child int, right_child int, "
               "n_rows bigint, class_counts array<bigint>, prediction int")


def collect_trees(nodes: DataFrame) -> dict[str, dict[int, dict]]:
    """Node tables by tree (model structure only; repeated node rows are copies)."""
    trees: dict[str, dict[int, dict]] = {}
    for r in nodes.dropDuplicates(["tree_id", "node_id"]).collect():
        trees.setdefault(r["tree_id"], {})[int(r["node_id"])] = r.asDict()
    return trees


def tree_expression(nodes: dict[int, dict], missing: str = "null") -> Column:
    """One column expression giving the tree's prediction for a row.

    ``missing='null'`` gives null when the path meets a null value; ``missing='right'`` sends such
    a row right, as :func:`fit_tree` does. A comparison with a NaN or missing threshold is false,
    so the row goes right. A child pointer that leads to no node ends the
    path at the split node, which then predicts its own majority class.
    """

    def child(node: dict, key: str) -> int | None:
        cid = node.get(key)
        return int(cid) if cid is not None and int(cid) in nodes else None

    def build(node_id: int) -> Column:
        node = nodes[node_id]
        own = F.lit(int(node["prediction"]))
        if node.get("feature") is None:
            return own
        left, right = child(node, "left_child"), child(node, "right_child")
        if left is None and right is None:
            return own
        value = F.col(f"`{node['feature']}`")
        threshold = node.get("threshold")
        usable = threshold is not None and not math.isnan(float(threshold))
        go_left = (value <= F.lit(float(threshold))) if usable else F.lit(False)
        left_expr = build(left) if left is not None else own
        right_expr = build(right) if right is not None else own
        on_null = F.lit(None).cast("int") if missing == "null" else right_expr
        return F.when(value.isNull(), on_null).when(go_left, left_expr).otherwise(right_expr)

    return build(0).cast("int")


def leaf_expression(nodes: dict[int, dict], missing: str = "null") -> Column:
    """The node at which a row's path ends, as one column expression."""
    return tree_expression({i: node | {"prediction": i} for i, node in nodes.items()}, missing)


def predictions_by_depth(nodes: dict[int, dict], max_depth: int) -> list[tuple[int, int, int]]:
    """``(leaf, depth, prediction)``: what each leaf's rows are told by the tree cut at depth 1 to ``max_depth``.

    A split does not depend on how far the tree grows below it, so the cut tree is the tree that the
    smaller depth limit gives.
    """
    out = []

    def walk(node_id: int, path: list[int]) -> None:
        node = nodes[node_id]
        path = [*path, int(node["prediction"])]
        if node["feature"] is None:
            out.extend((node_id, d, path[min(d, len(path) - 1)]) for d in range(1, max_depth + 1))
            return
        walk(int(node["left_child"]), path)
        walk(int(node["right_child"]), path)

    walk(0, [])
    return out


def predict_trees(nodes: DataFrame, rows: DataFrame, key_cols: list[str], missing: str = "null") -> DataFrame:
    """One row per tree and input row: ``tree_id``, keys, ``prediction``.

    All trees are scored in one pass over the rows: each row carries an array of
    ``(tree_id, prediction)`` pairs, which is then exploded.
    """
    trees = sorted(collect_trees(nodes).items())
    pairs = F.array(*[F.struct(F.lit(tid).alias("tree_id"), tree_expression(t, missing).alias("prediction"))
                      for tid, t in trees])
    return rows.select(*key_cols, F.inline(pairs)).select("tree_id", *key_cols, "prediction")


def format_threshold(x: float) -> str:
    """Shortest decimal text that reads back to the same double."""
    return repr(float(x))


def _rules(pdf: pd.DataFrame) -> pd.DataFrame:
    by_id = {int(r.node_id): r for r in pdf.itertuples(index=False)}
    rule = {0: ""}
    stack = [0]
    while stack:
        nid = stack.pop()
        r = by_id[nid]
        if r.feature is None:
            continue
        prefix = rule[nid] + (" and " if rule[nid] else "")
        t = "null" if r.threshold_missing else format_threshold(r.threshold)
        for child, op in ((r.left_child, "<="), (r.right_child, ">")):
            if not pd.isna(child) and int(child) in by_id and int(child) not in rule:
                rule[int(child)] = f"{prefix}{r.feature} {op} {t}"
                stack.append(int(child))
    return pd.DataFrame({
        "tree_id": pdf["tree_id"].to_numpy(), "node_id": pdf["node_id"].astype("int32").to_numpy(),
        "depth": pdf["depth"].astype("int32").to_numpy(), "is_leaf": pdf["feature"].isna().to_numpy(),
        "rule": [rule.get(int(n)) for n in pdf["node_id"]],
        "prediction": pdf["prediction"].astype("int32").to_numpy(), "n_rows": pdf["n_rows"].to_numpy()})


def tree_rules(nodes: DataFrame) -> DataFrame:
    """Every node with the conditions on its path from the root, joined by ' and '.

    Each tree is one group; a tree of depth at most d has at most 2^(d+1) - 1 nodes. A missing
    threshold is written as ``null``; a node no path reaches gets a null rule.
    """
    ship_package(nodes.sparkSession)
    cols = nodes.select("tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child",
                        "n_rows", "prediction").dropDuplicates(["tree_id", "node_id"]).withColumn(
        "threshold_missing", F.col("threshold").isNull())
    schema = ("tree_id string, node_id int, depth int, is_leaf boolean, rule string, prediction int, "
              "n_rows bigint")
    return cols.groupBy("tree_id").applyInPandas(_rules, schema)


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Normalised impurity decrease per tree and feature, ranked (ties by feature name)."""
    n = nodes.dropDuplicates(["tree_id", "node_id"])
    kids = n.select("tree_id", F.col("node_id").alias("_child"), F.col("n_rows").alias("_n"),
                    F.col("impurity").alias("_imp"))
    splits = n.filter(F.col("feature").isNotNull())
    left = kids.withColumnRenamed("_child", "left_child").withColumnRenamed("_n", "nl").withColumnRenamed("_imp", "il")
    right = kids.withColumnRenamed("_child", "right_child").withColumnRenamed("_n", "nr").withColumnRenamed("_imp", "ir")
    dec = (splits.join(left, ["tree_id", "left_child"]).join(right, ["tree_id", "right_child"])
           .withColumn("_dec", F.col("n_rows") * F.col("impurity") - F.col("nl") * F.col("il")
                       - F.col("nr") * F.col("ir")))
    raw = dec.groupBy("tree_id", "feature").agg(F.sum("_dec").alias("_raw"))
    total = F.sum("_raw").over(Window.partitionBy("tree_id"))
    imp = raw.withColumn("importance", F.when(total == 0, F.lit(0.0)).otherwise(F.col("_raw") / total))
    w = Window.partitionBy("tree_id").orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w)).select("tree_id", "feature", "importance", "rank")


def fit_tree(spark: SparkSession, rows: DataFrame, features: list[str], label: str, n_classes: int,
             work_path: str, max_depth: int = 5, min_split_rows: int = 50, max_bins: int = 128,
             seed: int = 42) -> DataFrame:
    """Fit an entropy tree and return its node table (``NODE_SCHEMA``).

    A missing value counts as larger than every known value of its column, so its row goes right at
    every split. After fitting, any node with fewer than ``min_split_rows`` rows becomes a leaf. Node ids are renumbered in
    depth-first order from the root (0).
    """
    known = {f: F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features}
    largest = rows.agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(f) for f, c in known.items()]).first()
    filled = [F.coalesce(c, F.lit(largest[f] + abs(largest[f]) + 1.0)).alias(f) for f, c in known.items()]
    vec = VectorAssembler(inputCols=features, outputCol="_features")
    data = vec.transform(rows.select(*filled, F.col(label).cast("double").alias("_label")))
    clf = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="entropy",
                                 maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1, seed=seed)
    model = clf.fit(data)
    model.write().overwrite().save(work_path)
    raw = {int(r["id"]): r for r in spark.read.parquet(f"{work_path}/data").collect()}
    out: list[tuple] = []

    def counts_of(r) -> list[int]:
        stats = list(r["impurityStats"]) + [0.0] * n_classes
        return [int(round(c)) for c in stats[:n_classes]]

    def visit(mid: int, depth: int) -> int:
        r = raw[mid]
        counts = counts_of(r)
        total = sum(counts)
        pred = max(range(n_classes), key=lambda c: (counts[c], -c))
        new_id = len(out)
        out.append(None)
        is_leaf = r["leftChild"] < 0 or total < min_split_rows
        if is_leaf:
            out[new_id] = (new_id, depth, None, None, None, None, total, counts, pred)
            return new_id
        left = visit(int(r["leftChild"]), depth + 1)
        right = visit(int(r["rightChild"]), depth + 1)
        feat = features[int(r["split"]["featureIndex"])]
        thr = float(r["split"]["leftCategoriesOrThreshold"][0])
        out[new_id] = (new_id, depth, feat, thr, left, right, total, counts, pred)
        return new_id

    root = min(raw, key=lambda i: raw[i]["id"]) if 0 not in raw else 0
    visit(root, 0)
    return spark.createDataFrame(out, NODE_SCHEMA)


def with_impurity(nodes: DataFrame) -> DataFrame:
    """Add ``impurity``: entropy in bits of ``class_counts``."""
    total = F.aggregate("class_counts", F.lit(0).cast("long"), lambda a, c: a + c)
    h = F.aggregate("class_counts", F.lit(0.0), lambda a, c: a - F.when(c > 0, (c / total) * F.log2(c / total))
                    .otherwise(F.lit(0.0)))
    return nodes.withColumn("impurity", F.when(total > 0, h).otherwise(F.lit(0.0)))
