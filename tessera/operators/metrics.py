"""Evaluation of prediction tables: every metric is a grouped aggregation.

Each operator takes a table of predictions, the grouping columns (for example a run and a
split), and the names of its truth and prediction columns. Class-level figures come from the
``(group, label, prediction) -> n`` count table, which is tiny next to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import sums_before
from tessera.session import checkpointed, stored

PROB_CLIP = 1e-12
LOG_EPSILON = 1e-12


def _safe_div(num: Column, den: Column) -> Column:
    """``num / den``, and 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def accuracy(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """``n``, ``n_correct`` and ``accuracy`` per group."""
    correct = F.col(label).cast("double") == F.col(prediction).cast("double")
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct")
                                   ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def pair_counts(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """``(groups..., label, prediction, n)`` for the pairs that occur."""
    return df.groupBy(*groups, F.col(label).cast("int").alias("label"),
                      F.col(prediction).cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, groups: Sequence[str], label: str, prediction: str,
                     classes: DataFrame, class_groups: Sequence[str] | None = None) -> DataFrame:
    """Zero-filled counts for every ``(label, prediction)`` pair of ``0 .. n_classes - 1``.

    ``classes`` holds ``n_classes`` per ``class_groups`` (default: ``groups``); the grid has
    ``n_classes^2`` cells per group.
    """
    class_groups = list(class_groups or groups)
    counts = checkpointed(pair_counts(df, groups, label, prediction))
    present = counts.select(*groups).distinct()
    grid = (present.join(classes, class_groups)
            .withColumn("label", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)))
            .withColumn("prediction", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)))
            .drop("n_classes"))
    return grid.join(counts, [*groups, "label", "prediction"], "left").select(
        *groups, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def precision_recall_f1(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Binary counts and precision, recall and F1 of class 1 per group; 0 on a zero denominator."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    counts = df.groupBy(*groups).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    return out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))


def report_from_pairs(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Class report from ``(groups..., label, prediction, n)`` counts.

    Per class occurring as truth or prediction: precision, recall, F1 (one against the rest, 0 on
    a zero denominator) and support; then 'accuracy', 'macro avg' and 'weighted avg' rows.
    """
    groups = list(groups)
    as_truth = pairs.groupBy(*groups, F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                           .otherwise(0)).alias("tp"))
    as_pred = pairs.groupBy(*groups, F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    per = as_truth.join(as_pred, [*groups, "cls"], "full").na.fill(0, ["support", "tp", "predicted"])
    per = (per.withColumn("precision", _safe_div(F.col("tp"), F.col("predicted")))
           .withColumn("recall", _safe_div(F.col("tp"), F.col("support"))))
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    totals = pairs.groupBy(*groups).agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"))
    classes = per.select(*groups, F.col("cls").cast("string").alias("row_label"), "precision", "recall",
                         "f1", F.col("support").cast("long").alias("support"), F.col("cls").alias("_order"))
    acc = totals.select(*groups, F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"), (F.col("correct") / F.col("total")).alias("f1"),
                        F.col("total").cast("long").alias("support"), F.lit(1 << 30).alias("_order"))
    means = per.join(totals, groups).groupBy(*groups).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.first("total")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.first("total")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.first("total")).alias("wf"),
        F.first("total").alias("total"))
    macro = means.select(*groups, F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                         F.col("total").cast("long").alias("support"), F.lit((1 << 30) + 1).alias("_order"))
    weighted = means.select(*groups, F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                            F.col("total").cast("long").alias("support"), F.lit((1 << 30) + 2).alias("_order"))
    out = classes.unionByName(acc).unionByName(macro).unionByName(weighted)
    return out.orderBy(*groups, "_order").drop("_order")


def classification_report(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and macro and weighted means.

    The pair counts (groups x classes^2 rows) are materialised once, so the rows are read once.
    """
    return report_from_pairs(checkpointed(pair_counts(df, groups, label, prediction)), groups)


def binary_log_loss(df: DataFrame, groups: Sequence[str], label: str, prob: str,
                    clip: float = PROB_CLIP) -> DataFrame:
    """``n`` and ``-mean(y ln p + (1 - y) ln(1 - p))`` with ``p`` clipped to ``[clip, 1 - clip]``."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(clip)), F.lit(1.0 - clip))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def softmax_row_loss(logits: str, label: str, eps: float = LOG_EPSILON) -> Column:
    """``-ln(softmax(z)[y] + eps)`` with the softmax taken after subtracting the largest score."""
    z = F.transform(F.col(logits), lambda v: v.cast("double"))
    top = F.array_max(z)
    denom = F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
    z_y = F.try_element_at(z, F.col(label).cast("int") + 1)
    return -F.log(F.exp(z_y - top) / denom + F.lit(eps))


def softmax_log_loss(df: DataFrame, groups: Sequence[str], label: str, logits: str) -> DataFrame:
    """``n`` and the mean softmax cross-entropy of raw class scores."""
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                   F.avg(softmax_row_loss(logits, label)).alias("log_loss"))


def regression_metrics(df: DataFrame, groups: Sequence[str], label: str, prediction: str) -> DataFrame:
    """``n``, MSE, RMSE, MAE and ``R^2 = 1 - mse / var_pop(truth)`` (null for a constant truth)."""
    y = F.col(label).cast("double")
    err = F.col(prediction).cast("double") - y
    out = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                                  F.avg(F.abs(err)).alias("mae"), F.var_pop(y).alias("_var"))
    return out.select(*groups, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


def predicted_vs_actual(df: DataFrame, groups: Sequence[str], label: str, prediction: str,
                        key: str) -> DataFrame:
    """Every truth and prediction pair with the group's joint minimum and maximum (axis range)."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    ranges = df.groupBy(*groups).agg(F.least(F.min(y), F.min(p)).alias("lo"),
                                     F.greatest(F.max(y), F.max(p)).alias("hi"))
    rows = df.select(*groups, key, y.alias("truth"), p.alias("prediction"))
    return rows.join(ranges, list(groups)).select(*groups, key, "truth", "prediction", "lo", "hi")


def calibration(df: DataFrame, groups: Sequence[str], label: str, prob: str, bins: int = 10) -> DataFrame:
    """Mean probability and observed rate of class 1 in each of ``bins`` equal-width bins that holds rows.

    Probability 1 belongs to the last bin.
    """
    p = F.col(prob).cast("double")
    place = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(*groups, place.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("observed_rate"))


def discrimination(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """How well a score separates class 1 from class 0: area under the ROC curve and largest gap of shares.

    ``auc`` is the share of pairs of a class-1 and a class-0 row in which the first scores higher, equal
    scores counting half. ``ks`` is the largest difference between the shares of both classes that reach a
    threshold, and ``ks_threshold`` the largest such threshold. All three are null without both classes.

    Rows with equal scores are counted together first, and the counts are summed along the score by
    partitions of its order. Gaps are compared as whole numbers, so ties are exact.
    """
    wide = "decimal(38,0)"
    counts = stored(df.groupBy(*groups, F.col(score).cast("double").alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")), "score-counts")
    totals = counts.groupBy(*groups).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    summed = sums_before(counts, groups, "_score", ["_pos", "_neg"]).join(totals, list(groups))
    reach = [(F.col(n) - F.col(f"{c}_before")).cast(wide) for n, c in (("n_pos", "_pos"), ("n_neg", "_neg"))]
    gap = (reach[0] * F.col("n_neg").cast("decimal(19,0)") - reach[1] * F.col("n_pos").cast("decimal(19,0)")).cast(wide)
    found = summed.groupBy(*groups, "n_pos", "n_neg").agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2)).alias("_wins"),
        F.max(F.struct(gap.alias("gap"), F.col("_score").alias("score"))).alias("_best"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return found.select(*groups, "n_pos", "n_neg", F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
                        F.when(pairs > 0, F.col("_best.gap").cast("double") / pairs).alias("ks"),
                        F.when(pairs > 0, F.col("_best.score")).alias("ks_threshold"))
