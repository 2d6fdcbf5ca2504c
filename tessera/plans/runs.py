"""Evaluation jobs over stored prediction rows of model runs (one row per scored data row).

Predictions are derived the same way everywhere: a binary run predicts 1 when its score reaches
0.5; a multiclass run predicts the first largest of its raw class scores. Repeated deliveries and
late rows count like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.labels import argmax_index, softmax, threshold_label
from tessera.operators import metrics as M
from tessera.session import output_dir

RUN_GROUPS = ["run_id", "split"]
THRESHOLD = 0.5


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/scored_rows.parquet")


def with_prediction(rows: DataFrame) -> DataFrame:
    """Add ``prediction``: thresholded score for binary runs, first argmax of logits for multiclass."""
    pred = (F.when(F.col("task") == "binary", threshold_label(F.nanvl("score", F.lit(None)), THRESHOLD))
            .when(F.col("task") == "multiclass", argmax_index("logits")))
    return rows.withColumn("prediction", pred)


def classified(rows: DataFrame) -> DataFrame:
    """Labelled binary and multiclass rows that have a prediction."""
    return (with_prediction(rows.filter(F.col("task").isin("binary", "multiclass") & F.col("truth").isNotNull()))
            .filter(F.col("prediction").isNotNull()))


def run_classes(rows: DataFrame) -> DataFrame:
    """Number of classes of each classification run: 2 for binary, the logits length otherwise."""
    n = F.when(F.col("task") == "binary", F.lit(2)).otherwise(F.size("logits"))
    return rows.filter(F.col("task").isin("binary", "multiclass")).groupBy("run_id").agg(
        F.max(n).alias("n_classes"))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled rows predicted correctly, per classification run and split."""
    return M.accuracy(classified(scored_rows(spark, data_dir)), RUN_GROUPS, "truth", "prediction").select(
        *RUN_GROUPS, "n", "n_correct", "accuracy")


def run_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per true and predicted class for every classification run and split, zeros included."""
    rows = scored_rows(spark, data_dir)
    return M.confusion_matrix(classified(rows), RUN_GROUPS, "truth", "prediction", run_classes(rows), ["run_id"])


def run_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary counts and precision, recall and F1 of class 1 per binary run and split."""
    rows = classified(scored_rows(spark, data_dir)).filter(F.col("task") == "binary")
    return M.precision_recall_f1(rows, RUN_GROUPS, "truth", "prediction").select(
        *RUN_GROUPS, "tn", "fp", "fn", "tp", "precision", "recall", "f1")


def run_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted means,
    per classification run and split."""
    return M.classification_report(classified(scored_rows(spark, data_dir)), RUN_GROUPS, "truth", "prediction")


def run_binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the class-1 probabilities (clipped) per binary run and split."""
    rows = scored_rows(spark, data_dir).filter(
        (F.col("task") == "binary") & F.col("truth").isNotNull() & F.col("score").isNotNull()
        & ~F.isnan("score"))
    return M.binary_log_loss(rows, RUN_GROUPS, "truth", "score")


def run_softmax_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy of the raw class scores per multiclass run and split."""
    rows = scored_rows(spark, data_dir).filter(
        (F.col("task") == "multiclass") & F.col("truth").isNotNull() & F.col("logits").isNotNull())
    return M.softmax_log_loss(rows, RUN_GROUPS, "truth", "logits")


def _regression_rows(rows: DataFrame) -> DataFrame:
    return rows.filter((F.col("task") == "regression") & F.col("truth").isNotNull()
                       & F.col("score").isNotNull() & ~F.isnan("score"))


def run_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R^2 of the predicted scores per regression run and split."""
    return M.regression_metrics(_regression_rows(scored_rows(spark, data_dir)), RUN_GROUPS, "truth", "score")


def run_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth and prediction pairs of every regression row with the common axis range of its run and split."""
    return M.predicted_vs_actual(_regression_rows(scored_rows(spark, data_dir)), RUN_GROUPS, "truth", "score",
                                 "row_id")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked within their task by held-out accuracy (higher first) or MSE (lower first)."""
    rows = scored_rows(spark, data_dir).filter(F.col("split") == "test")
    acc = M.accuracy(classified(rows), ["task", "run_id"], "truth", "prediction").select(
        "task", "run_id", F.lit("accuracy").alias("metric_name"), F.col("accuracy").alias("metric_value"), "n")
    reg = M.regression_metrics(_regression_rows(rows), ["task", "run_id"], "truth", "score").select(
        "task", "run_id", F.lit("mse").alias("metric_name"), F.col("mse").alias("metric_value"), "n")
    board = acc.unionByName(reg)
    # One row per run: ranking them needs no distributed sort.
    key = F.when(F.col("metric_name") == "mse", F.col("metric_value")).otherwise(-F.col("metric_value"))
    w = Window.partitionBy("task").orderBy(key.asc_nulls_last(), F.col("run_id"))
    return board.withColumn("rank", F.row_number().over(w)).select(
        "task", "run_id", "metric_name", "metric_value", F.col("n").cast("long"), "rank")


def run_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every binary and multiclass row."""
    rows = scored_rows(spark, data_dir).filter(F.col("task").isin("binary", "multiclass"))
    score = F.nanvl("score", F.lit(None))
    probs = (F.when(F.col("task") == "binary",
                    F.when(score.isNotNull(), F.array(1 - score.cast("double"), score.cast("double"))))
             .otherwise(softmax("logits")))
    return rows.select("run_id", "split", "row_id", probs.alias("probs"))


def run_threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every binary row: 1 when its probability reaches 0.5, 0 below, null when missing."""
    rows = scored_rows(spark, data_dir).filter(F.col("task") == "binary")
    return rows.select("run_id", "split", "row_id", "truth",
                       threshold_label(F.nanvl("score", F.lit(None)), THRESHOLD).alias("prediction"))


def run_argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every multiclass row: the first largest raw score."""
    rows = scored_rows(spark, data_dir).filter(F.col("task") == "multiclass")
    return rows.select("run_id", "split", "row_id", "truth", argmax_index("logits").alias("prediction"))


def run_sample_predictions(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """First ``k`` distinct held-out multiclass rows of each run by row id, time and truth.

    ``dense_rank() <= k`` lets Spark cut each run to ``k`` keys on the map side before the
    shuffle; exact repeats share a rank and are then removed.
    """
    rows = scored_rows(spark, data_dir).filter(
        (F.col("task") == "multiclass") & (F.col("split") == "test") & F.col("logits").isNotNull())
    order = [F.col("row_id"), F.col("scored_at"), F.col("truth").asc_nulls_last(), F.col("score"),
             F.col("logits"), F.col("task"), F.col("split")]
    w = Window.partitionBy("run_id").orderBy(*order)
    first = rows.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= k).drop("_r").distinct()
    return first.select("run_id", "row_id", "truth", argmax_index("logits").alias("prediction"))


def _binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary rows with a truth and a score, repeated deliveries included."""
    return scored_rows(spark, data_dir).filter(
        (F.col("task") == "binary") & F.col("truth").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))


def run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted default probability against the observed default rate, in ten bins per run and split."""
    return M.calibration(_binary_scores(spark, data_dir).filter(F.col("score").between(0, 1)), RUN_GROUPS, "truth", "score")


def run_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each binary run separates defaulters from other clients, and the threshold that does it best."""
    return M.discrimination(_binary_scores(spark, data_dir).filter(F.col("truth").isin(0, 1)), RUN_GROUPS, "truth", "score")


def run_report_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's confusion matrix, class report and accuracy summary partitioned by run.

    Rewriting a run replaces only its partitions (dynamic partition overwrite). Returns the
    confusion matrix of the runs written by this call, whatever else the folder holds.
    """
    out = output_dir(spark, "run_reports", out_dir, data_dir)
    rows = scored_rows(spark, data_dir)
    preds = classified(rows)
    confusion = M.confusion_matrix(preds, RUN_GROUPS, "truth", "prediction", run_classes(rows), ["run_id"])
    report = M.report_from_pairs(confusion.filter(F.col("n") > 0), RUN_GROUPS)
    summary = M.accuracy(preds, RUN_GROUPS, "truth", "prediction")
    for name, table in (("confusion", confusion), ("report", report), ("summary", summary)):
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{out}/{name}"))
    written = rows.select(F.col("run_id").alias("_written")).distinct()
    stored_runs = spark.read.parquet(f"{out}/confusion")
    return stored_runs.join(written, F.col("run_id").eqNullSafe(F.col("_written")), "left_semi").select(
        *RUN_GROUPS, "label", "prediction", "n")


# DuckDB statements stating what several of these jobs return, over a view named scored_rows.
_PRED_SQL = """
  CASE WHEN task = 'binary' THEN CASE WHEN isnan(score) THEN NULL WHEN score >= 0.5 THEN 1 WHEN score < 0.5 THEN 0 END
       WHEN task = 'multiclass' THEN list_position(logits, list_max(logits)) - 1 END"""

RUN_ACCURACY_SQL = f"""
SELECT run_id, split, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(CASE WHEN CAST(truth AS INT) = prediction THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       sum(CASE WHEN CAST(truth AS INT) = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM (SELECT *, {_PRED_SQL} AS prediction FROM scored_rows
      WHERE task IN ('binary', 'multiclass') AND truth IS NOT NULL) t
WHERE prediction IS NOT NULL
GROUP BY run_id, split
"""

RUN_CALIBRATION_SQL = """
SELECT run_id, split, CAST(least(floor(10 * score), 9) AS INT) AS bin, CAST(count(*) AS BIGINT) AS n,
       avg(score) AS mean_score, avg(CASE WHEN truth = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM scored_rows
WHERE task = 'binary' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1
GROUP BY ALL
"""

RUN_DISCRIMINATION_SQL = """
WITH c AS (SELECT run_id, split, score, count(*) FILTER (WHERE truth = 1) AS pos, count(*) FILTER (WHERE truth = 0) AS neg
           FROM scored_rows
           WHERE task = 'binary' AND truth IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
s AS (SELECT *, sum(pos) OVER g AS n_pos, sum(neg) OVER g AS n_neg,
             sum(pos) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS pos_reach,
             sum(neg) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS neg_reach
      FROM c WINDOW g AS (PARTITION BY run_id, split))
SELECT run_id, split, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos * n_neg > 0 THEN sum(pos * (n_neg - neg_reach + neg / 2)) / (n_pos * n_neg) END AS auc,
       CASE WHEN n_pos * n_neg > 0 THEN max(pos_reach * n_neg - neg_reach * n_pos) / (n_pos * n_neg) END AS ks,
       CASE WHEN n_pos * n_neg > 0 THEN first(score ORDER BY pos_reach * n_neg - neg_reach * n_pos DESC, score DESC) END
         AS ks_threshold
FROM s GROUP BY run_id, split, n_pos, n_neg
"""

RUN_BINARY_LOG_LOSS_SQL = """
SELECT run_id, split, CAST(count(*) AS BIGINT) AS n,
       -avg(truth * ln(least(greatest(score, 1e-12), 1 - 1e-12))
            + (1 - truth) * ln(1 - least(greatest(score, 1e-12), 1 - 1e-12))) AS log_loss
FROM scored_rows
WHERE task = 'binary' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY run_id, split
"""

RUN_SOFTMAX_LOG_LOSS_SQL = """
SELECT run_id, split, CAST(count(*) AS BIGINT) AS n,
       avg(-ln(exp(CAST(logits[CAST(truth AS INT) + 1] AS DOUBLE) - m)
               / list_sum(list_transform(logits, lambda x: exp(CAST(x AS DOUBLE) - m))) + 1e-12)) AS log_loss
FROM (SELECT *, CAST(list_max(logits) AS DOUBLE) AS m FROM scored_rows
      WHERE task = 'multiclass' AND truth IS NOT NULL AND logits IS NOT NULL) t
GROUP BY run_id, split
"""

RUN_REGRESSION_METRICS_SQL = """
SELECT run_id, split, CAST(count(*) AS BIGINT) AS n,
       avg((score - truth) * (score - truth)) AS mse,
       sqrt(avg((score - truth) * (score - truth))) AS rmse,
       avg(abs(score - truth)) AS mae,
       CASE WHEN var_pop(truth) > 0 THEN 1 - avg((score - truth) * (score - truth)) / var_pop(truth) END AS r2
FROM scored_rows
WHERE task = 'regression' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY run_id, split
"""

RUN_PRECISION_RECALL_F1_SQL = """
WITH c AS (
  SELECT run_id, split,
         CAST(count(*) FILTER (WHERE truth = 0 AND score < 0.5) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE truth = 0 AND score >= 0.5) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE truth = 1 AND score < 0.5) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE truth = 1 AND score >= 0.5) AS BIGINT) AS tp
  FROM scored_rows
  WHERE task = 'binary' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
  GROUP BY run_id, split),
p AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT run_id, split, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM p
"""

RUN_THRESHOLD_PREDICTIONS_SQL = """
SELECT run_id, split, row_id, truth,
       CAST(CASE WHEN isnan(score) THEN NULL WHEN score >= 0.5 THEN 1 WHEN score < 0.5 THEN 0 END AS INT) AS prediction
FROM scored_rows WHERE task = 'binary'
"""

RUN_ARGMAX_PREDICTIONS_SQL = """
SELECT run_id, split, row_id, truth,
       CAST(list_position(logits, list_max(logits)) - 1 AS INT) AS prediction
FROM scored_rows WHERE task = 'multiclass'
"""

RUN_PREDICTED_VS_ACTUAL_SQL = """
WITH r AS (SELECT * FROM scored_rows
           WHERE task = 'regression' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
SELECT run_id, split, row_id, truth, score AS prediction,
       least(min(truth) OVER g, min(score) OVER g) AS lo,
       greatest(max(truth) OVER g, max(score) OVER g) AS hi
FROM r WINDOW g AS (PARTITION BY run_id, split)
"""

RUN_CONFUSION_SQL = f"""
WITH p AS (SELECT *, {_PRED_SQL} AS prediction FROM scored_rows
           WHERE task IN ('binary', 'multiclass') AND truth IS NOT NULL),
k AS (SELECT run_id, max(CASE WHEN task = 'binary' THEN 2 ELSE len(logits) END) AS n_classes
      FROM scored_rows WHERE task IN ('binary', 'multiclass') GROUP BY run_id),
g AS (SELECT DISTINCT run_id, split FROM p WHERE prediction IS NOT NULL),
grid AS (SELECT g.run_id, g.split, CAST(a.l AS INT) AS label, CAST(b.q AS INT) AS prediction
         FROM g JOIN k USING (run_id), range(0, 64) a(l), range(0, 64) b(q)
         WHERE a.l < k.n_classes AND b.q < k.n_classes),
c AS (SELECT run_id, split, CAST(truth AS INT) AS label, prediction, count(*) AS n
      FROM p WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT grid.run_id, grid.split, grid.label, grid.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c USING (run_id, split, label, prediction)
"""

RUN_CLASS_REPORT_SQL = f"""
WITH p AS (SELECT *, {_PRED_SQL} AS prediction FROM scored_rows
           WHERE task IN ('binary', 'multiclass') AND truth IS NOT NULL),
pairs AS (SELECT run_id, split, CAST(truth AS INT) AS label, prediction, count(*) AS n
          FROM p WHERE prediction IS NOT NULL GROUP BY ALL),
t AS (SELECT run_id, split, label AS cls, sum(n) AS support,
             sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp FROM pairs GROUP BY ALL),
q AS (SELECT run_id, split, prediction AS cls, sum(n) AS predicted FROM pairs GROUP BY ALL),
per AS (SELECT coalesce(t.run_id, q.run_id) AS run_id, coalesce(t.split, q.split) AS split,
               coalesce(t.cls, q.cls) AS cls, coalesce(support, 0) AS support, coalesce(tp, 0) AS tp,
               coalesce(predicted, 0) AS predicted
        FROM t FULL JOIN q ON t.run_id = q.run_id AND t.split = q.split AND t.cls = q.cls),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
                CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT run_id, split, sum(n) AS total, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct
        FROM pairs GROUP BY ALL)
SELECT run_id, split, CAST(cls AS VARCHAR) AS row_label, precision, recall, f1, CAST(support AS BIGINT) AS support
FROM f
UNION ALL
SELECT run_id, split, 'accuracy', NULL, NULL, correct / total, CAST(total AS BIGINT) FROM tot
UNION ALL
SELECT f.run_id, f.split, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(any_value(total) AS BIGINT)
FROM f JOIN tot USING (run_id, split) GROUP BY f.run_id, f.split
UNION ALL
SELECT f.run_id, f.split, 'weighted avg', sum(precision * support) / any_value(total),
       sum(recall * support) / any_value(total), sum(f1 * support) / any_value(total), CAST(any_value(total) AS BIGINT)
FROM f JOIN tot USING (run_id, split) GROUP BY f.run_id, f.split
"""

RUN_LEADERBOARD_SQL = f"""
WITH p AS (SELECT *, {_PRED_SQL} AS prediction FROM scored_rows WHERE split = 'test'),
acc AS (SELECT task, run_id, 'accuracy' AS metric_name,
               sum(CASE WHEN CAST(truth AS INT) = prediction THEN 1 ELSE 0 END) / count(*) AS metric_value,
               count(*) AS n
        FROM p WHERE task IN ('binary', 'multiclass') AND truth IS NOT NULL AND prediction IS NOT NULL
        GROUP BY ALL),
reg AS (SELECT task, run_id, 'mse' AS metric_name, avg((score - truth) * (score - truth)) AS metric_value,
               count(*) AS n
        FROM p WHERE task = 'regression' AND truth IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
        GROUP BY ALL),
b AS (SELECT * FROM acc UNION ALL SELECT * FROM reg)
SELECT task, run_id, metric_name, metric_value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY task ORDER BY
            CASE WHEN metric_name = 'mse' THEN metric_value ELSE -metric_value END, run_id) AS INT) AS rank
FROM b
"""

RUN_SAMPLE_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_rows
           WHERE task = 'multiclass' AND split = 'test' AND logits IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_id NULLS FIRST, scored_at NULLS FIRST,
                                   truth NULLS LAST, score NULLS FIRST, logits NULLS FIRST, task, split) AS k
      FROM d)
SELECT run_id, row_id, truth, CAST(list_position(logits, list_max(logits)) - 1 AS INT) AS prediction
FROM r WHERE k <= 16
"""

RUN_PROBABILITIES_SQL = """
SELECT run_id, split, row_id,
       CASE WHEN task = 'binary' THEN
              CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE [1 - score, score] END
            ELSE list_transform(logits, lambda z: exp(CAST(z AS DOUBLE) - CAST(list_max(logits) AS DOUBLE))
                 / list_sum(list_transform(logits, lambda y: exp(CAST(y AS DOUBLE) - CAST(list_max(logits) AS DOUBLE)))))
       END AS probs
FROM scored_rows WHERE task IN ('binary', 'multiclass')
"""
