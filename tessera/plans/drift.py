"""Follow model runs day by day: held-out quality, and how far predictions move from those on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.functions.labels import argmax_index, threshold_label
from tessera.operators.ranking import sums_before
from tessera.plans.runs import THRESHOLD, scored_rows
from tessera.session import stored

RUN = ["run_id", "task"]


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, task and UTC day with held-out rows: ``n``, ``quality`` and ``shift``."""
    return drift_by_day(scored_rows(spark, data_dir))


def drift_by_day(rows: DataFrame) -> DataFrame:
    """Daily quality of held-out predictions and their distance from the run's training predictions.

    A row's value is its score, or the predicted class of a multiclass run; rows without one are left
    out, and equal rows count once. ``quality`` is the accuracy of classifiers and the mean squared error
    of regressions, null on days without a known truth. ``shift`` is half the sum of the differences in
    class shares for multiclass runs, else the largest difference between the two cumulative
    distributions (Kolmogorov-Smirnov); null when the run has no training rows.
    """
    multiclass = F.col("task") == "multiclass"
    value = F.when(multiclass, argmax_index("logits").cast("double")).when(
        F.col("task").isin("binary", "regression"), F.nanvl("score", F.lit(None)))
    score = F.col("value")
    outcome = (F.when(F.col("task") == "regression", (score - F.col("truth")) ** 2)
               .when(multiclass, (score == F.col("truth")).cast("double"))
               .otherwise((threshold_label(score, THRESHOLD) == F.col("truth")).cast("double")))
    valued = rows.filter(F.col("split").isin("train", "test")).distinct().withColumn("value", value).filter(
        score.isNotNull())
    # Rows with the same value are combined first, so later steps see distinct values only.
    cells = stored(valued.groupBy(
        *RUN, F.when(F.col("split") == "test", utc_day("scored_at")).alias("day"), "value").agg(
        F.count(F.lit(1)).alias("n"), F.count("truth").alias("known"), F.sum(outcome).alias("outcome")), "drift")
    held_out = cells.filter(F.col("day").isNotNull())
    days = held_out.groupBy(*RUN, "day").agg(
        F.sum("n").alias("n"), F.when(F.sum("known") > 0, F.sum("outcome") / F.sum("known")).alias("quality"))
    trained = cells.filter(F.col("day").isNull()).groupBy(*RUN).agg(F.sum("n").alias("n_train"))
    return days.join(_shifts(cells, held_out, days, trained), [*RUN, "day"], "left").select(
        *RUN, "day", "n", "quality", "shift")


def _shifts(cells: DataFrame, held_out: DataFrame, days: DataFrame, trained: DataFrame) -> DataFrame:
    """Distance of each day's values from the run's training values.

    Both distances are found at the day's own values: between two of them the day's cumulative share stands
    still while that of training only grows, and the surplus of shares equals their deficit.
    """
    training = cells.groupBy(*RUN, "value").agg(
        F.sum(F.when(F.col("day").isNull(), F.col("n")).otherwise(0)).alias("train"))
    training = sums_before(training, RUN, "value", ["train"])
    daily = sums_before(held_out.select(*RUN, "day", "value", F.col("n").alias("here")), [*RUN, "day"], "value", ["here"])
    points = daily.join(training, [*RUN, "value"]).join(trained, RUN).join(
        days.select(*RUN, "day", F.col("n").alias("n_day")), [*RUN, "day"])
    here, train = F.col("here") / F.col("n_day"), F.col("train") / F.col("n_train")
    below = F.abs(F.col("here_before") / F.col("n_day") - F.col("train_before") / F.col("n_train"))
    upto = F.abs((F.col("here_before") + F.col("here")) / F.col("n_day")
                 - (F.col("train_before") + F.col("train")) / F.col("n_train"))
    return points.groupBy(*RUN, "day").agg(
        F.when(F.col("task") == "multiclass", F.sum(F.greatest(here - train, F.lit(0.0))))
        .otherwise(F.max(F.greatest(below, upto))).alias("shift"))


# DuckDB statement of the same figures, over a view named scored_rows.
RUN_DRIFT_SQL = """
WITH v AS (
  SELECT *, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN task = 'multiclass' THEN CAST(list_position(logits, list_max(logits)) - 1 AS DOUBLE)
              WHEN NOT isnan(score) THEN score END AS value
  FROM (SELECT DISTINCT * FROM scored_rows)),
r AS (SELECT * FROM v WHERE value IS NOT NULL AND split IN ('train', 'test')),
d AS (SELECT run_id, task, day, count(*) AS n,
             avg(CASE WHEN truth IS NULL THEN NULL WHEN task = 'regression' THEN (score - truth) ** 2
                      WHEN task = 'binary' THEN CAST((score >= 0.5) = (truth = 1) AS INT)
                      ELSE CAST(value = truth AS INT) END) AS quality
      FROM r WHERE split = 'test' GROUP BY run_id, task, day),
t AS (SELECT run_id, task, count(*) AS n_train FROM r WHERE split = 'train' GROUP BY ALL),
p AS (SELECT DISTINCT run_id, task, value FROM r),
c AS (SELECT d.run_id, d.task, d.day, p.value,
             (SELECT count(*) FROM r WHERE r.run_id = d.run_id AND r.task = d.task AND split = 'test' AND r.day = d.day
                AND CASE WHEN d.task = 'multiclass' THEN r.value = p.value ELSE r.value <= p.value END) / d.n AS here,
             (SELECT count(*) FROM r WHERE r.run_id = d.run_id AND r.task = d.task AND split = 'train'
                AND CASE WHEN d.task = 'multiclass' THEN r.value = p.value ELSE r.value <= p.value END) / t.n_train AS train
      FROM d JOIN t ON t.run_id = d.run_id AND t.task = d.task JOIN p ON p.run_id = d.run_id AND p.task = d.task),
s AS (SELECT run_id, task, day,
             CASE WHEN task = 'multiclass' THEN sum(abs(here - train)) / 2 ELSE max(abs(here - train)) END AS shift
      FROM c GROUP BY run_id, task, day)
SELECT d.run_id, d.task, d.day, CAST(d.n AS BIGINT) AS n, d.quality, s.shift
FROM d LEFT JOIN s ON s.run_id = d.run_id AND s.task = d.task AND s.day = d.day
"""
