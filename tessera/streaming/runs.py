"""Running figures over streamed prediction rows: quality per run and split, volume per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.plans.runs import with_prediction
from tessera.streaming.common import file_stream, run_until_caught_up


def _complete_table(agg: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep ``table_path`` equal to the full aggregate after every batch.

    The aggregation state lives in the checkpoint; each batch rewrites the (small) result table,
    so replaying a batch rewrites the same figures instead of adding them twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)


def run_metric_sums(rows: DataFrame) -> DataFrame:
    """Per run and split: rows, labelled rows, and the sums behind accuracy and MSE."""
    r = with_prediction(rows)
    labelled = F.col("truth").isNotNull()
    classified = labelled & F.col("prediction").isNotNull() & F.col("task").isin("binary", "multiclass")
    score = F.nanvl("score", F.lit(None))
    regressed = labelled & score.isNotNull() & (F.col("task") == "regression")
    return r.groupBy("run_id", "split").agg(
        F.first("task").alias("task"), F.count(F.lit(1)).alias("n_rows"), F.count_if(labelled).alias("n_labelled"),
        F.count_if(classified).alias("n_classified"),
        F.count_if(classified & (F.col("prediction") == F.col("truth"))).alias("n_correct"),
        F.count_if(regressed).alias("n_scored"),
        F.sum(F.when(regressed, (score - F.col("truth")) ** 2)).alias("sse"))


def finish_run_metrics(sums: DataFrame) -> DataFrame:
    return sums.select(
        "run_id", "split", "task", F.col("n_rows").cast("long"), F.col("n_labelled").cast("long"),
        F.when(F.col("task").isin("binary", "multiclass") & (F.col("n_classified") > 0),
               F.col("n_correct") / F.col("n_classified")).alias("accuracy"),
        F.when((F.col("task") == "regression") & (F.col("n_scored") > 0),
               F.col("sse") / F.col("n_scored")).alias("mse"))


def stream_run_metrics(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                       pattern: str = "scored_rows*.parquet") -> DataFrame:
    """Running accuracy (classification) or MSE (regression) per run and split."""
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    _complete_table(run_metric_sums(file_stream(spark, landing_dir, pattern, schema)), table_path, checkpoint)
    return finish_run_metrics(spark.read.parquet(table_path))


def daily_volume(rows: DataFrame) -> DataFrame:
    """Rows per run and UTC day of scoring; a late row counts in the day it was scored."""
    return rows.groupBy("run_id", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("truth").isNotNull()).alias("n_labelled"),
        F.max("scored_at").alias("last_scored_at"))


def stream_daily_run_volume(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                            pattern: str = "scored_rows*.parquet") -> DataFrame:
    """Prediction rows, labelled rows and latest scoring time per run and UTC day."""
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    _complete_table(daily_volume(file_stream(spark, landing_dir, pattern, schema)), table_path, checkpoint)
    return spark.read.parquet(table_path).select(
        "run_id", "day", F.col("n_rows").cast("long"), F.col("n_labelled").cast("long"), "last_scored_at")
