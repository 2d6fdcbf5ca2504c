"""Upsert of arriving wine lines into a table of distinct samples with their copy counts.

Each merge writes a new version of the sample table (``v=<batch>``) from the previous version
and the batch; a ledger of merged ``(color, line_no)`` keys makes a batch merged twice count
once. Versions are immutable once written, so readers always see a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.wine import WINE_MEASUREMENTS
from tessera.streaming.common import file_stream, read_if_exists, run_until_caught_up

SAMPLE_KEYS = ["color", *WINE_MEASUREMENTS, "quality"]


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    table = read_if_exists(spark, path)
    if table is None:
        return None
    versions = table.select("v").distinct()
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    top = versions.agg(F.max("v")).first()[0]
    return None if top is None else table.filter(F.col("v") == top).drop("v")


def merge_batch(spark: SparkSession, rows: DataFrame, batch_id: int, out: str) -> None:
    """Merge typed wine rows (``color``, ``line_no``, measurements, quality) as batch ``batch_id``."""
    ledger_path, table_path = f"{out}/ledger", f"{out}/samples"
    ledger = read_if_exists(spark, ledger_path)
    fresh = rows.dropDuplicates(["color", "line_no"])
    if ledger is not None:
        fresh = fresh.join(ledger.filter(F.col("batch") != batch_id).select("color", "line_no"),
                           ["color", "line_no"], "left_anti")
    fresh = fresh.cache()
    fresh.select("color", "line_no").write.mode("overwrite").parquet(f"{ledger_path}/batch={batch_id}")
    incoming = fresh.groupBy(*SAMPLE_KEYS).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
    previous = _latest_version(spark, table_path, before=batch_id)
    if previous is None:
        merged = incoming
    else:
        cond = [previous[k].eqNullSafe(incoming[k]) for k in SAMPLE_KEYS]
        joined = previous.alias("p").join(incoming.alias("i"), cond, "full")
        merged = joined.select(
            *[F.coalesce(F.col(f"p.{k}"), F.col(f"i.{k}")).alias(k) for k in SAMPLE_KEYS],
            F.least(F.col("p.line_no"), F.col("i.line_no")).alias("line_no"),
            (F.coalesce(F.col("p.copies"), F.lit(0)) + F.coalesce(F.col("i.copies"), F.lit(0))).alias("copies"))
    merged.write.mode("overwrite").parquet(f"{table_path}/v={batch_id}")
    fresh.unpersist()


def current_samples(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest_version(spark, f"{out}/samples")
    return latest.select("color", "line_no", *WINE_MEASUREMENTS, "quality", F.col("copies").cast("long"))


def stream_wine_merge(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                      pattern: str = "wine_*.parquet", max_files: int | None = None) -> DataFrame:
    """Merge every landed wine table; the colour comes from the name of its file or folder (``wine_red...``
    is 0, ``wine_white...`` is 1). Every batch rewrites the sample table, so one batch takes all that has
    landed unless ``max_files`` bounds it. Returns the distinct-sample table."""
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    stream = file_stream(spark, landing_dir, pattern, schema, max_files)
    name = F.regexp_extract("_metadata.file_path", "^.*/wine_(red|white)", 1)
    code = F.when(name == "white", 1).when(name == "red", 0)
    tagged = stream.withColumn("color", code)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, typed_rows(batch), batch_id, out)

    query = (tagged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return current_samples(spark, out)


def typed_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("color").cast("int"), F.col("line_no").cast("long"),
                     *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in WINE_MEASUREMENTS],
                     F.col("quality").cast("int"))
