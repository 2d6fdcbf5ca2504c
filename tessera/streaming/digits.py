"""Continuous ingest of IDX digit files: each arriving shard becomes image rows exactly once.

Files land in any order. Each micro-batch decodes only paths never seen before into a landed
table (partitioned by batch), then settles every shard whose two files have both landed: good
shards are appended to the image table, bad ones to the quarantine. A shard still waiting for
its partner is held. All writes of batch ``b`` go to folders named for ``b`` and overwrite them,
so a batch replayed after a restart rewrites rather than repeats its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.digits import assemble_shards, decode_idx_files
from tessera.streaming.common import file_stream, read_if_exists, run_until_caught_up


def _other_batches(df: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if df is None else df.filter(F.col("batch") != batch_id)


def settle_batch(spark: SparkSession, files: DataFrame, batch_id: int, out: str) -> None:
    """Process one micro-batch of file rows ``(path, content, ...)`` into the tables under ``out``.

    Only shards that receive a file in this batch can become complete, so only their rows are
    read back: the per-file status rows (one per file) name the landed batches holding them.
    """
    landed_path, images_path, quarantine_path = f"{out}/landed", f"{out}/images", f"{out}/quarantine"
    earlier = _other_batches(read_if_exists(spark, landed_path), batch_id)
    new = files.dropDuplicates(["path"])
    if earlier is not None:
        seen = earlier.filter(F.col("row_kind") == "file").select("path")
        new = new.join(seen, "path", "left_anti")
    decode_idx_files(new).write.mode("overwrite").parquet(f"{landed_path}/batch={batch_id}")
    landed = spark.read.parquet(landed_path)
    status = landed.filter(F.col("row_kind") == "file").select("batch", "shard")
    touched = status.filter(F.col("batch") == batch_id).select("shard").distinct()
    if touched.isEmpty():
        return
    # Batches that hold a file of a touched shard: only their folders are read.
    batches = status.join(touched, "shard", "left_semi").select("batch").distinct()
    # Files whose names name no shard are settled (quarantined) in the batch that brought them.
    pending = landed.join(batches, "batch", "left_semi").join(touched, "shard", "left_semi").unionByName(
        landed.filter((F.col("batch") == batch_id) & F.col("shard").isNull()))
    for path in (images_path, quarantine_path):
        prior = _other_batches(read_if_exists(spark, path), batch_id)
        if prior is not None:
            pending = pending.join(prior.select("shard").distinct(), "shard", "left_anti")
    table, quarantine = assemble_shards(pending.drop("batch"), hold_incomplete=True)
    table.write.mode("overwrite").parquet(f"{images_path}/batch={batch_id}")
    quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")


def stream_idx_ingest(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                      pattern: str = "digit_files*.parquet", max_files: int | None = None) -> DataFrame:
    """Ingest every landed file listing; returns the image table as it stands."""
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    stream = file_stream(spark, landing_dir, pattern, schema, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        settle_batch(spark, batch, batch_id, out)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    images = read_if_exists(spark, f"{out}/images")
    schema_out = "shard string, position int, label int, height int, width int, pixels array<smallint>"
    if images is None:
        return spark.createDataFrame([], schema_out)
    return images.select("shard", "position", "label", "height", "width", "pixels")
