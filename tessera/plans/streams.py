"""Streaming jobs over a landing folder of Parquet files (here the input tables' own folder).

Each call uses fresh output and checkpoint folders under the session's shared root unless
given ``out_dir``; calling again with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_dir
from tessera.sources.models import load_models
from tessera.sources.wine import typed_wine
from tessera.streaming import credit as sc
from tessera.streaming import digits as sd
from tessera.streaming import runs as sr
from tessera.streaming import wine as sw


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or scratch_dir(spark, job)


def credit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed credit export files into the canonical numeric table, exactly once."""
    out = _folders(spark, "stream_credit_ingest", out_dir)
    return sc.stream_credit_ingest(spark, data_dir, f"{out}/credit", f"{out}/checkpoint")


def credit_scores_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default probability of every landed client row under each saved binary network, exactly once."""
    out = _folders(spark, "stream_credit_scoring", out_dir)
    tensors = spark.read.parquet(f"{data_dir.rstrip('/')}/model_tensors.parquet")
    return sc.stream_credit_scores(spark, data_dir, load_models(tensors, ["mlp_binary"]), f"{out}/scores",
                                   f"{out}/checkpoint")


def run_metrics_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running accuracy or MSE per model run and split over streamed prediction rows."""
    out = _folders(spark, "stream_run_metrics", out_dir)
    return sr.stream_run_metrics(spark, data_dir, f"{out}/metrics", f"{out}/checkpoint")


def daily_volume_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction rows per run and UTC day of scoring, late rows counted in their own day."""
    out = _folders(spark, "stream_daily_run_volume", out_dir)
    return sr.stream_daily_run_volume(spark, data_dir, f"{out}/volume", f"{out}/checkpoint")


def idx_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Image rows of every complete, readable IDX shard among the landed files, exactly once."""
    out = _folders(spark, "stream_idx_ingest", out_dir)
    return sd.stream_idx_ingest(spark, data_dir, f"{out}/tables", f"{out}/checkpoint")


def wine_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge both wine files as they land, then deliver the red file once more: the ledger
    makes the repeated delivery count once."""
    out = _folders(spark, "wine_dedup_merge", out_dir)
    sw.stream_wine_merge(spark, data_dir, f"{out}/tables", f"{out}/checkpoint")
    red = typed_wine(spark.read.parquet(f"{data_dir.rstrip('/')}/wine_red.parquet"), 0)
    sw.merge_batch(spark, sw.typed_rows(red), 1_000_000, f"{out}/tables")
    return sw.current_samples(spark, f"{out}/tables")



