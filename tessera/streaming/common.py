"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` whose names match ``pattern``: single files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to process everything that has arrived, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception:  # nothing written there yet
        return None
