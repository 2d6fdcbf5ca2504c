"""Wine laboratory files: two tables (red, white), one row per line, typed measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import nan_to_null
from tessera.operators.ranking import global_rank

# The eleven laboratory measurements, in file order.
WINE_MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
# Colour codes: the file a row came from, later used as a feature.
RED, WHITE = 0, 1
WINE_COLUMNS = ["color", "line_no", *WINE_MEASUREMENTS, "quality"]


def tag_source(df: DataFrame, name: str, code: int) -> DataFrame:
    """Add a constant integer column naming the row's origin."""
    return df.withColumn(name, F.lit(code).cast("int"))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("color").cast("int").alias("color"),
        F.col("line_no").cast("long").alias("line_no"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in WINE_MEASUREMENTS],
        F.col("quality").cast("int").alias("quality"),
    )


def typed_wine(df: DataFrame, code: int) -> DataFrame:
    """One file's rows, tagged with its colour code and typed."""
    return _typed(tag_source(df, "color", code))


def union_wine(red: DataFrame, white: DataFrame) -> DataFrame:
    """Tag both tables with their colour and append them by column name, duplicates kept."""
    both = tag_source(red, "color", RED).unionByName(
        tag_source(white, "color", WHITE), allowMissingColumns=True)
    return _typed(both)


def with_row_order(wine: DataFrame) -> DataFrame:
    """Number rows from 1: red rows by ``line_no``, then white rows by ``line_no``."""
    return global_rank(wine, ["color", "line_no"], rank_col="row_order")


def read_wine(spark: SparkSession, red_path: str, white_path: str) -> DataFrame:
    """Both files as one typed table with ``color`` and ``row_order``; nothing dropped."""
    return with_row_order(union_wine(spark.read.parquet(red_path), spark.read.parquet(white_path)))


def wine_ingest(spark: SparkSession, red_path: str, white_path: str, table_path: str) -> DataFrame:
    """Write the combined, ordered wine table to ``table_path`` (a rerun replaces it) and read it back."""
    wine = read_wine(spark, red_path, white_path).select(*WINE_COLUMNS, "row_order")
    wine.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
