"""Jobs that span data sets: table shapes, target entropies, and the model store round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profile import table_shape
from tessera.plans import credit, wine
from tessera.session import output_dir
from tessera.sources.models import read_store, save_models

INPUT_TABLES = ["wine_red", "wine_white", "credit_raw", "digit_images", "digit_files", "scored_rows",
                "model_tensors", "tree_nodes"]


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and top-level columns of every input table."""
    base = data_dir.rstrip("/")
    return table_shape(spark, {t: spark.read.parquet(f"{base}/{t}.parquet") for t in INPUT_TABLES})


def target_entropies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the wine quality class and of the credit default flag."""
    return wine.class_entropy(spark, data_dir).unionByName(credit.default_entropy(spark, data_dir))


def model_store_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every model's tensors partitioned by model, then read the store back unchanged."""
    store = f"{output_dir(spark, 'model_store', out_dir, data_dir)}/models"
    tensors = spark.read.parquet(f"{data_dir.rstrip('/')}/model_tensors.parquet")
    save_models(tensors, store)
    written = tensors.select(F.col("model_id").alias("_written")).distinct()
    return read_store(spark, store).join(written, F.col("model_id").eqNullSafe(F.col("_written")), "left_semi")


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INT) AS n_columns FROM {t}" for t in INPUT_TABLES)

TARGET_ENTROPY_SQL = "SELECT * FROM (" + wine.CLASS_ENTROPY_SQL + ") UNION ALL SELECT * FROM (" + \
    credit.DEFAULT_ENTROPY_SQL + ")"
