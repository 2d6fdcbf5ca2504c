"""Continuous parsing of credit export rows into the canonical numeric table, and scoring of their clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_number
from tessera.operators.scoring import score_mlp
from tessera.plans.credit import (
    EDUCATION_CODES,
    EDUCATION_OTHER,
    MARRIAGE_CODES,
    MARRIAGE_OTHER,
    SEX_CODES,
)
from tessera.sources.credit import (
    CREDIT_COLUMNS,
    CREDIT_FEATURES,
    drop_unnamed_columns,
    is_header_row,
    rename_columns,
)
from tessera.sources.models import SavedModel
from tessera.streaming.common import file_stream, run_until_caught_up


def parse_stream(raw: DataFrame) -> DataFrame:
    """Stateless per-row parsing: drop the blank-named ID column and header rows, rename, parse."""
    cells = drop_unnamed_columns(raw)
    kept = cells.filter(~is_header_row(cells.columns))
    kept = rename_columns(kept)
    return kept.select(*[parse_number(F.col(c)).alias(c) for c in CREDIT_COLUMNS])


def stream_credit_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                         pattern: str = "credit_raw*.parquet") -> DataFrame:
    """Parse every credit export file that has landed, appending to ``table_path`` exactly once.

    The file sink and its checkpoint record which files and batches are done, so a restart
    neither loses nor repeats rows. Returns the table as it stands.
    """
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    parsed = parse_stream(file_stream(spark, landing_dir, pattern, schema))
    query = (parsed.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(table_path)


def client_features(raw: DataFrame, id_col: str = "_c0") -> DataFrame:
    """``client_id`` and the features of every client row, whether or not its outcome is known.

    Undefined education and marriage codes become the code for others. An undefined sex becomes null,
    because the most frequent value of a stream is never final.
    """
    clients = raw.filter(~is_header_row(drop_unnamed_columns(raw).columns)).withColumnRenamed(id_col, "client_id")
    parsed = rename_columns(clients).select("client_id", *[parse_number(F.col(c)).alias(c) for c in CREDIT_FEATURES])

    def defined(column: str, codes: tuple[float, ...], other: float | None) -> F.Column:
        value = F.col(column)
        return F.when(value.isNull() | value.isin(*codes), value).otherwise(F.lit(other))

    return parsed.withColumns({
        "SEX": defined("SEX", SEX_CODES, None),
        "EDUCATION": defined("EDUCATION", EDUCATION_CODES, EDUCATION_OTHER),
        "MARRIAGE": defined("MARRIAGE", MARRIAGE_CODES, MARRIAGE_OTHER)})


def stream_credit_scores(spark: SparkSession, landing_dir: str, models: dict[str, SavedModel], table_path: str,
                         checkpoint: str, pattern: str = "credit_raw*.parquet") -> DataFrame:
    """Score every client row that has landed with each model, appending to ``table_path`` exactly once.

    ``probability`` and ``prediction`` are null where a feature of the model is. Returns the table as it stands.
    """
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{pattern}").schema
    clients = client_features(file_stream(spark, landing_dir, pattern, schema))
    scores = score_mlp(clients, models, ["client_id"])
    query = (scores.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(scores.schema).parquet(table_path)
