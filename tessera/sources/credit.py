"""Credit-card default exports read as text: every cell a string, header rows repeated per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_number
from tessera.operators.ranking import stored_order_rank

# Canonical names of the export's positional columns X1..X23 and Y.
CREDIT_FEATURES = [
    "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE",
    "PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6",
    "BILL_AMT1", "BILL_AMT2", "BILL_AMT3", "BILL_AMT4", "BILL_AMT5", "BILL_AMT6",
    "PAY_AMT1", "PAY_AMT2", "PAY_AMT3", "PAY_AMT4", "PAY_AMT5", "PAY_AMT6",
]
CREDIT_TARGET = "DEFAULT_NEXT_MONTH"
CREDIT_COLUMNS = [*CREDIT_FEATURES, CREDIT_TARGET]
CREDIT_RENAMES = {
    **{f"X{i + 1}": name for i, name in enumerate(CREDIT_FEATURES)},
    "Y": CREDIT_TARGET,
    "default payment next month": CREDIT_TARGET,
}
# Lower-cased cells that mark a repeated header row.
HEADER_MARKERS = ("limit_bal", "default payment next month")


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns with a blank name, a name starting with 'Unnamed', or Spark's ``_c<N>`` stand-in."""
    keep = [c for c in df.columns
            if c.strip() and not c.startswith("Unnamed") and not (c.startswith("_c") and c[2:].isdigit())]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def is_header_row(columns: list[str]) -> Column:
    """True when some cell, lower-cased, equals a header marker; never null."""
    cells = F.array(*[F.lower(F.col(f"`{c}`").cast("string")) for c in columns])
    return F.exists(cells, lambda x: F.coalesce(x.isin(*HEADER_MARKERS), F.lit(False)))


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Drop every row that repeats the header (one per exported file)."""
    return df.filter(~is_header_row(df.columns))


def rename_columns(df: DataFrame, mapping: dict[str, str] = CREDIT_RENAMES) -> DataFrame:
    """Rename known columns to canonical names; absent keys are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the given text columns as doubles; unparseable cells become null."""
    return df.select(*[parse_number(F.col(f"`{c}`")).alias(c) if c in columns else F.col(f"`{c}`")
                       for c in df.columns])


def with_stored_order(raw: DataFrame) -> DataFrame:
    """Attach the stored position of each row: file path, then row index within the file."""
    return raw.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row", F.col("_metadata.row_index"))


def parse_cells(raw: DataFrame) -> DataFrame:
    """Canonical numeric columns of the kept rows, with their stored positions ``_file``, ``_row``
    when the input carries them. Row order plays no part here."""
    positions = [c for c in ("_file", "_row") if c in raw.columns]
    cells = drop_unnamed_columns(raw.drop(*positions))
    kept = raw.select(*[F.col(f"`{c}`") for c in cells.columns], *positions)
    kept = kept.filter(~is_header_row(cells.columns))
    kept = rename_columns(kept)
    missing = [c for c in CREDIT_COLUMNS if c not in kept.columns]
    if missing:
        raise ValueError(f"credit export lacks columns {missing}")
    return kept.select(*positions, *[parse_number(F.col(c)).alias(c) for c in CREDIT_COLUMNS])


def parse_credit(raw: DataFrame) -> DataFrame:
    """Raw export rows (with ``_file``/``_row`` positions) to the canonical numeric table.

    Drops the blank-named ID column and header rows, renames, parses every cell, and numbers the
    kept rows from 1 in stored order as ``source_order``.
    """
    ordered = stored_order_rank(parse_cells(raw), "_file", "_row", rank_col="source_order")
    return ordered.select("source_order", *CREDIT_COLUMNS)


def read_credit(spark: SparkSession, raw_path: str) -> DataFrame:
    """Parsed credit table of a stored export, with ``source_order``."""
    return parse_credit(with_stored_order(spark.read.parquet(raw_path)))


def credit_ingest(spark: SparkSession, raw_path: str, table_path: str) -> DataFrame:
    """Write the parsed credit table to ``table_path`` (a rerun replaces it) and read it back."""
    read_credit(spark, raw_path).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
