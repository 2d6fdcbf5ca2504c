"""Delimited text files (';' or ',' separated, with a header) read in a stable row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import stored_order_rank


_FORMAT = {"quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}
# Spark's reader takes any cell equal to its null value for null, a quoted empty one too. With a character
# that no export holds (private use), only an empty cell without quotes is null.
_READ = _FORMAT | {"nullValue": "\ue000", "emptyValue": ""}
_WRITE = _FORMAT | {"nullValue": "", "emptyValue": '""'}


def write_delimited(df: DataFrame, path: str, order_cols: Sequence[str], sep: str = ",") -> None:
    """Write rows as delimited text with a header, in the order of ``order_cols``, which are not written.

    The files' names sort in row order, and :func:`read_delimited` gives every cell back as it was: nulls
    are empty cells, and quotes, separators, line breaks and outer spaces stay inside quotes.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).drop(*order_cols)
    ordered.write.options(**_WRITE, header=True, sep=sep).csv(path)


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", header: bool = True,
                   infer_types: bool = True, schema: str | None = None, order_col: str = "row_id",
                   line_breaks: bool = False) -> DataFrame:
    """Read delimited files and number their rows from 1 in stored order as ``order_col``.

    Stored order is file path, then the byte offset of the split, then the position inside the
    split, so the numbering does not depend on how Spark partitions the scan; it is computed from
    a small table of scan segments, without a shuffle. Blank header names
    come back as ``_c<N>``; with ``infer_types=False`` every cell stays a string (as for exports
    whose cells must be parsed strictly).

    Quotes inside a quoted cell are doubled, and a backslash is a character like any other. With
    ``line_breaks``, quoted cells may hold line breaks; a file is then read by one task, so a large
    export should come as several files. An empty cell is null, a quoted empty one is ''.
    """
    reader = spark.read.options(**_READ, header=header, sep=sep, multiLine=line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_types)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    positioned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.file_block_start").alias("_block"))
    return stored_order_rank(positioned, "_file", "_block", rank_col=order_col).drop("_file", "_block")
