"""Row cleaning: duplicates, missing cells and invalid category codes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.profile import mode_table


def drop_duplicate_rows(df: DataFrame, compare_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of every group equal in ``compare_cols``.

    Nulls compare equal. Columns outside ``compare_cols`` come from the kept row. Grouping uses
    partial aggregation, so a value repeated in a third of the rows is combined before the shuffle.
    """
    others = [c for c in df.columns if c not in compare_cols and c != order_col]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first")
    kept = df.groupBy(*compare_cols).agg(first)
    return kept.select(*compare_cols, "_first.*").select(*df.columns)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which none of ``columns`` is null (or NaN)."""
    return df.na.drop("any", subset=list(columns))


def fold_invalid_codes(df: DataFrame, column: str, allowed: Iterable[float], fallback: float) -> DataFrame:
    """Values outside ``allowed`` (null included) become ``fallback``; compared as numbers."""
    ok = F.col(column).isin(*list(allowed))
    return df.withColumn(column, F.when(F.coalesce(ok, F.lit(False)), F.col(column))
                         .otherwise(F.lit(fallback)).cast(df.schema[column].dataType))


def impute_invalid_with_mode(df: DataFrame, column: str, allowed: Iterable[float]) -> DataFrame:
    """Values outside ``allowed`` become the column's most frequent value (smallest on a tie).

    The mode counts invalid values too, so it may itself be invalid; it is still used. Only that
    one statistic reaches the driver.
    """
    mode = mode_table(df, [column]).first()["mode"]
    ok = F.coalesce(F.col(column).isin(*list(allowed)), F.lit(False))
    return df.withColumn(
        column, F.when(ok, F.col(column)).otherwise(F.lit(mode)).cast(df.schema[column].dataType))


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the chosen columns (in that order) and drop others such as targets, pruned columns or
    an identifier; names absent from the table are ignored when dropping."""
    out = df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df
    return out.drop(*[c for c in drop if c in out.columns])


def assemble_features(df: DataFrame, columns: Sequence[str], out_col: str = "features",
                      target: str | None = None, target_type: str = "double") -> DataFrame:
    """Put the chosen columns, in order and as doubles, into one array column (and cast the target)."""
    cols = [F.col(f"`{c}`").cast("double") for c in columns]
    out = df.withColumn(out_col, F.array(*cols))
    return out.withColumn(target, F.col(target).cast(target_type)) if target else out
