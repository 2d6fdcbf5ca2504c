"""Table profiling: shapes, missing cells, distinct values, modes, class shares, column summaries.

Every multi-column operator works on the long ``(column_name, value)`` form so that all columns are
profiled by one aggregation, not one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import long_format
from tessera.session import checkpointed


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``n_rows`` (all rows) and ``n_columns`` (top level)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.col("n_rows"), F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("column_name", T.StringType(), False),
                           T.StructField("_position", T.IntegerType(), False)])
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], schema)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing cells per column (null or NaN) and the table's row count, from one aggregation."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull() | F.isnan(F.col(f"`{c}`"))).alias(c) for c in columns]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return wide.unpivot(["n_rows"], list(columns), "column_name", "n_missing").select(
        "column_name", F.col("n_missing").cast("long"), F.col("n_rows").cast("long"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, cnt)`` over non-null values; combined before the shuffle."""
    long = long_format(df, [], columns)
    return long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column, compared as numbers."""
    counts = value_counts(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    names = _column_names(df.sparkSession, columns)
    return names.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def _modes(vc: DataFrame) -> DataFrame:
    # The largest count wins; on a tie the smallest value: minimum of (-count, value).
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    return vc.groupBy("column_name").agg(best.alias("_b")).select(
        "column_name", F.col("_b.value").alias("mode"), (-F.col("_b.neg")).alias("n"))


def mode_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column, smallest on a tie, and how often it occurs.

    A column without values gets a null mode and ``n`` 0.
    """
    modes = _modes(value_counts(df, columns))
    names = _column_names(df.sparkSession, columns)
    return names.join(F.broadcast(modes), "column_name", "left").orderBy("_position").select(
        "column_name", F.col("mode").cast("double"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def class_distribution(df: DataFrame, class_col: str) -> DataFrame:
    """Rows and share per class value; shares add up to 1."""
    counts = df.groupBy(F.col(class_col).cast("int").alias("class_value")).agg(
        F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per class, so an unpartitioned window over it is cheap.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy())).select(
        "class_value", F.col("n").cast("long"), "share")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, distinct values, range, mean, population deviation and mode.

    One scan builds the ``(column, value) -> count`` table; every figure comes from that table
    and a per-column mean joined back by broadcast (one row per column).
    """
    long = long_format(df, [], columns)
    # Materialised once: every figure below reads this table, not the rows.
    vc = checkpointed(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    present = vc.filter(F.col("value").isNotNull())
    totals = vc.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_null"))
    stats = present.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.sum("cnt").alias("_n"))
    spread = present.join(F.broadcast(stats.select("column_name", "mean", "_n")), "column_name").groupBy(
        "column_name").agg(
        F.sqrt(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2) / F.first("_n")).alias("std_pop"))
    modes = _modes(present)
    names = _column_names(df.sparkSession, columns)
    out = (names.join(F.broadcast(totals), "column_name", "left")
           .join(F.broadcast(stats.drop("_n")), "column_name", "left")
           .join(F.broadcast(spread), "column_name", "left")
           .join(F.broadcast(modes.drop("n")), "column_name", "left"))
    return out.orderBy("_position").select(
        "column_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        "min_value", "max_value", "mean", "std_pop", F.col("mode").cast("double"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null cells per column, as stored (exact strings).

    Cells are unpivoted to ``(column_name, value)`` and sketched per column; each task builds its
    sketches before the shuffle, so only one sketch per column and task is exchanged.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns])).alias("s")).select("s.*")
    counts = cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = _column_names(df.sparkSession, columns)
    return names.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column, rank error at most ``n / accuracy``; one aggregation."""
    long = long_format(df, [], columns).filter(F.col("value").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = long.groupBy("column_name").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    names = _column_names(df.sparkSession, columns)
    out = names.join(F.broadcast(q), "column_name", "left").select(
        "column_name", "_position",
        F.posexplode(F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probabilities)))))
    p_lookup = F.array(*[F.lit(float(p)) for p in probabilities])
    return out.select("column_name", F.element_at(p_lookup, F.col("pos") + 1).alias("p"),
                      F.col("col").alias("value"))
