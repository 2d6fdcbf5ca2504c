"""Exact ranks and rank-based bins without funnelling a column into one task.

A window ``row_number() OVER (PARTITION BY column ORDER BY value)`` sends every row of a column to
one task. Here rows are range-partitioned on ``(group, value, tie_breaker)`` instead, numbered
inside each partition, and shifted by the number of rows of the same group in earlier partitions.
Those per-partition counts form a table of at most ``partitions + groups`` rows, which is the only
thing broadcast, and only when its stored size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import default_partitions, stored


def global_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_cols`` order within ``group_cols``.

    ``order_cols`` must make rows unique within a group (end them with a row key) so that ranks
    are exact and reproducible. Rows with a null in an order column are ranked like Spark sorts
    them (nulls first); filter them out beforehand when they must not be ranked.
    """
    spark = df.sparkSession
    n_parts = partitions or default_partitions(spark)
    keys = [*group_cols, *order_cols]
    laid_out = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Range bounds come from a sample, so pin one layout before counting and numbering.
    laid_out = stored(laid_out, "ranked")
    # monotonically_increasing_id = partition index << 33 | position within the partition.
    laid_out = laid_out.withColumn("_part", F.shiftright("_mono", 33)).withColumn(
        "_pos", F.col("_mono") - F.shiftleft("_part", 33))
    counts = laid_out.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (partition, group) that holds rows: at most partitions + groups rows. Once stored,
    # its real size is known before the join is planned: a small one is broadcast and the ranked
    # rows stay where they are. Group values are matched null-safely, so a null group is ranked too.
    offsets = stored(offsets, "rank-offsets")
    right = offsets.select(
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(["_part", *group_cols])], "_first", "_offset")
    cond = [laid_out[c].eqNullSafe(right[f"_o_{i}"]) for i, c in enumerate(["_part", *group_cols])]
    ranked = laid_out.join(right, cond, "inner").drop(
        *[f"_o_{i}" for i in range(len(group_cols) + 1)])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_mono", "_pos", "_first", "_offset")


def sums_before(df: DataFrame, groups: Sequence[str], order_col: str, values: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over the group's rows that come earlier.

    ``order_col`` tells the rows of a group apart. A group of any size is spread over the partitions of
    the order; only the sums of each partition and group meet in one place.
    """
    spark = df.sparkSession
    laid_out = stored(df.repartitionByRange(partitions or default_partitions(spark), *groups, order_col)
                      .withColumn("_part", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid_out.groupBy("_part", *groups).agg(*[F.sum(v).alias(f"_{v}") for v in values]).select(
        "_part", *groups, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_part", *groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    summed = laid_out.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"{v}_before") for v in values])
    return summed.join(offsets, ["_part", *groups]).withColumns(
        {f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).drop("_part", *[f"_{v}" for v in values])


def rank_bin(rank: str, n: str, bins: int) -> F.Column:
    """Equal-frequency bin of a 1-based rank among ``n`` values: ``max(0, ceil((r-1)*bins/(n-1)) - 1)``.

    Integer arithmetic throughout; null when ``n`` is 1 or the rank is null. Unlike ``ntile``,
    ten ranks with four bins give 0,0,0,1,1,2,2,3,3,3.
    """
    r = F.col(rank).cast("long")
    m = F.col(n).cast("long")
    # ceil(a / b) = (a + b - 1) div b for a >= 0, b > 0; the divisor is guarded for n = 1.
    quotient = F.expr(f"((`{rank}` - 1) * {int(bins)} + `{n}` - 2) div greatest(`{n}` - 1, 1)")
    value = F.greatest(F.lit(0).cast("long"), quotient - 1)
    return F.when((m > 1) & r.isNotNull(), value)


def long_format(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``value_cols`` to ``(id_cols..., name_col, value_col)`` rows, values as double."""
    cast = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return cast.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def rank_values(long_df: DataFrame, order_key: str, group_col: str = "column_name",
                value_col: str = "value", rank_col: str = "value_rank") -> DataFrame:
    """Rank non-null values 1..n within each group, ties by ``order_key``; nulls keep a null rank.

    Also adds ``n``, the number of non-null values of the row's group.
    """
    present = long_df.filter(F.col(value_col).isNotNull())
    ranked = global_rank(present, [value_col, order_key], [group_col], rank_col)
    # The last rank is the size of its group; ranked rows are stored, so the input is not read again for it.
    sizes = ranked.groupBy(group_col).agg(F.max(rank_col).alias("n"))
    missing = long_df.filter(F.col(value_col).isNull()).withColumn(rank_col, F.lit(None).cast("long"))
    both = ranked.unionByName(missing)
    # One row per group (column): a tiny, bounded table.
    return both.join(F.broadcast(sizes), group_col, "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def quantile_bins_long(long_df: DataFrame, order_key: str, bins: int,
                       group_col: str = "column_name", value_col: str = "value",
                       bin_col: str = "bin") -> DataFrame:
    """Equal-frequency bins by exact rank for every group of a long table."""
    ranked = rank_values(long_df, order_key, group_col, value_col, "_rank")
    return ranked.withColumn(bin_col, rank_bin("_rank", "n", bins).cast("int")).drop("_rank", "n")


def adaptive_bins_long(long_df: DataFrame, order_key: str, bins: int,
                       group_col: str = "column_name", value_col: str = "value",
                       bin_col: str = "bin") -> DataFrame:
    """Columns with at most ``bins`` distinct values keep their values truncated toward zero as bins;
    other columns get rank bins. The per-column distinct counts form a table of one row per column."""
    distinct = (long_df.filter(F.col(value_col).isNotNull())
                .groupBy(group_col, value_col).agg(F.lit(1).alias("_one"))
                .groupBy(group_col).agg(F.count(F.lit(1)).alias("_n_distinct")))
    tagged = long_df.join(F.broadcast(stored(distinct, "distinct-values")), group_col, "left")
    few = tagged.filter(F.col("_n_distinct") <= bins).withColumn(
        bin_col, F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("long")))
    many = tagged.filter((F.col("_n_distinct") > bins) | F.col("_n_distinct").isNull())
    many = quantile_bins_long(many.drop("_n_distinct"), order_key, bins, group_col, value_col, bin_col)
    return few.drop("_n_distinct").unionByName(many.withColumn(bin_col, F.col(bin_col).cast("long")))


def stored_order_rank(df: DataFrame, file_col: str, start_col: str, rank_col: str = "row_id") -> DataFrame:
    """Number rows 1..n in stored order (file, then position in the file) without a shuffle.

    A file scan hands each task contiguous runs of one file's rows in file order. Each run
    (partition, file) becomes one row of a small segment table (its first position in the file,
    its first row id within the task, its size); ordering segments by (file, first position) gives
    every segment its offset. ``start_col`` is any column that increases along the file (a row
    index, or a split's byte offset). Must be applied directly on a scan, before any shuffle.
    """
    # Stored once: the scan is not read again, and the rows stay where they are when the offsets join.
    tagged = stored(df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()),
                    "scanned")
    segments = tagged.groupBy("_part", file_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"), F.min(start_col).alias("_start"))
    before = Window.orderBy(file_col, "_start", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n", "_start")
    # One row per (partition, file) pair, i.e. per file split; its size is known once it is stored.
    offsets = stored(offsets, "scan-offsets")
    ranked = tagged.join(offsets, ["_part", file_col], "inner")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_mono", "_first", "_offset")
