"""Approximate equal-frequency bins for very large inputs.

Exact rank bins need every value ranked. Here the ``bins - 1`` cut values of each column come
from one ``percentile_approx`` aggregation; a value strictly between two cuts gets its bin
directly. Only rows whose value equals a cut are ranked exactly, within their run of equal
values (by the tie-break key), and placed with the exact bin formula using the exact count of
smaller values. A run of ties holding a third of a column is therefore still split where the
exact bins change, and the ranking it needs is spread over range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_rank, rank_bin


def approx_rank_bins(long_df: DataFrame, order_key: str, bins: int, accuracy: int = 10000,
                     group_col: str = "column_name", value_col: str = "value", bin_col: str = "bin") -> DataFrame:
    present = long_df.filter(F.col(value_col).isNotNull())
    probs = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    cuts = present.groupBy(group_col).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_cuts"), F.count(F.lit(1)).alias("_n"))
    # One row per column: the cut values and the column's size.
    tagged = long_df.join(F.broadcast(cuts), group_col, "left")
    v = F.col(value_col)
    is_cut = F.exists("_cuts", lambda c: c == v)
    direct = F.size(F.filter("_cuts", lambda c: v > c))
    plain = tagged.filter(v.isNull() | ~is_cut).withColumn(
        bin_col, F.when(v.isNotNull() & (F.col("_n") > 1), direct)).drop("_cuts", "_n")
    ties = tagged.filter(v.isNotNull() & is_cut)
    # Values below each cut, per column: one conditional count per cut, no row multiplication.
    below = [F.count_if(F.col(value_col) < F.element_at("_cuts", k + 1)) for k in range(bins - 1)]
    smaller = present.join(F.broadcast(cuts.select(group_col, "_cuts")), group_col).groupBy(group_col).agg(
        F.array(*below).alias("_below"))
    ranked = global_rank(ties, [order_key], [group_col, value_col], "_in_run")
    ranked = ranked.join(F.broadcast(smaller), group_col, "left").withColumn(
        "_less", F.element_at("_below", F.array_position("_cuts", F.col(value_col)).cast("int")))
    exact = ranked.withColumn("_rank", F.col("_less") + F.col("_in_run")).withColumn(
        bin_col, rank_bin("_rank", "_n", bins).cast("int")).drop("_cuts", "_n", "_less", "_in_run", "_rank", "_below")
    return plain.withColumn(bin_col, F.col(bin_col).cast("int")).unionByName(exact)
