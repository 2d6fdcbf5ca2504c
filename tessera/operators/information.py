"""Entropy, information gain and C4.5 gain ratio from count tables.

Every score comes from one ``(feature, bin, class) -> count`` table built by a single grouped
aggregation over all features; the arithmetic then runs on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Added inside the logarithm of the entropy; part of the definition of every score here.
LOG_EPSILON = 1e-12


def _plogp(p: Column) -> Column:
    return p * F.log2(p + F.lit(LOG_EPSILON))


def entropy(df: DataFrame, target_col: str) -> DataFrame:
    """``n`` rows and ``entropy = -sum p*log2(p + 1e-12)`` over the shares of the target's values."""
    counts = df.groupBy(target_col).agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    shares = counts.withColumn("_n", total)
    return shares.agg(F.sum("cnt").cast("long").alias("n"),
                      (-F.sum(_plogp(F.col("cnt") / F.col("_n")))).alias("entropy"))


def bin_class_counts(binned_long: DataFrame, target_col: str, feature_col: str = "column_name",
                     bin_col: str = "bin") -> DataFrame:
    """``(feature, bin, class, cnt)`` over rows with a non-null bin."""
    return (binned_long.filter(F.col(bin_col).isNotNull())
            .groupBy(feature_col, bin_col, F.col(target_col).alias("_class"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def gain_ratio_from_counts(counts: DataFrame, feature_col: str = "column_name",
                           bin_col: str = "bin") -> DataFrame:
    """Per feature: ``n_bins``, ``split_info`` = H(bin), ``info_gain`` = H(class) - H(class | bin),
    ``gain_ratio`` = gain / split info, and 0 when the feature has a single bin.

    H(class) is taken over the feature's own rows (those with a non-null bin).
    """
    per_feature = Window.partitionBy(feature_col)
    per_bin = Window.partitionBy(feature_col, bin_col)
    per_class = Window.partitionBy(feature_col, "_class")
    c = (counts.withColumn("_n", F.sum("cnt").over(per_feature))
         .withColumn("_nb", F.sum("cnt").over(per_bin))
         .withColumn("_ny", F.sum("cnt").over(per_class)))
    # One aggregation over the (small) count table. A bin's term is spread over its classes with
    # weights cnt/n_b, a class's term over its bins with weights cnt/n_y; both add up to one term.
    bin_term = -(F.col("_nb") / F.col("_n")) * F.log2(F.col("_nb") / F.col("_n") + F.lit(LOG_EPSILON))
    class_term = -(F.col("_ny") / F.col("_n")) * F.log2(F.col("_ny") / F.col("_n") + F.lit(LOG_EPSILON))
    cell_term = -(F.col("cnt") / F.col("_n")) * F.log2(F.col("cnt") / F.col("_nb") + F.lit(LOG_EPSILON))
    out = c.groupBy(feature_col).agg(
        F.count_distinct(bin_col).alias("n_bins"),
        F.sum(F.col("cnt") / F.col("_nb") * bin_term).alias("split_info"),
        F.sum(F.col("cnt") / F.col("_ny") * class_term).alias("_h_class"),
        F.sum(cell_term).alias("_cond"))
    gain = F.col("_h_class") - F.col("_cond")
    return out.select(
        feature_col, F.col("n_bins").cast("int"), "split_info", gain.alias("info_gain"),
        F.when(F.col("n_bins") <= 1, F.lit(0.0)).otherwise(gain / F.col("split_info")).alias("gain_ratio"))


def rank_scores(scores: DataFrame, order: dict[str, int], score_col: str = "gain_ratio",
                feature_col: str = "feature", top_k: int | None = None) -> DataFrame:
    """Rank features by score, highest first, ties by their position in ``order``; flag the top k.

    The score table has one row per feature, so the ranking window runs over a handful of rows.
    """
    spark = scores.sparkSession
    positions = spark.createDataFrame(list(order.items()), f"{feature_col} string, _pos int")
    w = Window.orderBy(F.desc(score_col), F.asc("_pos"))
    ranked = scores.join(F.broadcast(positions), feature_col).withColumn("rank", F.row_number().over(w))
    if top_k is not None:
        ranked = ranked.withColumn("selected", F.col("rank") <= top_k)
    return ranked.drop("_pos")
