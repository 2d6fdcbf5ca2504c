"""Wine jobs: ingest, profile, deduplicate, prune, bin and rank the measurements by how well
they explain the quality class, and the shared preparation used by the tree and regression jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import bucket_label
from tessera.operators.approx import approx_rank_bins
from tessera.operators.clean import drop_duplicate_rows
from tessera.operators.correlation import correlation_matrix, prune_decisions
from tessera.operators.information import bin_class_counts, entropy, gain_ratio_from_counts, rank_scores
from tessera.operators.profile import approx_quantiles, column_profile
from tessera.operators.ranking import long_format, quantile_bins_long, rank_values
from tessera.operators.sampling import random_split
from tessera.operators.scaling import fit_scaler, scaler_values, standardize
from tessera.session import output_dir
from tessera.sources.delimited import read_delimited
from tessera.sources.wine import WINE_COLUMNS, WINE_MEASUREMENTS, read_wine, union_wine, wine_ingest, with_row_order

# Candidate columns for pruning and ranking, in order; the order settles which of two
# correlated columns survives.
WINE_CANDIDATES = [*WINE_MEASUREMENTS, "quality", "color"]
WINE_DEDUP_KEYS = ["color", *WINE_MEASUREMENTS, "quality"]
WINE_PRUNE_THRESHOLD = 0.85
WINE_BINS = 4
WINE_TOP_K = 5


def wine_paths(data_dir: str) -> tuple[str, str]:
    base = data_dir.rstrip("/")
    return f"{base}/wine_red.parquet", f"{base}/wine_white.parquet"


def wine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files, typed, colour-tagged and numbered by ``row_order``; nothing dropped."""
    return read_wine(spark, *wine_paths(data_dir))


def wine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files, typed and colour-tagged, without a row order (for order-free jobs)."""
    red, white = wine_paths(data_dir)
    return union_wine(spark.read.parquet(red), spark.read.parquet(white))


def distinct_wine_rows(wine: DataFrame) -> DataFrame:
    """Drop rows equal to an earlier row in colour, measurements and quality (nulls equal)."""
    return drop_duplicate_rows(wine, WINE_DEDUP_KEYS, "row_order")


def prepared_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated wine rows with the three-level ``quality_class``."""
    return distinct_wine_rows(wine_rows(spark, data_dir)).withColumn(
        "quality_class", bucket_label("quality"))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined, ordered wine table (a rerun replaces it) and return it."""
    table = f"{output_dir(spark, 'wine_ingest', out_dir, data_dir)}/wine"
    return wine_ingest(spark, *wine_paths(data_dir), table)


def quality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wine row's quality score and its three-level class."""
    wine = wine_table(spark, data_dir)
    return wine.select("color", "line_no", "quality", bucket_label("quality").alias("quality_class"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine rows without repeats of an earlier row, columns unchanged."""
    return distinct_wine_rows(wine_rows(spark, data_dir)).select(*WINE_COLUMNS, "row_order")


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells, distinct values, range, mean, spread and mode of every wine column."""
    return column_profile(wine_table(spark, data_dir), WINE_CANDIDATES)


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of candidate columns over deduplicated rows."""
    return correlation_matrix(prepared_wine(spark, data_dir), WINE_CANDIDATES)


def value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every measurement value among its column, ties by row order; null stays null."""
    long = long_format(wine_rows(spark, data_dir), ["color", "line_no", "row_order"], WINE_MEASUREMENTS)
    ranked = rank_values(long, "row_order")
    return ranked.select("column_name", "color", "line_no", "value_rank")


def quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-frequency bins by exact rank for every measurement of every row."""
    long = long_format(wine_rows(spark, data_dir), ["color", "line_no", "row_order"], WINE_MEASUREMENTS)
    return quantile_bins_long(long, "row_order", WINE_BINS).select("column_name", "color", "line_no", "bin")


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each measurement with rank error well under 1% of the rows."""
    return approx_quantiles(wine_table(spark, data_dir), WINE_MEASUREMENTS, [0.25, 0.5, 0.75])


def _scores(prepared: DataFrame, columns: list[str]) -> DataFrame:
    long = long_format(prepared, ["row_order", "quality_class"], columns)
    binned = quantile_bins_long(long, "row_order", WINE_BINS)
    counts = bin_class_counts(binned, "quality_class")
    return gain_ratio_from_counts(counts).withColumnRenamed("column_name", "feature")


def gain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain ratio of the quartile bins of every measurement and colour against the quality class."""
    columns = [*WINE_MEASUREMENTS, "color"]
    return _scores(prepared_wine(spark, data_dir), columns).select(
        "feature", "n_bins", "split_info", "info_gain", "gain_ratio")


def class_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the quality class over deduplicated wine rows."""
    return entropy(prepared_wine(spark, data_dir), "quality_class").select(
        F.lit("quality_class").alias("target_name"), "n", "entropy")


def pruned_candidates(prepared: DataFrame) -> tuple[list[str], list[str]]:
    """Kept and dropped candidate columns after one-pass pruning at 0.85."""
    decisions = prune_decisions(correlation_matrix(prepared, WINE_CANDIDATES), WINE_CANDIDATES,
                                WINE_PRUNE_THRESHOLD).collect()
    kept = [r["column_name"] for r in decisions if not r["dropped"]]
    dropped = [r["column_name"] for r in decisions if r["dropped"]]
    return kept, dropped


def feature_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    top_k: int = WINE_TOP_K) -> DataFrame:
    """Rank the wine columns that survive pruning by gain ratio against the quality class.

    Writes the dropped columns to ``<out>/dropped_columns``. Returns
    ``(feature, gain_ratio, rank, selected)``.
    """
    return _ranking(prepared_wine(spark, data_dir), output_dir(spark, "wine_feature_ranking", out_dir, data_dir), top_k)


def file_ranking(spark: SparkSession, red_files: str, white_files: str, out_dir: str | None = None,
                 top_k: int = WINE_TOP_K) -> DataFrame:
    """The same as :func:`feature_ranking` for ``;``-separated laboratory files with a header, one set per colour."""
    schema = ", ".join(f"{c} double" for c in WINE_MEASUREMENTS) + ", quality int"
    red, white = (read_delimited(spark, files, sep=";", schema=schema, order_col="line_no") for files in (red_files, white_files))
    rows = distinct_wine_rows(with_row_order(union_wine(red, white))).withColumn("quality_class", bucket_label("quality"))
    return _ranking(rows, output_dir(spark, "wine_file_ranking", out_dir, red_files), top_k)


def _ranking(rows: DataFrame, out: str, top_k: int) -> DataFrame:
    spark, prepared = rows.sparkSession, rows.cache()
    kept, dropped = pruned_candidates(prepared)
    spark.createDataFrame([(c,) for c in dropped], "column_name string").write.mode(
        "overwrite").parquet(f"{out}/dropped_columns")
    binned = [c for c in kept if c != "quality"]
    order = {c: i for i, c in enumerate(WINE_CANDIDATES)}
    scores = _scores(prepared, binned)
    return rank_scores(scores, order, top_k=top_k).select("feature", "gain_ratio", "rank", "selected")


def top_features(spark: SparkSession, data_dir: str, k: int) -> list[str]:
    """Names of the ``k`` best-ranked wine columns, best first."""
    ranked = feature_ranking(spark, data_dir, top_k=k).filter("selected").orderBy("rank").collect()
    return [r["feature"] for r in ranked]


def split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Deduplicated rows with an exact 20% 'test' part, reproducible from the seed."""
    return random_split(prepared_wine(spark, data_dir), ["color", "line_no"], 0.2, seed).select(
        "color", "line_no", "split")


def scaler(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and population deviation (0 becomes 1) of each deduplicated column; written as a table."""
    fitted = fit_scaler(prepared_wine(spark, data_dir), [*WINE_MEASUREMENTS, "color", "quality"])
    path = f"{output_dir(spark, 'fit_scaler', out_dir, data_dir)}/scaler"
    fitted.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated measurements as ``(x - mean) / std`` with their own statistics."""
    rows = prepared_wine(spark, data_dir).cache()
    stats = scaler_values(fit_scaler(rows, WINE_MEASUREMENTS))
    return standardize(rows, stats, WINE_MEASUREMENTS).select("color", "line_no", *WINE_MEASUREMENTS)


def approx_quartile_bins(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Four near-equal-frequency bins per measurement from approximate quartile boundaries.

    Boundaries come from one ``percentile_approx`` aggregation (rank error about n/accuracy).
    Values strictly inside two boundaries get that bin outright. Rows whose value equals a
    boundary are split between the two neighbouring bins by their order among equal values,
    using the exact count of smaller values, so a run of ties is cut where the exact bins change.
    """
    long = long_format(wine_rows(spark, data_dir), ["color", "line_no", "row_order"], WINE_MEASUREMENTS)
    return approx_rank_bins(long, "row_order", WINE_BINS, accuracy).select("column_name", "color", "line_no", "bin")


# DuckDB statements stating what several wine jobs return, over views wine_red and wine_white.
_M = WINE_MEASUREMENTS
_WINE_ROWS_SQL = "WITH w0 AS (" + " UNION ALL ".join(
    f"SELECT {code} AS color, line_no, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in _M)
    + f", quality FROM {table}" for code, table in ((0, "wine_red"), (1, "wine_white"))) + "), " \
    "w AS (SELECT *, row_number() OVER (ORDER BY color, line_no) AS row_order FROM w0)"
_DEDUP_SQL = _WINE_ROWS_SQL + ", d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY color, " \
    + ", ".join(_M) + ", quality ORDER BY row_order) AS _k FROM w) WHERE _k = 1)"

BUCKET_LABEL_SQL = _WINE_ROWS_SQL + """
SELECT color, line_no, quality,
       CAST(CASE WHEN quality <= 4 THEN 0 WHEN quality <= 6 THEN 1 ELSE 2 END AS INT) AS quality_class FROM w
"""

DROP_DUPLICATE_ROWS_SQL = _DEDUP_SQL + f"""
SELECT color, line_no, {", ".join(_M)}, quality, row_order FROM d
"""

_LONG_SQL = _WINE_ROWS_SQL + f""",
l AS (SELECT * FROM (SELECT color, line_no, row_order, {", ".join(_M)} FROM w)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_M)}))),
r AS (SELECT *, CASE WHEN value IS NOT NULL THEN
        row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY value, row_order) END AS value_rank,
        count(value) OVER (PARTITION BY column_name) AS n FROM l)"""

RANK_FIRST_SQL = _LONG_SQL + """
SELECT column_name, color, line_no, CAST(value_rank AS BIGINT) AS value_rank FROM r
"""

QUANTILE_BINS_SQL = _LONG_SQL + """
SELECT column_name, color, line_no,
       CAST(CASE WHEN value IS NOT NULL AND n > 1
                 THEN greatest(0, ((value_rank - 1) * 4 + n - 2) // (n - 1) - 1) END AS INT) AS bin FROM r
"""

FIT_SCALER_SQL = _DEDUP_SQL + ", " + "s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS std FROM d"
    for c in [*_M, "color", "quality"]) + ") SELECT * FROM s"

GAIN_RATIO_SQL = _DEDUP_SQL + f""",
c AS (SELECT *, CASE WHEN quality <= 4 THEN 0 WHEN quality <= 6 THEN 1 ELSE 2 END AS cls FROM d),
l AS (UNPIVOT (SELECT row_order, cls, {", ".join(_M)}, CAST(color AS DOUBLE) AS color FROM c)
      ON {", ".join(_M)}, color INTO NAME feature VALUE value),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value, row_order) AS rk,
             count(*) OVER (PARTITION BY feature) AS n FROM l),
b AS (SELECT feature, cls, n, CASE WHEN n > 1 THEN greatest(0, ((rk - 1) * 4 + n - 2) // (n - 1) - 1) END AS bin
      FROM r),
cnt AS (SELECT feature, bin, cls, count(*) AS k FROM b WHERE bin IS NOT NULL GROUP BY ALL),
tot AS (SELECT feature, sum(k) AS n FROM cnt GROUP BY ALL),
bins AS (SELECT feature, bin, sum(k) AS nb FROM cnt GROUP BY ALL),
classes AS (SELECT feature, cls, sum(k) AS ny FROM cnt GROUP BY ALL),
hb AS (SELECT bins.feature, count(*) AS n_bins, -sum(nb / n * log2(nb / n + 1e-12)) AS split_info
       FROM bins JOIN tot USING (feature) GROUP BY ALL),
hy AS (SELECT classes.feature, -sum(ny / n * log2(ny / n + 1e-12)) AS h FROM classes JOIN tot USING (feature) GROUP BY ALL),
hc AS (SELECT cnt.feature, -sum(k / n * log2(k / nb + 1e-12)) AS cond
       FROM cnt JOIN bins USING (feature, bin) JOIN tot USING (feature) GROUP BY ALL)
SELECT feature, CAST(n_bins AS INT) AS n_bins, split_info, h - cond AS info_gain,
       CASE WHEN n_bins <= 1 THEN 0.0 ELSE (h - cond) / split_info END AS gain_ratio
FROM hb JOIN hy USING (feature) JOIN hc USING (feature)
"""

COLUMN_PROFILE_SQL = _WINE_ROWS_SQL + f""",
l AS (SELECT * FROM (SELECT {", ".join(_M)}, CAST(quality AS DOUBLE) AS quality, CAST(color AS DOUBLE) AS color
                     FROM w)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_M)}, quality, color))),
c AS (SELECT column_name, value, count(*) AS k FROM l WHERE value IS NOT NULL GROUP BY ALL),
mo AS (SELECT column_name, first(value ORDER BY k DESC, value ASC) AS mode FROM c GROUP BY ALL)
SELECT column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, stddev_pop(value) AS std_pop, any_value(mode) AS mode
FROM l LEFT JOIN mo USING (column_name) GROUP BY column_name
"""

_CANDIDATE_PAIRS = [(a, b, i + 1, j + 1) for i, a in enumerate(WINE_CANDIDATES)
                    for j, b in enumerate(WINE_CANDIDATES) if i < j]
CORRELATION_MATRIX_SQL = _DEDUP_SQL + ", x AS (SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in WINE_CANDIDATES) + " FROM d) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pos_a, {j} AS pos_b, "
    f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({b}, {a}) END AS r, "
    f"abs(CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({b}, {a}) END) AS abs_r, "
    f"CAST(count(*) AS BIGINT) AS n_pairs FROM x WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b, i, j in _CANDIDATE_PAIRS)

STANDARDIZE_SQL = _DEDUP_SQL + ", s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}" for c in _M) + \
    " FROM d) SELECT color, line_no, " + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _M) + " FROM d, s"

CLASS_ENTROPY_SQL = _DEDUP_SQL + """,
c AS (SELECT CASE WHEN quality <= 4 THEN 0 WHEN quality <= 6 THEN 1 ELSE 2 END AS cls FROM d),
k AS (SELECT cls, count(*) AS n FROM c GROUP BY cls)
SELECT 'quality_class' AS target_name, CAST(sum(n) AS BIGINT) AS n,
       -sum(n / (SELECT count(*) FROM c) * log2(n / (SELECT count(*) FROM c) + 1e-12)) AS entropy FROM k
"""
