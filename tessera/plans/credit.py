"""Credit jobs: ingest the text export, profile and clean it, prune correlated columns and rank
the rest by gain ratio against next-month default; splits of the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.clean import (
    drop_duplicate_rows,
    drop_null_rows,
    fold_invalid_codes,
    impute_invalid_with_mode,
)
from tessera.operators.correlation import correlation_matrix, prune_decisions
from tessera.operators.information import bin_class_counts, entropy, gain_ratio_from_counts, rank_scores
from tessera.operators.profile import (
    approx_distinct_counts,
    class_distribution,
    distinct_counts,
    mode_table,
    null_counts,
)
from tessera.operators.ranking import adaptive_bins_long, long_format
from tessera.operators.sampling import stratified_split
from tessera.session import checkpointed, output_dir, stored
from tessera.sources.credit import (
    CREDIT_COLUMNS,
    CREDIT_FEATURES,
    CREDIT_TARGET,
    credit_ingest,
    parse_cells,
    read_credit,
)
from tessera.sources.delimited import read_delimited

# Allowed category codes and the code that absorbs everything else.
SEX_CODES = (1.0, 2.0)
EDUCATION_CODES, EDUCATION_OTHER = (1.0, 2.0, 3.0, 4.0), 4.0
MARRIAGE_CODES, MARRIAGE_OTHER = (1.0, 2.0, 3.0), 3.0
CREDIT_PRUNE_THRESHOLD = 0.90
CREDIT_BINS = 5
CREDIT_TOP_K = 15
CREDIT_TEST_FRACTION = 0.2
SEED = 42


def credit_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/credit_raw.parquet"


def parsed_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric credit table with ``source_order``; header rows dropped, nothing else."""
    return read_credit(spark, credit_path(data_dir))


def parsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric credit table without a row order, for jobs that do not depend on it."""
    return parse_cells(spark.read.parquet(credit_path(data_dir)))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed credit table (a rerun replaces it) and return it."""
    table = f"{output_dir(spark, 'credit_ingest', out_dir, data_dir)}/credit"
    return credit_ingest(spark, credit_path(data_dir), table)


def deduplicated(parsed: DataFrame) -> DataFrame:
    """Drop rows equal to an earlier row in all 24 columns (nulls equal), keeping the first."""
    return drop_duplicate_rows(parsed, CREDIT_COLUMNS, "source_order")


def complete_distinct_rows(parsed: DataFrame) -> DataFrame:
    """Deduplicated rows without any missing cell."""
    return drop_null_rows(deduplicated(parsed), CREDIT_COLUMNS)


def repair_codes(df: DataFrame) -> DataFrame:
    """SEX outside {1, 2} becomes the column's mode; EDUCATION outside 1-4 becomes 4; MARRIAGE
    outside 1-3 becomes 3."""
    df = impute_invalid_with_mode(df, "SEX", SEX_CODES)
    df = fold_invalid_codes(df, "EDUCATION", EDUCATION_CODES, EDUCATION_OTHER)
    return fold_invalid_codes(df, "MARRIAGE", MARRIAGE_CODES, MARRIAGE_OTHER)


def clean_credit(parsed: DataFrame) -> DataFrame:
    """Deduplicate, drop incomplete rows, then repair category codes (no second deduplication).

    The deduplicated complete rows are materialised once in the shared checkpoint folder: the
    mode lookup and every later step read them instead of re-parsing, and the short lineage
    keeps downstream plans small.
    """
    return repair_codes(checkpointed(complete_distinct_rows(parsed)))


def cleaned_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned credit table with ``source_order``."""
    return clean_credit(parsed_credit(spark, data_dir))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per parsed column (unparseable text counts as missing) and the row count."""
    return null_counts(parsed_cells(spark, data_dir), CREDIT_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per parsed column."""
    return distinct_counts(parsed_cells(spark, data_dir), CREDIT_COLUMNS)


def modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value per parsed column, smallest on a tie."""
    return mode_table(parsed_cells(spark, data_dir), CREDIT_COLUMNS)


def raw_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw text values per stored column, header rows included."""
    raw = spark.read.parquet(credit_path(data_dir))
    return approx_distinct_counts(raw, raw.columns)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows without any missing cell; repeats kept."""
    return drop_null_rows(parsed_credit(spark, data_dir), CREDIT_COLUMNS)


def folded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDUCATION and MARRIAGE with out-of-range codes folded into the catch-all code."""
    df = parsed_credit(spark, data_dir)
    df = fold_invalid_codes(df, "EDUCATION", EDUCATION_CODES, EDUCATION_OTHER)
    df = fold_invalid_codes(df, "MARRIAGE", MARRIAGE_CODES, MARRIAGE_OTHER)
    return df.select("source_order", "EDUCATION", "MARRIAGE")


def imputed_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEX codes other than 1 or 2 replaced by the mode of deduplicated complete rows."""
    df = checkpointed(complete_distinct_rows(parsed_credit(spark, data_dir)))
    return impute_invalid_with_mode(df, "SEX", SEX_CODES).select("source_order", "SEX")


def default_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per default class of the cleaned table."""
    return class_distribution(cleaned_credit(spark, data_dir), CREDIT_TARGET)


def default_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the default flag over the cleaned table."""
    return entropy(cleaned_credit(spark, data_dir), CREDIT_TARGET).select(
        F.lit(CREDIT_TARGET).alias("target_name"), "n", "entropy")


def pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, its largest |r| with an earlier feature and whether pruning at 0.90 drops it."""
    clean = cleaned_credit(spark, data_dir)
    return prune_decisions(correlation_matrix(clean, CREDIT_FEATURES), CREDIT_FEATURES,
                           CREDIT_PRUNE_THRESHOLD)


def _binned(clean: DataFrame, columns: list[str]) -> DataFrame:
    ids = ["source_order"] + ([CREDIT_TARGET] if CREDIT_TARGET not in columns else [])
    long = long_format(clean, ids, columns)
    return adaptive_bins_long(long, "source_order", CREDIT_BINS)


def bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rank bins per cleaned column, or truncated codes for columns of at most five values."""
    return _binned(cleaned_credit(spark, data_dir), CREDIT_COLUMNS).select(
        "column_name", "source_order", F.col("bin").cast("long"))


def _scores(clean: DataFrame, columns: list[str]) -> DataFrame:
    counts = bin_class_counts(_binned(clean, columns), CREDIT_TARGET)
    return gain_ratio_from_counts(counts).withColumnRenamed("column_name", "feature")


def gain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain ratio against default of every cleaned feature, without pruning."""
    return _scores(cleaned_credit(spark, data_dir), CREDIT_FEATURES).select(
        "feature", "n_bins", "split_info", "info_gain", "gain_ratio")


def clean_and_select(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     top_k: int = CREDIT_TOP_K) -> DataFrame:
    """Clean, prune at 0.90, and rank the surviving features by gain ratio; flag the top 15.

    Writes ``<out>/cleaned`` (the cleaned table with ``source_order``) and
    ``<out>/dropped_columns``. Returns ``(feature, gain_ratio, rank, selected)``.
    """
    return _select(cleaned_credit(spark, data_dir), output_dir(spark, "credit_clean_and_select", out_dir, data_dir), top_k)


def file_selection(spark: SparkSession, files: str, out_dir: str | None = None, top_k: int = CREDIT_TOP_K) -> DataFrame:
    """The same as :func:`clean_and_select` for an export in ``,``-separated text files with a header.

    Files count in the order of their names. Cells may hold quotes, separators and line breaks.
    """
    raw = read_delimited(spark, files, infer_types=False, order_col="_row", line_breaks=True)
    parsed = parse_cells(raw).withColumnRenamed("_row", "source_order")
    out = output_dir(spark, "credit_file_selection", out_dir, files)
    # Stored, since cleaning would otherwise repeat the parsing of every cell in its own expressions.
    return _select(clean_credit(stored(parsed, "parsed-export")), out, top_k)


def _select(cleaned: DataFrame, out: str, top_k: int) -> DataFrame:
    spark = cleaned.sparkSession
    cleaned.write.mode("overwrite").parquet(f"{out}/cleaned")
    clean = spark.read.parquet(f"{out}/cleaned")
    decisions = prune_decisions(correlation_matrix(clean, CREDIT_FEATURES), CREDIT_FEATURES,
                                CREDIT_PRUNE_THRESHOLD).collect()
    kept = [r["column_name"] for r in decisions if not r["dropped"]]
    dropped = [r["column_name"] for r in decisions if r["dropped"]]
    spark.createDataFrame([(c,) for c in dropped], "column_name string").write.mode(
        "overwrite").parquet(f"{out}/dropped_columns")
    order = {c: i for i, c in enumerate(CREDIT_FEATURES)}
    return rank_scores(_scores(clean, kept), order, top_k=top_k).select(
        "feature", "gain_ratio", "rank", "selected")


def selected_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      top_k: int = CREDIT_TOP_K) -> tuple[list[str], DataFrame]:
    """Selected feature names in rank order, and the cleaned table they were chosen on."""
    out = output_dir(spark, "credit_clean_and_select", out_dir, data_dir)
    ranking = clean_and_select(spark, data_dir, out, top_k).filter("selected").orderBy("rank").collect()
    return [r["feature"] for r in ranking], spark.read.parquet(f"{out}/cleaned")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with an exact stratified 'train'/'test' split by default class."""
    split = stratified_split(cleaned_credit(spark, data_dir), CREDIT_TARGET, ["source_order"],
                             CREDIT_TEST_FRACTION, SEED)
    return split.select("source_order", CREDIT_TARGET, "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per default class in each part of the stratified split, with shares within the part."""
    split = split_rows(spark, data_dir)
    counts = split.groupBy(F.col(CREDIT_TARGET).cast("int").alias("class_value"), "split").agg(
        F.count(F.lit(1)).alias("n"))
    # One row per class and part: a tiny table.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split"))).select(
        "class_value", "split", F.col("n").cast("long"), "share")


# DuckDB statements for the order-independent profiles of the parsed table, over view credit_raw.
_RAW = ["X" + str(i) for i in range(1, 24)] + ["Y"]
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PARSED_SQL = "WITH p AS (SELECT " + ", ".join(
    f"CASE WHEN regexp_full_match(trim({x}, ' '), '{_NUMBER_RE}') THEN CAST(trim({x}, ' ') AS DOUBLE) END AS {c}"
    for x, c in zip(_RAW, CREDIT_COLUMNS)) + " FROM credit_raw WHERE NOT (" + " OR ".join(
    f"coalesce(lower({x}) IN ('limit_bal', 'default payment next month'), false)" for x in _RAW) + ")), " \
    "l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN (" + ", ".join(CREDIT_COLUMNS) + ")))"

NULL_COUNTS_SQL = _PARSED_SQL + """
SELECT column_name, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) AS BIGINT) AS n_rows FROM l GROUP BY column_name
"""

DISTINCT_COUNTS_SQL = _PARSED_SQL + """
SELECT column_name, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct FROM l GROUP BY column_name
"""

COLUMN_MODE_SQL = _PARSED_SQL + """,
c AS (SELECT column_name, value, count(*) AS k FROM l WHERE value IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT column_name FROM l)
SELECT names.column_name, first(value ORDER BY k DESC, value ASC) AS mode,
       CAST(coalesce(max(k), 0) AS BIGINT) AS n
FROM names LEFT JOIN c USING (column_name) GROUP BY names.column_name
"""

# The cleaned table as a multiset does not depend on row order: which copy of a repeated row is
# kept changes only its position. These statements state the order-free credit figures.
_CLEAN_SQL = _PARSED_SQL.replace("WITH p AS", "WITH p0 AS").replace(
    "l AS (SELECT * FROM p UNPIVOT", "p AS (SELECT DISTINCT * FROM p0 WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in CREDIT_COLUMNS) + "), l AS (SELECT * FROM p UNPIVOT") + f""",
sex AS (SELECT SEX AS m FROM p GROUP BY SEX ORDER BY count(*) DESC, SEX ASC LIMIT 1),
clean AS (SELECT * REPLACE (
            CASE WHEN SEX IN (1, 2) THEN SEX ELSE (SELECT m FROM sex) END AS SEX,
            CASE WHEN EDUCATION IN (1, 2, 3, 4) THEN EDUCATION ELSE 4 END AS EDUCATION,
            CASE WHEN MARRIAGE IN (1, 2, 3) THEN MARRIAGE ELSE 3 END AS MARRIAGE) FROM p)"""

CLASS_DISTRIBUTION_SQL = _CLEAN_SQL + """
SELECT CAST(DEFAULT_NEXT_MONTH AS INT) AS class_value, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY 1
"""

SPLIT_CLASS_BALANCE_SQL = _CLEAN_SQL + """,
k AS (SELECT CAST(DEFAULT_NEXT_MONTH AS INT) AS class_value, count(*) AS n_c FROM clean GROUP BY 1),
s AS (SELECT class_value, 'test' AS split, CAST(floor(0.2 * n_c + 1e-9) AS BIGINT) AS n FROM k
      UNION ALL SELECT class_value, 'train', CAST(n_c - floor(0.2 * n_c + 1e-9) AS BIGINT) FROM k)
SELECT class_value, split, n, n / sum(n) OVER (PARTITION BY split) AS share FROM s
"""

_FEATURE_PAIRS = [(a, b, j + 1) for j, b in enumerate(CREDIT_FEATURES) for a in CREDIT_FEATURES[:j]]
PRUNE_CORRELATED_SQL = _CLEAN_SQL + ", r AS (" + " UNION ALL ".join(
    f"SELECT '{b}' AS column_name, {j} AS position, "
    f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN abs(corr({b}, {a})) END AS a "
    f"FROM clean" for a, b, j in _FEATURE_PAIRS) + """),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(CREDIT_FEATURES)) + """)
          t(column_name, position))
SELECT names.column_name, CAST(names.position AS INT) AS position, max(a) AS max_abs_r,
       coalesce(max(a) > 0.90, false) AS dropped
FROM names LEFT JOIN r USING (column_name) GROUP BY names.column_name, names.position
"""

DEFAULT_ENTROPY_SQL = _CLEAN_SQL + """,
k AS (SELECT DEFAULT_NEXT_MONTH AS y, count(*) AS n FROM clean GROUP BY 1)
SELECT 'DEFAULT_NEXT_MONTH' AS target_name, CAST(sum(n) AS BIGINT) AS n,
       -sum(n / (SELECT count(*) FROM clean) * log2(n / (SELECT count(*) FROM clean) + 1e-12)) AS entropy FROM k
"""


def train_only_selection(spark: SparkSession, data_dir: str, top_k: int = CREDIT_TOP_K) -> DataFrame:
    """The credit feature selection fitted on the training split only.

    Selecting features on every cleaned row lets the held-out labels influence which features the
    network sees. This job first takes the exact stratified split (seed 42), then prunes, bins and
    ranks on the training rows alone; the held-out rows play no part.
    """
    split = stratified_split(cleaned_credit(spark, data_dir), CREDIT_TARGET, ["source_order"],
                             CREDIT_TEST_FRACTION, SEED)
    return rank_features(checkpointed(split.filter(F.col("split") == "train").drop("split")), top_k)


def rank_features(rows: DataFrame, top_k: int = CREDIT_TOP_K) -> DataFrame:
    """Prune, bin and rank the features on the given cleaned rows: ``(feature, gain_ratio, rank, selected)``."""
    decisions = prune_decisions(correlation_matrix(rows, CREDIT_FEATURES), CREDIT_FEATURES,
                                CREDIT_PRUNE_THRESHOLD).collect()
    kept = [r["column_name"] for r in decisions if not r["dropped"]]
    order = {c: i for i, c in enumerate(CREDIT_FEATURES)}
    return rank_scores(_scores(rows, kept), order, top_k=top_k).select("feature", "gain_ratio", "rank", "selected")
