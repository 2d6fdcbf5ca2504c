"""Exact ranks and bins spread over range partitions, against a brute-force sort."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import (
    adaptive_bins_long, global_rank, long_format, quantile_bins_long, rank_values,
)


def _values(n=3000, seed=0):
    rng = np.random.default_rng(seed)
    v = rng.integers(0, 50, n).astype(float)
    v[: n // 3] = 7.0  # one value holds a third of the rows
    v[rng.choice(n, 40, replace=False)] = np.nan
    rng.shuffle(v)
    return pd.DataFrame({"row_order": np.arange(1, n + 1), "a": v, "b": rng.normal(size=n)})


def test_global_rank_matches_sort_and_ignores_partitioning(spark):
    pdf = _values()
    want = pdf.sort_values(["a", "row_order"], na_position="first").reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    for parts in (1, 3, 17):
        df = spark.createDataFrame(pdf).withColumn("a", F.nanvl("a", F.lit(None))).repartition(parts)
        got = global_rank(df, ["a", "row_order"], partitions=parts).toPandas()
        merged = got.merge(want[["row_order", "rank"]], on="row_order", suffixes=("", "_want"))
        assert len(merged) == len(pdf)
        assert (merged["rank"] == merged["rank_want"]).all()


def test_rank_values_per_column_skips_nulls(spark):
    pdf = _values(500, 1)
    df = spark.createDataFrame(pdf).withColumn("a", F.nanvl("a", F.lit(None)))
    long = long_format(df, ["row_order"], ["a", "b"])
    got = rank_values(long, "row_order").toPandas()
    for col in ("a", "b"):
        sub = pdf[["row_order", col]].dropna()
        expected = dict(zip(sub.row_order, sub[col].rank(method="first").astype(int)))
        g = got[got.column_name == col]
        assert g.value_rank.isna().sum() == pdf[col].isna().sum()
        for ro, r in zip(g.row_order, g.value_rank):
            if not pd.isna(r):
                assert expected[ro] == r


def test_quantile_bins_of_ten_equal_values(spark):
    df = spark.createDataFrame([(i, "c", 5.0) for i in range(10)], "row_order long, column_name string, value double")
    got = quantile_bins_long(df, "row_order", 4).orderBy("row_order").toPandas()
    assert got["bin"].tolist() == [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]


def test_quantile_bins_single_value_is_null(spark):
    df = spark.createDataFrame([(1, "c", 5.0), (2, "c", None)], "row_order long, column_name string, value double")
    assert quantile_bins_long(df, "row_order", 4).toPandas()["bin"].isna().all()


def test_adaptive_bins_truncate_few_valued_columns(spark):
    rows = [(1, "few", 0.2), (2, "few", 0.7), (3, "few", 2.7), (4, "few", -1.5)]
    rows += [(i, "many", float(i)) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "row_order long, column_name string, value double")
    got = adaptive_bins_long(df, "row_order", 5).toPandas()
    few = got[got.column_name == "few"].sort_values("row_order")["bin"].tolist()
    assert few == [0, 0, 2, -1]
    many = got[got.column_name == "many"].sort_values("row_order")["bin"].tolist()
    n = 10
    assert many == [max(0, ((r - 1) * 5 + n - 2) // (n - 1) - 1) for r in range(1, 11)]


@pytest.mark.parametrize("n", [2, 3, 7, 101])
def test_bin_formula_against_ceiling(spark, n):
    df = spark.createDataFrame([(i, "c", float(i % 3)) for i in range(n)], "row_order long, column_name string, value double")
    got = quantile_bins_long(df, "row_order", 4).toPandas()
    ranks = pd.Series([float(i % 3) for i in range(n)]).rank(method="first").astype(int).tolist()
    want = {i: max(0, int(np.ceil((r - 1) * 4 / (n - 1))) - 1) for i, r in enumerate(ranks)}
    assert {int(a): int(b) for a, b in zip(got.row_order, got["bin"])} == want


def test_stored_order_rank_counts_across_files_and_splits(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tessera.operators.ranking import stored_order_rank
    # Three made-up files of different sizes, several row groups each; read with small splits.
    sizes = {"a.parquet": 5000, "b.parquet": 3, "c.parquet": 12000}
    start = 0
    for name, n in sizes.items():
        pq.write_table(pa.table({"v": list(range(start, start + n))}), tmp_path / name, row_group_size=700)
        start += n
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = spark.read.parquet(str(tmp_path)).select(
            "v", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        got = stored_order_rank(df.filter(F.col("v") % 7 != 3), "_file", "_row", "rank").toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = got.sort_values("v")
    assert got["rank"].tolist() == list(range(1, len(got) + 1))


def test_null_group_is_ranked_too(spark):
    rows = [(i, None if i % 3 == 0 else i % 2, float(i % 5)) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, g int, v double")
    got = global_rank(df, ["v", "k"], ["g"], "r").toPandas()
    assert len(got) == 60
    for _, grp in got.groupby(got.g.fillna(-1)):
        assert sorted(grp.r) == list(range(1, len(grp) + 1))
        assert grp.sort_values(["v", "k"]).r.tolist() == list(range(1, len(grp) + 1))


def test_rank_offsets_join_without_broadcast(spark):
    # Force the shuffle-join path by allowing no table to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, i % 4, float(i % 7)) for i in range(200)]
        df = spark.createDataFrame(rows, "k long, g int, v double")
        got = global_rank(df, ["v", "k"], ["g"], "r", partitions=5).toPandas()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for _, grp in got.groupby("g"):
        assert grp.sort_values(["v", "k"]).r.tolist() == list(range(1, len(grp) + 1))


def test_group_sizes_come_from_stored_ranks(spark, tmp_path):
    """The input is read again for its nulls only, not to count each group."""
    spark.range(50).select(F.col("id").alias("row_order"), (F.col("id") % 3).cast("string").alias("column_name"), F.when(
        F.col("id") % 7 > 0, F.col("id") % 5).cast("double").alias("value")).write.parquet(f"{tmp_path}/values-of-rows")
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        ranked = rank_values(spark.read.parquet(f"{tmp_path}/values-of-rows"), "row_order")
        assert ranked._jdf.queryExecution().executedPlan().toString().count("values-of-rows") == 1
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    sizes = {r.column_name: r.n for r in ranked.select("column_name", "n").distinct().collect()}
    assert sizes == {str(g): sum(i % 7 > 0 for i in range(g, 50, 3)) for g in range(3)}
