"""Cleaning, exact splits and samples, and standardisation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling
from tessera.operators.clean import drop_duplicate_rows, drop_null_rows, fold_invalid_codes, impute_invalid_with_mode
from tessera.operators.sampling import assign_batches, random_split, sample_exact, stratified_split
from tessera.operators.scaling import fit_scaler, scaler_values, standardize, unstandardize


def test_duplicates_keep_the_first_and_nulls_compare_equal(spark):
    rows = [(1, 10, 1.0, None), (2, 11, 1.0, None), (3, 12, 1.0, 2.0), (4, 13, 1.0, 2.0), (5, 14, None, None)]
    df = spark.createDataFrame(rows, "o long, line long, a double, b double").repartition(3)
    got = sorted(tuple(r) for r in drop_duplicate_rows(df, ["a", "b"], "o").collect())
    assert got == [(1, 10, 1.0, None), (3, 12, 1.0, 2.0), (5, 14, None, None)]


def test_drop_null_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert drop_null_rows(df, ["a", "b"]).count() == 1


def test_fold_and_impute(spark):
    df = spark.createDataFrame([(i, e) for i, e in enumerate([0.0, 1.0, 4.0, 5.0, None, 2.5])], "i int, e double")
    got = [r.e for r in fold_invalid_codes(df, "e", [1.0, 2.0, 3.0, 4.0], 4.0).orderBy("i").collect()]
    assert got == [4.0, 1.0, 4.0, 4.0, 4.0, 4.0]
    sex = spark.createDataFrame([(i, s) for i, s in enumerate([1.0, 1.0, 2.0, 2.0, 9.0])], "i int, s double")
    assert [r.s for r in impute_invalid_with_mode(sex, "s", [1.0, 2.0]).orderBy("i").collect()] == [1, 1, 2, 2, 1]


def test_splits_are_exact_and_partition_independent(spark):
    rows = [(i, 0 if i < 9 else 1) for i in range(23)]
    df = spark.createDataFrame(rows, "k long, c int")
    strat = stratified_split(df, "c", ["k"], 0.2, 42)
    counts = {r.c: r["count"] for r in strat.filter("split = 'test'").groupBy("c").count().collect()}
    assert counts == {0: 1, 1: 2}
    rand = random_split(df, ["k"], 0.2, 42)
    assert rand.filter("split = 'test'").count() == 4
    a = {r.k for r in random_split(df.repartition(1), ["k"], 0.2, 42).filter("split = 'test'").collect()}
    b = {r.k for r in random_split(df.repartition(7), ["k"], 0.2, 42).filter("split = 'test'").collect()}
    assert a == b
    c = {r.k for r in random_split(df, ["k"], 0.2, 7).filter("split = 'test'").collect()}
    assert len(c) == 4


def test_small_class_gets_no_test_row(spark):
    df = spark.createDataFrame([(i, 1) for i in range(4)], "k long, c int")
    assert stratified_split(df, "c", ["k"], 0.2, 42).filter("split = 'test'").count() == 0


def test_sample_exact_and_its_error(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "k long")
    s = sample_exact(df, 17, ["k"], 42)
    assert s.count() == 17 and s.distinct().count() == 17
    with pytest.raises(ValueError, match="k=51.*n=50"):
        sample_exact(df, 51, ["k"], 42)


def test_batches_keep_a_short_last_batch(spark):
    df = spark.createDataFrame([(i,) for i in range(70)], "k long")
    b = assign_batches(df, ["k"], 32, [1, 2], 42)
    for e in (1, 2):
        sizes = sorted((r.batch, r["count"]) for r in b.filter(F.col("epoch") == e).groupBy("batch").count().collect())
        assert sizes == [(0, 32), (1, 32), (2, 6)]
    first = {r.k for r in b.filter("epoch = 1 and batch = 0").collect()}
    second = {r.k for r in b.filter("epoch = 2 and batch = 0").collect()}
    assert first != second


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    scaler = fit_scaler(df, ["a", "b"])
    stats = scaler_values(scaler)
    assert stats == {"a": (2.0, 1.0), "b": (5.0, 1.0)}
    z = standardize(df, stats).collect()
    assert [(r.a, r.b) for r in z] == [(-1.0, 0.0), (1.0, 0.0), (None, None)]
    back = unstandardize(standardize(df, stats), "a", *stats["a"]).collect()
    assert [r.a for r in back] == [1.0, 3.0, None]


def test_stratified_split_treats_null_as_a_class(spark):
    df = spark.createDataFrame([(i, None if i < 10 else 1) for i in range(30)], "k long, c int")
    got = stratified_split(df, "c", ["k"], 0.2, 42)
    assert got.count() == 30
    tests = {r.c: r["count"] for r in got.filter("split = 'test'").groupBy("c").count().collect()}
    assert tests == {None: 2, 1: 4}


def test_proportional_split_and_folds(spark):
    """Both follow the keys alone; sizes are exact in total and within every class, a null class included."""
    sizes = {0: 10, 1: 13, 2: 1, None: 6, 3: 20}
    rows = [(i, c) for i, c in enumerate(c for c, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "id int, c int")
    split = sampling.proportional_split(df, "c", ["id"], 7, 3).collect()
    tested = Counter(r.c for r in split if r.split == "test")
    assert len(split) == 50 and sum(tested.values()) == 8
    assert all(n // 7 <= tested[c] <= -(-n // 7) for c, n in sizes.items())
    folds = Counter((r.c, r.fold) for r in sampling.class_folds(df, "c", ["id"], 5, 3).collect())
    for c, n in sizes.items():
        here = [folds[c, f] for f in range(1, 6)]
        assert sum(here) == n and max(here) - min(here) <= 1
    again = sampling.proportional_split(df.repartition(7), "c", ["id"], 7, 3).collect()
    assert {r.id for r in again if r.split == "test"} == {r.id for r in split if r.split == "test"}
