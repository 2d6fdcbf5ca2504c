"""Laws that the fitting jobs must keep on stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.training import train
from tessera.plans import credit, networks, trees

TOTALS = ["accuracy", "macro avg", "weighted avg"]


def test_default_network_resumes_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    def stopping(*args, **kwargs):
        train(*args, **kwargs | {"stop_after": 3})
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(networks, "train", stopping)
        networks.credit_default_job(spark, small_dir, str(tmp_path))
    (row,) = networks.credit_default_job(spark, small_dir, str(tmp_path)).collect()
    saved = spark.read.parquet(f"{tmp_path}/run/checkpoints")
    assert [tuple(r) for r in saved.select("run", "epoch").orderBy("epoch").collect()] == [(1, e) for e in range(1, 51)]
    history = spark.read.parquet(f"{tmp_path}/history")
    assert history.count() == 100 and history.select("epoch", "split").distinct().count() == 100
    test_rows = history.filter("split = 'test'").first().n
    assert row.tn + row.fp + row.fn + row.tp == test_rows
    assert row.log_loss < math.log(2) and row.accuracy >= (row.tn + row.fp) / test_rows - 0.01


def test_wine_regression_beats_the_mean(spark, mid_dir, tmp_path):
    (row,) = networks.wine_quality_regression_job(spark, mid_dir, str(tmp_path)).collect()
    assert row.rmse == pytest.approx(math.sqrt(row.mse)) and row.mae <= row.rmse and row.r2 > 0
    assert spark.read.parquet(f"{tmp_path}/history").count() == 1000


def test_cross_validation_scores_every_client_once(spark, mid_dir, tmp_path):
    rows = networks.credit_cross_validation(spark, mid_dir, str(tmp_path)).collect()
    assert sorted((r.network, r.fold) for r in rows) == [(n, f) for n in ("adam", "sgd") for f in range(1, 6)]
    cleaned = credit.cleaned_credit(spark, mid_dir).count()
    for name in ("adam", "sgd"):
        here = [r for r in rows if r.network == name]
        assert sum(r.n for r in here) == cleaned
        assert sum(r.log_loss for r in here) < sum(r.baseline_log_loss for r in here)
    chosen = spark.read.parquet(f"{tmp_path}/features").groupBy("fold").count().collect()
    assert len(chosen) == 5 and all(r["count"] == 15 for r in chosen)


def test_digit_networks_compared_on_one_test_set(spark, mid_dir, tmp_path):
    rows = {r.network: r for r in networks.digit_network_comparison(spark, mid_dir, str(tmp_path)).collect()}
    lenet, small = rows["lenet5"], rows["cnn_small"]
    n = lenet.n_train + lenet.n_test
    assert (small.n_train, small.n_test) == (lenet.n_train, lenet.n_test) and lenet.n_test == -(-n // 7)
    assert (lenet.optimizer, lenet.batch_size, small.optimizer, small.batch_size) == ("adam", 64, "sgd", 32)
    assert lenet.test_accuracy >= 0.90 and lenet.test_loss < small.test_loss
    samples = spark.read.parquet(f"{tmp_path}/samples")
    assert {r.run_id: r["count"] for r in samples.groupBy("run_id").count().collect()} == {"lenet5": 16, "cnn_small": 16}
    assert all(len(r.pixels) == 784 and 0 <= min(r.pixels) <= max(r.pixels) <= 1 for r in samples.collect())
    report = spark.read.parquet(f"{tmp_path}/report").filter("row_label = 'accuracy' and run_id = 'lenet5'").first()
    assert report.f1 == pytest.approx(lenet.test_accuracy)
    assert spark.read.parquet(f"{tmp_path}/history").count() == 20


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_small_network_holds_out_a_seventh(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    shapes = {r.tensor: r.shape for r in networks.fit_small_cnn_weights(spark, data_dir, str(tmp_path)).collect()}
    assert shapes["conv1_w"] == [4, 1, 3, 3] and shapes["fc1_w"] == [676, 32] and shapes["fc2_b"] == [10]
    last = {r.split: r.n for r in spark.read.parquet(f"{tmp_path}/history").filter("epoch = 5").collect()}
    assert last["test"] == (last["test"] + last["train"]) // 7
    assert sum(r.n for r in spark.read.parquet(f"{tmp_path}/confusion").collect()) == last["test"]


@pytest.mark.parametrize("job", [networks.digit_classifier_job, networks.small_cnn_digit_job])
def test_digit_reports_list_every_digit(spark, small_dir, tmp_path, job):
    report = {r.row_label: r for r in job(spark, small_dir, str(tmp_path)).collect()}
    assert set(report) == {str(d) for d in range(10)} | set(TOTALS)
    tested = spark.read.parquet(f"{tmp_path}/history").filter("split = 'test'").first().n
    assert sum(report[str(d)].support for d in range(10)) == tested > 0


@pytest.mark.parametrize("shards", [1, 4])
def test_digit_network_learns(spark, mid_dir, tmp_path, shards):
    job = networks.digit_classifier_job(spark, mid_dir, str(tmp_path), shards)
    report = {r.row_label: r for r in job.collect()}
    assert report["accuracy"].f1 >= 0.90


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_tree_counts_every_training_row(spark, data_root, table, tmp_path):
    data_dir = f"{data_root}/{table}"
    nodes = {r.node_id: r for r in trees.fit_wine_tree(spark, data_dir, str(tmp_path / "fit")).collect()}
    _, split = trees._tree_rows(spark, data_dir, str(tmp_path / "rows"))
    classes = {r.quality_class: r["count"] for r in
               split.filter(F.col("split") == "train").groupBy("quality_class").count().collect()}
    assert list(nodes[0].class_counts) == [classes.get(c, 0) for c in range(3)]
    report = trees.wine_tree_job(spark, data_dir, str(tmp_path / "job")).collect()
    assert sorted(r.row_label for r in report) == ["0", "1", "2", *TOTALS]
    assert sum(r.support for r in report if r.row_label in "012") == split.filter(F.col("split") == "test").count()


def test_split_images_are_not_joined_by_their_pixels(spark, tmp_path, monkeypatch):
    """Only the cuts of the split meet the images, so no task sorts pixels."""
    spark.range(3000).select(F.col("id").alias("image_id"), (F.col("id") % 10).cast("int").alias("label"), F.transform(
        F.sequence(F.lit(1), F.lit(784)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(256)).cast("float")).alias("pixels")
    ).write.parquet(f"{tmp_path}/images")
    images = spark.read.parquet(f"{tmp_path}/images")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # holds the cuts, but not the ids of all images
    try:
        for split in (networks.random_digits, networks.digits_by_class, networks.proportional_digits):
            rows = networks.image_training_rows(images, split)
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
            assert rows.filter("split = 'test'").count() in (428, 420, 429) and rows.count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_resumed_run_prepares_its_rows_once(spark, tmp_path, monkeypatch):
    rows = spark.range(60).select(F.col("id").alias("key"), F.array(F.randn(1), F.randn(2)).alias("x"), (F.col("id") % 2).alias("y"),
                                  F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    calls = []
    monkeypatch.setattr(networks, "credit_training_rows", lambda *a: (calls.append(a), (["a", "b"], {"a": (0.0, 1.0), "b": (0.0, 1.0)}, rows))[1])
    history = networks.resume_training_run(spark, "unused", str(tmp_path), stop_at=45).collect()
    assert len(calls) == 1 and len(history) == 100
    assert {(r.interrupted_at, r.resumed_from) for r in history} == {(45, None), (45, 45)}
