"""Distributed training: exactness on one shard, learning a planted signal, resuming."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import networks as N
from tessera.operators import training
from tessera.operators.training import TrainConfig, deal_shards, epoch_order, read_history, train, train_side_by_side


def _rows(spark, n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] - 0.5 * x[:, 1] + 0.1 * rng.normal(size=n) > 0).astype(float)
    split = np.where(np.arange(n) % 5 == 0, "test", "train")
    return spark.createDataFrame([(i, x[i].tolist(), float(y[i]), split[i]) for i in range(n)],
                                 "key long, x array<double>, y double, split string"), x, y, split


def _cfg(**kw):
    base = dict(arch=N.Architecture("mlp", (4, 8, 1), "relu", "sigmoid"), loss="bce", init="he_normal",
                optimizer=N.Optimizer("sgd", 0.1), batch_size=32, epochs=3, seed=1)
    base.update(kw)
    return TrainConfig(**base)


def test_single_shard_equals_sequential_training(spark, tmp_path):
    df, x, y, split = _rows(spark)
    cfg = _cfg(shards=1)
    result = train(spark, df, cfg, str(tmp_path / "run"))
    params = N.initial_params(cfg.arch, cfg.init, cfg.seed)
    for e in range(1, cfg.epochs + 1):
        visits = df.filter("split = 'train'").orderBy(epoch_order(cfg.seed, e), "key").select("key").collect()
        order = np.array([r.key for r in visits])
        for i in range(0, len(order), cfg.batch_size):
            idx = order[i:i + cfg.batch_size]
            s, c = N.forward(cfg.arch, params, x[idx], keep=True)
            _, d = N.loss_and_grad("bce", s, y[idx])
            cfg.optimizer.step(params, N.backward(cfg.arch, params, c, d), {}, len(idx))
    for k in params:
        assert np.allclose(params[k], result.params[k])
    for name in ("train", "test"):
        here = split == name
        loss = N.row_losses("bce", N.forward(cfg.arch, params, x[here]), y[here]).mean()
        last = next(h for h in result.history if h["epoch"] == 3 and h["split"] == name)
        assert np.isclose(last["loss"], loss) and last["n"] == here.sum()
    assert len(result.history) == 6


def test_learns_on_many_shards_and_resumes(spark, tmp_path):
    df, *_ = _rows(spark, 2000, 1)
    cfg = _cfg(shards=5, epochs=6, optimizer=N.Optimizer("adam", 0.01))
    run = str(tmp_path / "run")
    first = train(spark, df, cfg, run, stop_after=2)
    assert first.epochs_done == 2
    second = train(spark, df, cfg, run)
    assert second.resumed_from == 2 and second.epochs_done == 6
    hist = read_history(spark, run)
    test = [h for h in hist if h["split"] == "test"]
    assert [h["epoch"] for h in test] == [1, 2, 3, 4, 5, 6]
    assert test[-1]["accuracy"] > 0.85 and test[-1]["loss"] < test[0]["loss"]


def test_rounds_of_several_epochs_record_and_checkpoint_every_epoch(spark, tmp_path):
    df, *_ = _rows(spark, 300, 2)
    run = str(tmp_path / "run")
    whole = train(spark, df, _cfg(shards=3, epochs=5, epochs_per_round=3), run)
    points = [r.epoch for r in spark.read.parquet(f"{run}/checkpoints").orderBy("epoch").collect()]
    assert points == [1, 2, 3, 4, 5]
    assert [(h["epoch"], h["split"], h["n"]) for h in whole.history] == [
        (e, s, n) for e in range(1, 6) for s, n in (("test", 60), ("train", 240))]


def test_stopped_run_ends_like_an_uninterrupted_one_and_a_finished_run_starts_afresh(spark, tmp_path):
    df, *_ = _rows(spark, 300, 2)
    cfg = _cfg(shards=3, epochs=4, optimizer=N.Optimizer("adam", 0.01))
    whole = train(spark, df, cfg, str(tmp_path / "whole"))
    stopped = str(tmp_path / "stopped")
    train(spark, df, cfg, stopped, stop_after=2)
    resumed = train(spark, df, cfg, stopped)
    assert resumed.resumed_from == 2
    again = train(spark, df, cfg, stopped)
    assert again.resumed_from is None and len(again.history) == 8
    for k in whole.params:
        assert np.allclose(whole.params[k], resumed.params[k]) and np.allclose(whole.params[k], again.params[k])


def test_another_configuration_does_not_resume(spark, tmp_path):
    df, *_ = _rows(spark, 100, 3)
    run = str(tmp_path / "run")
    train(spark, df, _cfg(), run, stop_after=1)
    assert train(spark, df, _cfg(batch_size=16), run).resumed_from is None


def test_every_shard_has_a_partition_of_its_own(spark):
    df, *_ = _rows(spark, 2000, 4)
    sizes = deal_shards(df.withColumn("model", F.lit(0)), _cfg(shards=16)).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 200


def test_more_shards_than_rows(spark, tmp_path):
    df, *_ = _rows(spark, 6, 5)
    result = train(spark, df, _cfg(shards=8), str(tmp_path / "run"))
    assert [h["epoch"] for h in result.history if h["split"] == "train"] == [1, 2, 3]


def test_a_large_table_gets_shards_of_bounded_size(spark, tmp_path, monkeypatch):
    """More rows make more shards, not larger ones; their merged results are those of all rows."""
    df, *_ = _rows(spark, 2000, 1)
    monkeypatch.setattr(training, "SHARD_ROWS", 100)
    sizes = []
    deal = training.deal_shards
    monkeypatch.setattr(training, "deal_shards", lambda *a: (dealt := deal(*a), sizes.extend(
        r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()))[0])
    cfg = _cfg(shards=2, epochs=4, epochs_per_round=2, optimizer=N.Optimizer("adam", 0.1))
    merged = train(spark, df, cfg, str(tmp_path / "merged"))
    assert len(sizes) == 20 and max(sizes) < 200
    assert [h["n"] for h in merged.history] == [400, 1600] * 4
    assert merged.history[-2]["accuracy"] > 0.85
    monkeypatch.setattr(training, "MERGED_SHARDS", 100)
    collected = train(spark, df, cfg, str(tmp_path / "collected"))
    assert all(np.allclose(merged.params[k], collected.params[k]) for k in merged.params)
    assert np.allclose([h["loss"] for h in merged.history], [h["loss"] for h in collected.history])


def test_parts_of_an_epoch_cover_its_rows_once(spark, tmp_path):
    """With one shard, averaging within the epoch is sequential training in another order."""
    df, x, y, split = _rows(spark, 300, 6)
    cfg = _cfg(shards=1, averages=3, epochs=1, batch_size=1000, optimizer=N.Optimizer("sgd", 0.1))
    result = train(spark, df, cfg, str(tmp_path / "run"))
    parts = df.filter("split = 'train'").select("key", F.pmod(F.xxhash64(F.lit(1), F.lit("part"), F.lit(1), "key"), F.lit(3)).alias("p"))
    keys = {p: [r.key for r in parts.filter(F.col("p") == p).collect()] for p in range(3)}
    params = N.initial_params(cfg.arch, cfg.init, cfg.seed)
    for p in range(3):
        s, c = N.forward(cfg.arch, params, x[keys[p]], keep=True)
        _, d = N.loss_and_grad("bce", s, y[keys[p]])
        cfg.optimizer.step(params, N.backward(cfg.arch, params, c, d), {}, len(keys[p]))
    assert sum(map(len, keys.values())) == 240 and all(np.allclose(params[k], result.params[k]) for k in params)


def test_networks_side_by_side_train_as_they_do_alone(spark, tmp_path):
    (one, *_), (two, *_) = _rows(spark, 300, 7), _rows(spark, 200, 8)
    cfgs = [_cfg(shards=2), _cfg(shards=3, optimizer=N.Optimizer("adam", 0.01), reset_moments_each_epoch=True, seed=4)]
    both = one.withColumn("model", F.lit(0)).unionByName(two.withColumn("model", F.lit(1)))
    together = train_side_by_side(spark, both, cfgs, str(tmp_path / "both"))
    for i, (df, cfg, result) in enumerate(zip((one, two), cfgs, together)):
        alone = train(spark, df, cfg, str(tmp_path / f"alone{i}"))
        assert all(np.allclose(alone.params[k], result.params[k]) for k in alone.params)
        assert [h["n"] for h in alone.history] == [h["n"] for h in result.history]
        assert np.allclose([h["loss"] for h in alone.history], [h["loss"] for h in result.history])


def test_optimiser_steps_all_tensors_at_once(monkeypatch):
    """A step updates one array of weights and one of biases, as it would each tensor by itself."""
    rng = np.random.default_rng(4)
    optimizer = N.Optimizer("adam", 0.01, l2=0.1)
    cfg = training.TrainConfig(N.Architecture("mlp", (3, 5, 4, 1), "tanh"), "mse", "glorot_normal", optimizer, batch_size=8, epochs=1, shards=1)
    x, y, order = rng.normal(size=(300, 3)), rng.normal(size=300), rng.permutation(300)
    params = N.initial_params(cfg.arch, cfg.init, 1)
    start, state = N.flatten(params, cfg.arch), {}
    for i in range(0, 300, 8):
        at = np.argsort(order)[i:i + 8]
        scores, cache = N.forward(cfg.arch, params, x[at], keep=True)
        optimizer.step(params, N.backward(cfg.arch, params, cache, N.loss_and_grad("mse", scores, y[at])[1]), state, len(at))
    step, arrays = N.Optimizer.step, []
    monkeypatch.setattr(N.Optimizer, "step", lambda self, p, *rest: (arrays.append(len(p)), step(self, p, *rest)))
    every = np.ones(300, bool)
    zeros = np.zeros_like(start)
    (visit,) = training._visits(cfg, training._State(start, zeros, zeros), [], True, [1], training._Shard(x, y, every, every, order[:, None]))
    assert set(arrays) == {2}
    np.testing.assert_array_equal(np.split(np.frombuffer(visit["state"]), 3)[0], N.flatten(params, cfg.arch))


def test_replicas_step_at_once_as_they_would_alone(spark):
    """Replicas of a large shard take mini-batches in turn; their average is that of networks trained one by one."""
    rng = np.random.default_rng(5)
    for optimizer in (N.Optimizer("sgd", 0.1), N.Optimizer("adam", 0.01, l2=0.1)):
        cfg = _cfg(optimizer=optimizer, batch_size=8, replicas=3, whole_batches=True)
        n = 3 * 8 * 4 + 13  # the last round has one whole mini-batch, a short one, and none for the third replica
        x, y, order = rng.normal(size=(n, 4)), (rng.random(n) > 0.5).astype(float), rng.permutation(n)
        nets, states = [N.initial_params(cfg.arch, cfg.init, i) for i in (1, 1, 1)], [{"t": 0} for _ in range(3)]
        start = N.flatten(nets[0], cfg.arch)
        for batch in range(-(-n // 8)):
            at, net = np.argsort(order)[batch * 8:batch * 8 + 8], nets[batch % 3]
            scores, cache = N.forward(cfg.arch, net, x[at], keep=True)
            optimizer.step(net, N.backward(cfg.arch, net, cache, N.score_gradient("bce", scores, y[at])), states[batch % 3], len(at))
        every, zeros = np.ones(n, bool), np.zeros_like(start)
        (visit,) = training._visits(cfg, training._State(start, zeros, zeros), [], True, [1], training._Shard(x, y, every, every, order[:, None]))
        found = np.split(np.frombuffer(visit["state"]), 3)[0]
        assert visit["n"] == n and np.allclose(found, np.mean([N.flatten(net, cfg.arch) for net in nets], axis=0))


def test_a_large_table_gets_replicas(spark, tmp_path, monkeypatch):
    """Replicas learn as one network does, and every row still counts in the history."""
    df, *_ = _rows(spark, 2000, 1)
    monkeypatch.setattr(training, "REPLICA_ROWS", 200)
    used = []
    visits = training._sized
    monkeypatch.setattr(training, "_sized", lambda *a: (out := visits(*a), used.extend(out))[0])
    result = train(spark, df, _cfg(shards=2, epochs=6, epochs_per_round=3), str(tmp_path / "run"))
    assert [(c.shards, c.replicas) for c in used] == [(2, 5)]
    assert [h["n"] for h in result.history] == [400, 1600] * 6 and result.history[-2]["accuracy"] > 0.85


def test_shards_of_a_large_table_fill_the_cores_evenly(spark):
    """The busiest of a dozen cores visits few rows more than its share."""
    n = 3_200_000
    data = spark.range(n).select(F.lit(0).alias("model"), F.array(*[F.lit(0.0)] * 7).alias("x"))
    (cfg,) = training._sized(data, [_cfg()])
    for cores in (4, 8, 12):
        assert -(-cfg.shards // cores) * n / cfg.shards < 1.25 * n / cores


def test_a_shard_without_sort_keys_draws_the_order_of_each_epoch(spark):
    """Every row is visited once an epoch, in another order each time, and the same one when run again."""
    cfg = _cfg(batch_size=1, whole_batches=True, optimizer=N.Optimizer("sgd", 0.1))
    rng = np.random.default_rng(6)
    x, y, every = rng.normal(size=(40, 4)), np.ones(40), np.ones(40, bool)
    start = N.flatten(N.initial_params(cfg.arch, cfg.init, 1), cfg.arch)
    shard = training._Shard(x, y, every, every, np.zeros((40, 0), np.int64))
    state = training._State(start, np.zeros_like(start), np.zeros_like(start))
    ends = [next(training._visits(cfg, state, [], True, [epoch], shard))["state"] for epoch in (1, 2, 1)]
    assert ends[0] == ends[2] != ends[1]
    seen, take = [], N.forward
    with_rows = lambda arch, p, rows, keep=False: (seen.extend(rows[:, 0].tolist()), take(arch, p, rows, keep))[1]
    try:
        N.forward = with_rows
        list(training._visits(cfg, state, [], True, [1, 2], shard))
    finally:
        N.forward = take
    assert sorted(seen[:40]) == sorted(seen[40:]) == sorted(x[:, 0].tolist()) and seen[:40] != seen[40:]
