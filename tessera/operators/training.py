"""Distributed training of the networks in :mod:`tessera.operators.networks`.

Rows are dealt into ``shards`` by a hash of their key, one shard per partition. In a round every shard
trains on its own training rows, starting from the common weights; then the weights are averaged over
the shards by their row counts (local SGD with model averaging). A round is a part of an epoch where a
configuration asks for several ``averages`` an epoch, or a few whole epochs. A shard takes its share of
each mini-batch, so an epoch has as many steps as sequential training, and one shard is exactly
sequential training. Adam divides a gradient by its own size, noise included, and the noise of a share
is larger by the root of the number of shards; its rate grows by that factor, so that the average moves
as far as sequential training does. Several networks, each with rows of its own, can train side by side in the same
passes.

The averaged weights of every epoch are scored on all training and test rows in the pass that trains
the next one, and are then appended, with their losses, to the run's checkpoints while training goes on.

A table too large for that gets more shards, each of bounded size, so that neither a task's memory nor
its time grows with the table. Such a shard trains on whole mini-batches of its own rows. A perceptron's
mini-batch is so small that most of a step is overhead; several replicas of it therefore take their steps
at once in a task, each on mini-batches of its own, and are averaged like shards. They compute in float32.

A task holds its shard and visits it in each epoch's order. The driver receives weights and sums only,
of many shards after tasks have merged them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators import networks as N
from tessera.session import checkpointed, ship_package

HISTORY_SCHEMA = "epoch int, split string, n bigint, loss double, accuracy double"
CHECKPOINT_SCHEMA = ("run int, epoch int, model int, config string, params array<double>, opt_m array<double>, "
                     "opt_v array<double>, t bigint, "
                     "history array<struct<split: string, n: bigint, loss: double, accuracy: double>>")
#: Most rows, and most values of ``x``, that a shard of a large table holds. Small shards keep all cores busy to the end.
SHARD_ROWS, SHARD_VALUES = 96_000, 8_000_000
#: Most rows of a large table that one replica of a perceptron visits in an epoch.
REPLICA_ROWS = 32_000
#: The results of more shards than this are merged by so many tasks for each network and epoch before they reach the driver.
MERGED_SHARDS, MERGERS = 16, 4
#: Mini-batches whose rows are gathered at once.
GATHERED = 32
#: Stand for an epoch in the visits of rows that are only scored.
SCORED = {"train": -2, "test": -1}


@dataclass
class TrainConfig:
    """What to train and how: architecture, loss, initialisation, optimiser and schedule.

    ``shards`` is the number of tasks that train side by side, each with its share of every mini-batch.
    A table of more rows than they can hold gets as many shards as it needs, and ``whole_batches``: each
    shard then takes mini-batches of its own, and deals them to so many ``replicas`` of the network.
    These numbers never depend on the cluster.
    With ``averages`` above 1, the weights of the shards meet that often within each epoch; otherwise
    they meet after ``epochs_per_round`` epochs.
    """

    arch: N.Architecture
    loss: str
    init: str
    optimizer: N.Optimizer
    batch_size: int
    epochs: int
    seed: int = 42
    reset_moments_each_epoch: bool = False
    shards: int = 4
    averages: int = 1
    epochs_per_round: int = 1
    whole_batches: bool = False
    replicas: int = 1
    eval_batch: int = 1024
    dtype: str = "float64"  # arithmetic inside tasks; weights travel and are stored as float64


@dataclass
class TrainResult:
    params: dict[str, np.ndarray]
    history: list[dict] = field(default_factory=list)
    epochs_done: int = 0
    resumed_from: int | None = None


@dataclass
class _State:
    """Flat weights, optimiser moments and step count after an epoch."""

    params: np.ndarray
    opt_m: np.ndarray
    opt_v: np.ndarray
    t: int = 0


@dataclass
class _Shard:
    """The rows of a task: inputs, targets, whether they train or test, and their sort keys in each epoch.

    Without sort keys, an epoch visits the rows in an order drawn from its number and the seed.
    """

    x: np.ndarray
    y: np.ndarray
    train: np.ndarray
    trained: np.ndarray
    orders: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], dtype: str) -> _Shard:
        parts = []
        for batch in batches:
            flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            parts.append((flat("x").astype(dtype), column("y").astype(dtype), column("train"), column("trained"), flat("orders")))
        return cls(*map(np.concatenate, zip(*parts)))


class _Joined:
    """Tensors of a network that share one array for all weights and one for all biases.

    An optimiser then takes a few operations a step, not a few for each tensor. With ``replicas`` above
    1, arrays and tensors have a first axis for them.
    """

    def __init__(self, arch: N.Architecture, flat: np.ndarray, dtype: str, replicas: int = 1) -> None:
        tensors = N.unflatten(flat, arch)
        biases = [n for n in tensors if n.startswith("b") or n.endswith("_b")]
        self.names = {"W": [n for n in tensors if n not in biases], "b": biases}
        self.arrays = self.join({n: a.astype(dtype) for n, a in tensors.items()})
        if replicas > 1:
            self.arrays = {kind: np.tile(a, (replicas, 1)) for kind, a in self.arrays.items()}
        self.tensors = {}
        for kind, names in self.names.items():
            ends = np.cumsum([tensors[n].size for n in names])
            for n, part in zip(names, np.split(self.arrays[kind], ends[:-1], axis=-1)):
                # A bias of replicas keeps an axis for the rows of a mini-batch.
                rows = (1,) if replicas > 1 and kind == "b" else ()
                self.tensors[n] = part.reshape(*part.shape[:-1], *rows, *tensors[n].shape)

    def join(self, tensors: dict[str, np.ndarray], replicas: tuple[int, ...] = ()) -> dict[str, np.ndarray]:
        return {kind: np.concatenate([tensors[n].reshape(*replicas, -1) for n in names], axis=-1)
                for kind, names in self.names.items()}

    def mean(self, arch: N.Architecture) -> np.ndarray:
        """All tensors in one array, averaged over the replicas."""
        return N.flatten({n: a.mean(axis=0) if a.ndim > len(arch.shapes[n]) else a for n, a in self.tensors.items()}, arch)


def _visits(cfg: TrainConfig, start: _State, scored: list[np.ndarray], fresh: bool, epochs: Sequence[int],
            shard: _Shard) -> Iterator[dict]:
    """Score a shard's rows with earlier weights, then train on them, epoch by epoch.

    Gives loss and hits for each of ``scored`` and split, then weights and moments after each epoch.
    ``fresh`` says that the first epoch begins here, and does not go on from an earlier part.
    """
    arch = cfg.arch
    parts = 1 if cfg.whole_batches else cfg.shards
    share, trained = max(1, cfg.batch_size // parts), np.flatnonzero(shard.trained)
    replicas = max(1, min(cfg.replicas, len(trained) // share))
    params, m, v = (_Joined(arch, flat, cfg.dtype, replicas) for flat in (start.params, start.opt_m, start.opt_v))
    moments = {"m_" + k: a for k, a in m.arrays.items()} | {"v_" + k: a for k, a in v.arrays.items()}
    state: dict = {"t": start.t} | moments
    for at, flat in enumerate(scored):
        weights = {k: a.astype(cfg.dtype) for k, a in N.unflatten(flat, arch).items()}
        for split, rows in (("train", np.flatnonzero(shard.train)), ("test", np.flatnonzero(~shard.train))):
            loss, correct = 0.0, 0
            for i in range(0, len(rows), cfg.eval_batch):
                x, y = shard.x[rows[i:i + cfg.eval_batch]], shard.y[rows[i:i + cfg.eval_batch]]
                scores = N.forward(arch, weights, x).astype(np.float64)
                right = N.row_correct(cfg.loss, scores, y)
                loss += float(N.row_losses(cfg.loss, scores, y).sum())
                correct += int(right.sum()) if right is not None else 0
            if len(rows):
                yield {"visit": SCORED[split], "at": at, "n": len(rows), "loss": loss, "correct": correct}

    def after(epoch, n):
        flat = np.concatenate([p.mean(arch) for p in (params, m, v)])
        return {"visit": epoch, "n": n, "state": flat.tobytes(), "t": int(state.get("t", 0))}

    optimizer = cfg.optimizer if cfg.optimizer.name == "sgd" else replace(cfg.optimizer, lr=cfg.optimizer.lr * parts ** 0.5)

    def step(x, y, tensors, arrays, state, replicas=()):
        scores, cache = N.forward(arch, tensors, x, keep=True)
        gradients = N.backward(arch, tensors, cache, N.score_gradient(cfg.loss, scores, y))
        # The weight penalty is per row of the whole mini-batch, of which this may be one shard's part.
        optimizer.step(arrays, params.join(gradients, replicas), state, y.shape[-1] * parts)

    def step_some(x, y, first, count, t):
        """A step of ``count`` replicas, each on its part of the rows."""
        some = slice(first, first + count)
        pick = lambda arrays: {k: a[some] for k, a in arrays.items()}
        step(x.reshape(count, -1, x.shape[1]), y.reshape(count, -1), pick(params.tensors), pick(params.arrays),
             {"t": t} | pick(moments), (count,))

    for at, epoch in enumerate(epochs if len(trained) else ()):
        if cfg.reset_moments_each_epoch and (at or fresh):
            for moment in moments.values():
                moment[:] = 0
            state = {"t": 0} | moments
        order = (trained[np.argsort(shard.orders[trained, at], kind="stable")] if shard.orders.shape[1]
                 else np.random.default_rng((cfg.seed, epoch)).permutation(trained))
        for i in range(0, len(order), GATHERED * share * replicas):
            ahead = order[i:i + GATHERED * share * replicas]
            xs, ys = shard.x.take(ahead, axis=0), shard.y.take(ahead)
            for j in range(0, len(ahead), share * replicas):
                x, y = xs[j:j + share * replicas], ys[j:j + share * replicas]
                if replicas == 1:
                    step(x, y, params.tensors, params.arrays, state)
                    continue
                # At the end of an epoch, the last mini-batch may be short, and some replicas may have none.
                whole = len(y) // share
                if whole:
                    step_some(x[:whole * share], y[:whole * share], 0, whole, state["t"])
                if len(y) % share:
                    step_some(x[whole * share:], y[whole * share:], whole, 1, state["t"])
                state["t"] += 1
        yield after(epoch, len(trained))


def _merged(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Results of several shards as one for each network and visit: sums, and weights averaged by rows."""
    merged: dict[tuple, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            key = row["model"], row["visit"], row["at"]
            state = None if row["state"] is None else np.frombuffer(row["state"]) * row["n"]
            if key not in merged:
                merged[key] = row | {"state": state}
                continue
            known = merged[key]
            known["n"] += row["n"]
            if state is None:
                known["loss"], known["correct"] = known["loss"] + row["loss"], known["correct"] + row["correct"]
            else:
                known["state"], known["t"] = known["state"] + state, max(known["t"], row["t"])
    for row in merged.values():
        state = None if row["state"] is None else (row["state"] / row["n"]).tobytes()
        yield pa.RecordBatch.from_pylist([row | {"state": state}], schema=schema)


def _of_model(values: Sequence[int]) -> F.Column:
    """The value of a row's model."""
    return F.lit(values[0]) if len(values) == 1 else F.element_at(F.array(*map(F.lit, values)), F.col("model") + 1)


def deal_shards(rows: DataFrame, *cfgs: TrainConfig) -> DataFrame:
    """Rows dealt into the shards of their model by a hash of their key, split by split, and checkpointed."""
    first = np.cumsum([0, *(c.shards for c in cfgs)]).tolist()
    place = F.pmod(F.xxhash64(_of_model([c.seed for c in cfgs]), "key"), _of_model([c.shards for c in cfgs]))
    return checkpointed(rows.repartitionById(first[-1], (_of_model(first[:-1]) + place).cast("int"))
                        .sortWithinPartitions("split", "key"))


def _sized(data: DataFrame, cfgs: Sequence[TrainConfig]) -> list[TrainConfig]:
    """The configurations, with more shards where a network's rows do not fit into those it has."""
    sizes = {r["model"]: r for r in data.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("width")).collect()}
    out = []
    for model, cfg in enumerate(cfgs):
        n, width = (sizes[model]["n"], sizes[model]["width"]) if model in sizes else (0, 0)
        shards = max(cfg.shards, -(-n // max(1, min(SHARD_ROWS, SHARD_VALUES // max(1, width)))))
        replicas = max(1, -(-n // (shards * REPLICA_ROWS))) if cfg.arch.kind == "mlp" else 1
        if shards > cfg.shards or replicas > 1:
            cfg = replace(cfg, shards=shards, replicas=replicas, whole_batches=True, dtype="float32" if replicas > 1 else cfg.dtype)
        out.append(cfg)
    return out


def epoch_order(seed: int | F.Column, epoch) -> F.Column:
    """Sort key that puts rows into the order in which an epoch visits them."""
    return F.xxhash64(seed if isinstance(seed, F.Column) else F.lit(seed),
                      F.lit(epoch) if isinstance(epoch, int) else epoch, "key")


def _pass(shards: DataFrame, cfgs: Sequence[TrainConfig], start: list[_State], scored: list[list[_State]],
          epochs: Sequence[int], part: int = 0) -> tuple[list[list[_State]], list[list[list[dict]]]]:
    """One pass over the shards: score the states of earlier epochs, then train the given epochs.

    Returns, for each epoch, the averaged state of every model, and for each of ``scored`` the history
    of every model.
    """
    sc = shards.sparkSession.sparkContext
    known = sc.broadcast([(c, s, [states[i].params for states in scored], part == 0, epochs)
                          for i, (c, s) in enumerate(zip(cfgs, start))])
    schema = pa.schema({"model": pa.int32(), "visit": pa.int32(), "at": pa.int32(), "n": pa.int64(), "state": pa.binary(),
                        "t": pa.int64(), "loss": pa.float64(), "correct": pa.int64()})
    result = "model int, visit int, at int, n long, state binary, t long, loss double, correct long"

    def work(batches):
        batches = (b for b in batches if b.num_rows)
        for first in batches:  # a shard holds the rows of one model
            model = first.column("model")[0].as_py()
            shard = _Shard.of(chain([first], batches), known.value[model][0].dtype)
            for row in _visits(*known.value[model], shard):
                yield pa.RecordBatch.from_pylist([row | {"model": model}], schema=schema)

    seed, averages = _of_model([c.seed for c in cfgs]), cfgs[0].averages
    train = F.col("split") == "train"
    trained = train if epochs else F.lit(False)
    if averages > 1 and epochs:
        trained &= F.pmod(F.xxhash64(seed, F.lit("part"), F.lit(epochs[0]), "key"), F.lit(averages)) == part
    # The rows of a large table keep their shard, so it can order them itself.
    sorted_by = () if all(c.whole_batches for c in cfgs) else epochs
    rows = shards.select("model", "x", "y", train.alias("train"), trained.alias("trained"), F.array(
        *[epoch_order(seed, epoch) for epoch in sorted_by]).cast("array<bigint>").alias("orders")).mapInArrow(work, result)
    if sum(c.shards for c in cfgs) > MERGED_SHARDS:
        rows = rows.withColumn("_merger", F.spark_partition_id() % MERGERS).repartition("model", "visit", "at", "_merger").drop(
            "_merger").mapInArrow(lambda batches: _merged(batches, schema), result)
    rows = rows.collect()
    known.unpersist()

    fitted = []
    for epoch in epochs:
        start = list(start)
        for model in range(len(cfgs)):
            here = [r for r in rows if r["visit"] == epoch and r["model"] == model]
            if here:
                mean = np.average([np.frombuffer(r["state"]) for r in here], axis=0, weights=[r["n"] for r in here])
                start[model] = _State(*np.split(mean, 3), t=max(r["t"] for r in here))
        fitted.append(start)
    return fitted, [[_history(cfg, [r for r in rows if r["at"] == at and r["model"] == model])
                     for model, cfg in enumerate(cfgs)] for at in range(len(scored))]


def _history(cfg: TrainConfig, sums: list[Row]) -> list[dict]:
    """Loss and accuracy of one state on each split, from the shards' sums."""
    out = []
    for split, visit in SCORED.items():
        here = [r for r in sums if r["visit"] == visit]
        n = sum(r["n"] for r in here)
        if n:
            hits = sum(r["correct"] for r in here) / n if cfg.loss in ("bce", "softmax_ce") else None
            out.append({"split": split, "n": n, "loss": sum(r["loss"] for r in here) / n, "accuracy": hits})
    return out


def _checkpoints(spark: SparkSession, run_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{run_dir}/checkpoints")
    except AnalysisException:  # no run has been started here
        return None


def _latest(spark: SparkSession, run_dir: str) -> list[Row]:
    """The newest checkpoint of the newest run, a row for each model."""
    saved = _checkpoints(spark, run_dir)
    last = None if saved is None else saved.select("run", "epoch").orderBy(F.desc("run"), F.desc("epoch")).first()
    return [] if last is None else saved.filter(
        (F.col("run") == last["run"]) & (F.col("epoch") == last["epoch"])).orderBy("model").collect()


def train(spark: SparkSession, data: DataFrame, cfg: TrainConfig, run_dir: str,
          stop_after: int | None = None) -> TrainResult:
    """Train on rows ``(key, x array, y, split)``; 'test' rows are only evaluated.

    ``run_dir`` holds the checkpoints of all runs of one job on one input. If its latest run stopped
    before its last epoch and had the same configuration, this call resumes it from the last
    completed epoch; otherwise a new run starts. ``stop_after`` ends the run after that many epochs,
    as an interruption would.
    """
    return train_side_by_side(spark, data.withColumn("model", F.lit(0)), [cfg], run_dir, stop_after)[0]


def train_side_by_side(spark: SparkSession, data: DataFrame, cfgs: Sequence[TrainConfig], run_dir: str,
                       stop_after: int | None = None) -> list[TrainResult]:
    """Train several networks in the same passes, network ``i`` on the rows whose ``model`` is ``i``.

    Works like :func:`train` for each of them. Their schedules (epochs, averages, epochs per round) agree.
    """
    if len({(c.epochs, c.averages, c.epochs_per_round) for c in cfgs}) != 1:
        raise ValueError("networks that train side by side need the same schedule")
    ship_package(spark)
    cfgs = _sized(data, cfgs)
    cfg, configs = cfgs[0], [repr(c) for c in cfgs]
    x = F.col("x").cast("array<float>") if all(c.dtype == "float32" for c in cfgs) else F.col("x")
    shards = deal_shards(data.select(F.col("model").cast("int").alias("model"), "key", x.alias("x"),
                                     F.col("y").cast("double").alias("y"), "split"), *cfgs)
    states, epoch, resumed = [], 0, None
    for c in cfgs:
        start = N.flatten(N.initial_params(c.arch, c.init, c.seed), c.arch)
        states.append(_State(start, np.zeros_like(start), np.zeros_like(start)))
    last = _latest(spark, run_dir)
    run = last[0]["run"] + 1 if last else 1
    if last and last[0]["epoch"] < cfg.epochs and [r["config"] for r in last] == configs:
        states = [_State(*(np.array(r[c]) for c in ("params", "opt_m", "opt_v")), t=r["t"]) for r in last]
        run, epoch, resumed = last[0]["run"], last[0]["epoch"], last[0]["epoch"]
    end = cfg.epochs if stop_after is None else min(cfg.epochs, stop_after)

    def save(first: int, scored: list[list[_State]], histories: list[list[list[dict]]]) -> None:
        points = [(run, first + i, model, configs[model], s.params.tolist(), s.opt_m.tolist(), s.opt_v.tolist(), s.t, h)
                  for i, (at, history) in enumerate(zip(scored, histories)) for model, (s, h) in enumerate(zip(at, history))]
        spark.createDataFrame(points, CHECKPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run_dir}/checkpoints")

    scored: list[list[_State]] = []
    saving: Future | None = None
    with ThreadPoolExecutor(1) as writer:
        while epoch < end or scored:
            epochs = range(epoch + 1, min(epoch + (cfg.epochs_per_round if cfg.averages == 1 else 1), end) + 1)
            fitted, histories = _pass(shards, cfgs, states, scored, epochs)
            if scored:
                if saving is not None:
                    saving.result()
                saving = writer.submit(save, epoch - len(scored) + 1, scored, histories)
            for part in range(1, cfg.averages if epochs else 1):
                fitted, _ = _pass(shards, cfgs, fitted[-1], [], epochs, part)
            scored, states, epoch = fitted, (fitted or [states])[-1], epoch + len(epochs)
        if saving is not None:
            saving.result()
    return [TrainResult(N.unflatten(s.params, c.arch), read_history(spark, run_dir, model), epoch, resumed)
            for model, (c, s) in enumerate(zip(cfgs, states))]


def read_history(spark: SparkSession, run_dir: str, model: int = 0) -> list[dict]:
    """History rows of the latest run, one per completed epoch and split."""
    last = _latest(spark, run_dir)
    if not last:
        return []
    rows = _checkpoints(spark, run_dir).filter((F.col("run") == last[0]["run"]) & (F.col("model") == model))
    return [r.asDict() for r in rows.select("epoch", F.inline("history")).orderBy("epoch", "split").collect()]


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    return spark.createDataFrame(history, HISTORY_SCHEMA)
