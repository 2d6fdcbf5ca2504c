"""Network jobs: fit the credit default classifiers, the wine quality regressors and the digit
image classifiers, score rows with saved networks, and report held-out quality.

Training presets (layers, initialisation, loss, optimiser, batch size, epochs) are stated once
below. Each job prepares a table of ``(key, x, y, split)`` rows with Spark, trains with
:func:`tessera.operators.training.train`, and writes the scaler, the weights, the per-epoch
history and its reports under its output folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.pixels import PIXEL_MEAN, PIXEL_STD
from tessera.operators import metrics as M
from tessera.operators import networks as N
from tessera.operators.ranking import global_rank
from tessera.operators.sampling import class_folds, proportional_split, random_split, stratified_split
from tessera.operators.scaling import fit_scaler, scaler_values, standardize
from tessera.operators.scoring import feature_maps, mlp_architecture, score_images, score_mlp
from tessera.operators.training import HISTORY_SCHEMA, TrainConfig, TrainResult, history_frame, train, train_side_by_side
from tessera.operators.vectors import tree_sum
from tessera.plans import credit, wine
from tessera.session import output_dir, scratch_dir, ship_package, stored
from tessera.sources.credit import CREDIT_TARGET
from tessera.sources.digits import flat_digit_ingest, idx_digit_ingest, shape_flat_images
from tessera.sources.models import load_models, save_models, tensors_frame

SEED = 42
#: Tasks that train a network side by side, unless a job is told otherwise.
SHARDS = 4
WINE_REGRESSION_FEATURES = 7
#: One digit image of so many is held out.
DIGIT_PARTS = 7
SAMPLE_PREDICTIONS = 16
SUMMARY_SCHEMA = ("optimizer string, epochs int, batch_size int, learning_rate double, n_train bigint, n_test bigint, "
                  "train_loss double, test_loss double, train_accuracy double, test_accuracy double")
REPORT_SCHEMA = "row_label string, precision double, recall double, f1 double, support bigint, run_id string"


def credit_sgd(d: int, shards: int = SHARDS) -> TrainConfig:
    """d -> 32 ReLU -> 16 ReLU -> 1 sigmoid; He-normal weights; cross-entropy; SGD 0.01, batch 128, 50 epochs."""
    return TrainConfig(N.Architecture("mlp", (d, 32, 16, 1), "relu", "sigmoid"), "bce", "he_normal",
                       N.Optimizer("sgd", 0.01), batch_size=128, epochs=50, seed=SEED, shards=shards, epochs_per_round=5)


def credit_adam(d: int, shards: int = SHARDS) -> TrainConfig:
    """Same shape; Glorot-uniform; log loss with L2 1e-4; Adam 0.001, batch 200, 50 epochs,
    moments restarted every epoch."""
    return TrainConfig(N.Architecture("mlp", (d, 32, 16, 1), "relu", "sigmoid"), "bce", "glorot_uniform",
                       N.Optimizer("adam", 0.001, l2=1e-4), batch_size=200, epochs=50, seed=SEED, shards=shards,
                       reset_moments_each_epoch=True, epochs_per_round=5)


def wine_sgd(d: int, shards: int = SHARDS) -> TrainConfig:
    """d -> 32 tanh -> 16 tanh -> 1; Glorot-normal; MSE on the standardised target; SGD 0.01, batch 64, 500 epochs."""
    return TrainConfig(N.Architecture("mlp", (d, 32, 16, 1), "tanh", "linear"), "mse", "glorot_normal",
                       N.Optimizer("sgd", 0.01), batch_size=64, epochs=500, seed=SEED, shards=shards, epochs_per_round=20)


def wine_adam(d: int, shards: int = SHARDS) -> TrainConfig:
    """d -> 16 ReLU -> 8 ReLU -> 1; Glorot-uniform; half MSE with L2 1e-4 on the raw target;
    Adam 0.001, batch 200, 500 epochs, moments restarted every epoch."""
    return TrainConfig(N.Architecture("mlp", (d, 16, 8, 1), "relu", "linear"), "half_mse", "glorot_uniform",
                       N.Optimizer("adam", 0.001, l2=1e-4), batch_size=200, epochs=500, seed=SEED, shards=shards,
                       reset_moments_each_epoch=True, epochs_per_round=20)


def small_cnn(shards: int = SHARDS) -> TrainConfig:
    """Conv 1->4 3x3, ReLU, pool, 676 -> 32 ReLU -> 10; normal(0.05); softmax CE; SGD 0.001, batch 32, 5 epochs."""
    return TrainConfig(N.Architecture("small_cnn"), "softmax_ce", "normal_0.05", N.Optimizer("sgd", 0.001),
                       batch_size=32, epochs=5, seed=SEED, shards=shards, dtype="float32")


def lenet5(shards: int = SHARDS) -> TrainConfig:
    """LeNet-5 (tanh, average pooling); fan-in uniform; cross-entropy; Adam 0.001, batch 64, 5 epochs;
    float32 arithmetic, as image networks are usually trained."""
    return TrainConfig(N.Architecture("lenet5"), "softmax_ce", "fan_in_uniform", N.Optimizer("adam", 0.001),
                       batch_size=64, epochs=5, seed=SEED, shards=shards, dtype="float32")


def _tensor_rows(spark: SparkSession, result: TrainResult, extra: dict | None = None) -> DataFrame:
    frame = tensors_frame(spark, "fit", "fit", result.params, extra=extra)
    return frame.select("tensor", "shape", "vals")


# ------------------------------------------------------------------ credit classifier

def credit_training_rows(spark: SparkSession, data_dir: str, out: str):
    """Selected, split and standardised credit rows as ``(key, x, y, split)``, and the scaler."""
    features, clean = credit.selected_features(spark, data_dir, f"{out}/selection")
    split = stratified_split(clean, CREDIT_TARGET, ["source_order"], credit.CREDIT_TEST_FRACTION, SEED)
    split = split.cache()
    scaler = fit_scaler(split.filter(F.col("split") == "train"), features)
    scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    stats = scaler_values(spark.read.parquet(f"{out}/scaler"))
    scaled = standardize(split, stats, features)
    rows = scaled.select(F.col("source_order").alias("key"), F.array(*features).alias("x"),
                         F.col(CREDIT_TARGET).alias("y"), "split")
    return features, stats, rows


def fit_credit_network(spark: SparkSession, data_dir: str, preset, job: str, out_dir: str | None = None,
                       run_dir: str | None = None, stop_after: int | None = None, shards: int = SHARDS, prepared=None):
    """Train on the rows that :func:`credit_training_rows` gives, or has given as ``prepared``."""
    out = output_dir(spark, job, out_dir, data_dir)
    features, stats, rows = prepared or credit_training_rows(spark, data_dir, out)
    cfg = preset(len(features), shards)
    result = train(spark, rows, cfg, run_dir or f"{out}/run", stop_after=stop_after)
    extra = {"input_mean": np.array([stats[f][0] for f in features]),
             "input_std": np.array([stats[f][1] for f in features])}
    model = tensors_frame(spark, job, "mlp_binary", result.params, features, extra)
    save_models(model, f"{out}/model_store")
    history_frame(spark, result.history).write.mode("overwrite").parquet(f"{out}/history")
    return result, rows, features


def fit_classifier_sgd(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of the credit default network trained with plain mini-batch gradient descent."""
    result, _, _ = fit_credit_network(spark, data_dir, credit_sgd, "fit_mlp_classifier_sgd", out_dir, shards=shards)
    return _tensor_rows(spark, result)


def fit_classifier_adam(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of the credit default network trained with Adam and weight decay."""
    result, _, _ = fit_credit_network(spark, data_dir, credit_adam, "fit_mlp_classifier_adam", out_dir, shards=shards)
    return _tensor_rows(spark, result)


def classifier_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train and test loss and accuracy after every epoch of the SGD credit network."""
    result, _, _ = fit_credit_network(spark, data_dir, credit_sgd, "training_history", out_dir, shards=shards)
    return history_frame(spark, result.history)


def _binary_test_report(spark: SparkSession, rows: DataFrame, result: TrainResult, arch) -> DataFrame:
    ship_package(spark)
    bc = spark.sparkContext.broadcast(result.params)

    def apply(batches):
        params = bc.value
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, arch.sizes[0]))
            pdf = pdf.assign(prob=N.sigmoid(N.forward(arch, params, x)) if len(pdf) else [])
            yield pdf[["key", "y", "prob"]]

    test = rows.filter(F.col("split") == "test").mapInPandas(apply, "key long, y double, prob double")
    test = test.withColumn("prediction", (F.col("prob") >= 0.5).cast("int")).withColumn("split", F.lit("test"))
    prf = M.precision_recall_f1(test, ["split"], "y", "prediction")
    acc = M.accuracy(test, ["split"], "y", "prediction").select("split", "accuracy")
    loss = M.binary_log_loss(test, ["split"], "y", "prob").select("split", "log_loss")
    return prf.join(acc, "split").join(loss, "split").select(
        "split", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "log_loss")


def credit_default_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train the SGD default network on the selected credit features; held-out metrics."""
    out = output_dir(spark, "credit_default_job", out_dir, data_dir)
    result, rows, features = fit_credit_network(spark, data_dir, credit_sgd, "credit_default_job", out, shards=shards)
    report = _binary_test_report(spark, rows, result, credit_sgd(len(features)).arch)
    report.write.mode("overwrite").parquet(f"{out}/test_report")
    return spark.read.parquet(f"{out}/test_report")


def resume_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        stop_at: int = 20) -> DataFrame:
    """Stop the SGD default network after ``stop_at`` epochs, restart it from its checkpoint and
    finish. Returns the full history with the epoch each row was resumed from."""
    out = output_dir(spark, "resume_training_run", out_dir, data_dir)
    run_dir = scratch_dir(spark, "resume_training_run")
    prepared = credit_training_rows(spark, data_dir, out)
    first, _, _ = fit_credit_network(spark, data_dir, credit_sgd, "resume_training_run", out, run_dir, stop_at, prepared=prepared)
    second, _, _ = fit_credit_network(spark, data_dir, credit_sgd, "resume_training_run", out, run_dir, prepared=prepared)
    hist = history_frame(spark, second.history)
    return hist.withColumn("resumed_from", F.when(F.col("epoch") > second.resumed_from,
                                                  F.lit(second.resumed_from))).withColumn(
        "interrupted_at", F.lit(first.epochs_done))


def credit_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5,
                            shards: int = SHARDS) -> DataFrame:
    """Compare both default networks by cross-validation: held-out figures of every network and fold.

    Features are selected and scaled on each fold's training rows alone and written to ``features``. All
    networks of all folds then train in the same passes over the rows.
    """
    out = output_dir(spark, "credit_cross_validation", out_dir, data_dir)
    clean = stored(class_folds(credit.cleaned_credit(spark, data_dir), CREDIT_TARGET, ["source_order"], folds, SEED),
                   "credit-folds")

    def prepare(fold: int):
        rows = clean.filter(F.col("fold") != fold)
        ranked = credit.rank_features(rows).filter("selected").orderBy("rank").collect()
        features = [r["feature"] for r in ranked]
        return features, scaler_values(fit_scaler(rows, features)), rows.agg(F.avg(CREDIT_TARGET)).first()[0]

    with ThreadPoolExecutor(folds) as pool:  # the folds' small jobs run beside each other
        prepared = list(pool.map(prepare, range(1, folds + 1)))
    spark.createDataFrame([(fold, rank, name) for fold, (features, *_) in enumerate(prepared, 1)
                           for rank, name in enumerate(features, 1)],
                          "fold int, rank int, feature string").write.mode("overwrite").parquet(f"{out}/features")

    presets = {"sgd": credit_sgd, "adam": credit_adam}
    models = [(name, fold, preset(len(features), shards)) for fold, (features, *_) in enumerate(prepared, 1)
              for name, preset in presets.items()]
    parts = [standardize(clean, stats, features).select(
        F.explode(F.array(*[F.lit(i) for i, m in enumerate(models) if m[1] == fold])).alias("model"),
        F.col("source_order").alias("key"), F.array(*features).alias("x"), F.col(CREDIT_TARGET).alias("y"),
        F.when(F.col("fold") == fold, "test").otherwise("train").alias("split"))
        for fold, (features, stats, _) in enumerate(prepared, 1)]
    rows = reduce(DataFrame.unionByName, parts)
    results = train_side_by_side(spark, rows, [cfg for *_, cfg in models], f"{out}/run")

    known = spark.sparkContext.broadcast([(name, fold, cfg.arch, r.params) for (name, fold, cfg), r in zip(models, results)])

    def score(batches):
        for pdf in batches:
            for model, part in pdf.groupby("model"):
                name, fold, arch, params = known.value[model]
                yield pd.DataFrame({"network": name, "fold": fold, "y": part["y"].to_numpy(),
                                    "prob": N.sigmoid(N.forward(arch, params, np.stack(part["x"].to_numpy())))})

    scored = stored(rows.filter(F.col("split") == "test").select("model", "x", F.col("y").cast("double").alias("y")).mapInPandas(
        score, "network string, fold int, y double, prob double"), "fold-scores")
    share = F.element_at(F.array(*[F.lit(float(share)) for *_, share in prepared]), F.col("fold"))
    scored = scored.withColumn("prediction", (F.col("prob") >= 0.5).cast("int")).withColumn("share", share)
    groups = ["network", "fold"]
    return (M.binary_log_loss(scored, groups, "y", "prob")
            .join(M.binary_log_loss(scored, groups, "y", "share").select(
                *groups, F.col("log_loss").alias("baseline_log_loss")), groups)
            .join(M.accuracy(scored, groups, "y", "prediction").select(*groups, "accuracy"), groups)
            .join(M.precision_recall_f1(scored, groups, "y", "prediction").select(*groups, "f1"), groups))


# ------------------------------------------------------------------ wine regressors

def wine_training_rows(spark: SparkSession, data_dir: str, out: str, scale_target: bool):
    features = wine.top_features(spark, data_dir, WINE_REGRESSION_FEATURES)
    rows = wine.prepared_wine(spark, data_dir).dropna(subset=[*features, "quality"])
    split = random_split(rows, ["color", "line_no"], 0.2, SEED).withColumn("_color", F.col("color")).cache()
    train_rows = split.filter(F.col("split") == "train")
    scaler = fit_scaler(train_rows, [*features, "quality"])
    scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    stats = scaler_values(spark.read.parquet(f"{out}/scaler"))
    scaled = standardize(split, stats, features)
    y = ((F.col("quality") - F.lit(stats["quality"][0])) / F.lit(stats["quality"][1])) if scale_target \
        else F.col("quality").cast("double")
    # Features may include colour itself, so the key uses the unscaled copy.
    key = F.col("_color").cast("long") * F.lit(1 << 40) + F.col("line_no")
    data = scaled.select(key.alias("key"), F.array(*features).alias("x"), y.alias("y"), "split",
                         F.col("_color").alias("color"), "line_no", F.col("quality").cast("double").alias("truth"))
    return features, stats, data


def fit_wine_network(spark: SparkSession, data_dir: str, preset, scale_target: bool, kind: str, job: str,
                     out_dir: str | None = None, shards: int = SHARDS):
    out = output_dir(spark, job, out_dir, data_dir)
    features, stats, data = wine_training_rows(spark, data_dir, out, scale_target)
    cfg = preset(len(features), shards)
    result = train(spark, data.select("key", "x", "y", "split"), cfg, f"{out}/run")
    extra = {"input_mean": np.array([stats[f][0] for f in features]),
             "input_std": np.array([stats[f][1] for f in features])}
    if scale_target:
        extra.update(target_mean=np.array([stats["quality"][0]]), target_std=np.array([stats["quality"][1]]))
    save_models(tensors_frame(spark, job, kind, result.params, features, extra), f"{out}/model_store")
    history_frame(spark, result.history).write.mode("overwrite").parquet(f"{out}/history")
    return result, data, features, stats, cfg


def fit_regressor_sgd(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of the tanh wine regressor (plain gradient descent) with the target scaler."""
    result, _, _, stats, _ = fit_wine_network(spark, data_dir, wine_sgd, True, "mlp_regression_tanh",
                                              "fit_mlp_regressor_sgd", out_dir, shards)
    extra = {"target_mean": np.array([stats["quality"][0]]), "target_std": np.array([stats["quality"][1]])}
    rows = _tensor_rows(spark, result)
    return rows.unionByName(tensors_frame(spark, "fit", "fit", extra).select("tensor", "shape", "vals"))


def fit_regressor_adam(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of the ReLU wine regressor trained with Adam on the raw target."""
    result, *_ = fit_wine_network(spark, data_dir, wine_adam, False, "mlp_regression_relu",
                                  "fit_mlp_regressor_adam", out_dir, shards)
    return _tensor_rows(spark, result)


def wine_quality_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train the tanh regressor on the seven best-ranked wine columns; held-out error in quality units."""
    out = output_dir(spark, "wine_quality_regression_job", out_dir, data_dir)
    result, data, features, stats, cfg = fit_wine_network(spark, data_dir, wine_sgd, True, "mlp_regression_tanh",
                                                          "wine_quality_regression_job", out, shards)
    ship_package(spark)
    bc = spark.sparkContext.broadcast(result.params)
    mean, std = stats["quality"]
    arch = cfg.arch

    def apply(batches):
        params = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            s = N.forward(arch, params, np.stack(pdf["x"].to_numpy()))
            yield pdf[["color", "line_no", "split", "truth"]].assign(prediction=s * std + mean)

    pairs = data.mapInPandas(apply, "color int, line_no long, split string, truth double, prediction double")
    pairs.write.mode("overwrite").parquet(f"{out}/predictions")
    test = spark.read.parquet(f"{out}/predictions").filter(F.col("split") == "test")
    return M.regression_metrics(test, ["split"], "truth", "prediction").select(
        "split", F.col("n").cast("long"), "mse", "rmse", "mae", "r2")


# ------------------------------------------------------------------ digit images

def digit_images(spark: SparkSession, data_dir: str, out: str, source: str = "flat") -> DataFrame:
    """Labelled digit images ``(image_id, label, pixels)`` from the flat rows or from the IDX files.

    IDX images are numbered by (shard, position) so that every image has a unique id.
    """
    if source == "idx":
        files = spark.read.parquet(f"{data_dir.rstrip('/')}/digit_files.parquet")
        table = idx_digit_ingest(spark, files, f"{out}/idx_ingest")
        numbered = global_rank(table, ["shard", "position"], rank_col="image_id")
        return numbered.select("image_id", "label", F.col("pixels").cast("array<float>").alias("pixels"))
    images = flat_digit_ingest(spark, f"{data_dir.rstrip('/')}/digit_images.parquet", f"{out}/ingest")
    return images.filter(F.col("label").isNotNull())


def _normalised(images: DataFrame) -> F.Column:
    return F.transform("pixels", lambda p: (p.cast("double") / 255.0 - PIXEL_MEAN) / PIXEL_STD)


def _image_predictions(spark: SparkSession, rows: DataFrame, names: list[str], results: list[TrainResult],
                       presets: list[TrainConfig]) -> DataFrame:
    """Predicted class of every held-out image by each trained network: ``(run_id, key, label, prediction)``."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast([(name, p.arch, r.params) for name, r, p in zip(names, results, presets)])

    def apply(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            for name, arch, params in bc.value:
                z = np.concatenate([N.forward(arch, params, x[i:i + 512]) for i in range(0, len(x), 512)])
                yield pd.DataFrame({"run_id": name, "key": pdf["key"].to_numpy(), "label": pdf["y"].to_numpy(dtype=np.int32),
                                    "prediction": N.first_argmax(z).astype(np.int32)})

    return rows.filter(F.col("split") == "test").mapInPandas(apply, "run_id string, key long, label int, prediction int")


def _by_run(df: DataFrame, path: str) -> None:
    """Write a table partitioned by run; only the runs at hand are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def random_digits(images: DataFrame) -> DataFrame:
    """Hold out a seventh of all images, rounded down."""
    return random_split(images, ["image_id"], 1.0 / DIGIT_PARTS, SEED)


def digits_by_class(images: DataFrame) -> DataFrame:
    """Hold out a seventh of the images of each digit, rounded down."""
    return stratified_split(images, "label", ["image_id"], 1.0 / DIGIT_PARTS, SEED)


def proportional_digits(images: DataFrame) -> DataFrame:
    """Hold out a seventh of all images, rounded up, with a seventh of each digit."""
    return proportional_split(images, "label", ["image_id"], DIGIT_PARTS, SEED)


def image_training_rows(images: DataFrame, split) -> DataFrame:
    """Split and normalised images as ``(key, x, y, split)``; the pixels stay where they are."""
    # Floats suffice: image networks train in float32, and the shards are half the size.
    return split(images).select(F.col("image_id").alias("key"), _normalised(images).cast("array<float>").alias("x"),
                                F.col("label").cast("double").alias("y"), "split")


def fit_image_networks(spark: SparkSession, data_dir: str, networks: dict[str, tuple[str, TrainConfig]], job: str,
                       out_dir: str | None = None, source: str = "flat", split=digits_by_class) -> tuple[list[TrainResult], str]:
    """Train networks, named with their kind and preset, side by side on the images that ``split`` leaves them.

    Writes, by network: the weights (``model_store``), loss and accuracy after every epoch (``history``),
    settings and final figures (``summary``), the ``confusion`` matrix and class ``report`` of the held-out
    images, and sixteen of them with their prediction and display pixels (``samples``).
    """
    out = output_dir(spark, job, out_dir, data_dir)
    images = digit_images(spark, data_dir, out, source)
    names, presets = list(networks), [preset for _, preset in networks.values()]
    rows = image_training_rows(images, split).cache()
    models = F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))
    results = train_side_by_side(spark, rows.withColumn("model", models), presets, f"{out}/run")

    histories = []
    for (name, (kind, preset)), result in zip(networks.items(), results):
        save_models(tensors_frame(spark, name, kind, result.params), f"{out}/model_store")
        histories += [{"run_id": name} | h for h in result.history]
    history = spark.createDataFrame(histories, f"run_id string, {HISTORY_SCHEMA}")
    _by_run(history, f"{out}/history")
    final = {(h["run_id"], h["split"]): h for h in histories if h["epoch"] == presets[0].epochs}
    figure = lambda name, part, value: final.get((name, part), {}).get(value)
    _by_run(spark.createDataFrame(
        [(name, p.optimizer.name, p.epochs, p.batch_size, float(p.optimizer.lr),
          *[figure(name, part, "n") or 0 for part in ("train", "test")],
          *[figure(name, part, value) for value in ("loss", "accuracy") for part in ("train", "test")])
         for name, p in zip(names, presets)], f"run_id string, {SUMMARY_SCHEMA}"), f"{out}/summary")

    predictions = stored(_image_predictions(spark, rows, names, results, presets), "digit-predictions")
    classes = spark.createDataFrame([(name, 10) for name in names], "run_id string, n_classes int")
    confusion = M.confusion_matrix(predictions, ["run_id"], "label", "prediction", classes)
    _by_run(confusion, f"{out}/confusion")
    _by_run(M.report_from_pairs(confusion, ["run_id"]), f"{out}/report")
    place = F.row_number().over(Window.partitionBy("run_id").orderBy("key"))
    samples = predictions.withColumn("_r", place).filter(F.col("_r") <= SAMPLE_PREDICTIONS).drop("_r")
    _by_run(images.select("image_id", F.transform("pixels", lambda p: p.cast("double") / 255.0).alias("pixels")).join(
        F.broadcast(samples.withColumnRenamed("key", "image_id")), "image_id"), f"{out}/samples")
    rows.unpersist()
    return results, out


def fit_small_cnn_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of the one-convolution digit network trained with plain gradient descent on six sevenths of the images."""
    (result,), _ = fit_image_networks(spark, data_dir, {"fit_small_cnn": ("cnn_small", small_cnn(shards))}, "fit_small_cnn",
                                      out_dir, split=random_digits)
    return _tensor_rows(spark, result)


def fit_lenet5_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Weights of LeNet-5 trained with Adam on a stratified 6/7 of the labelled digits."""
    (result,), _ = fit_image_networks(spark, data_dir, {"fit_lenet5": ("lenet5", lenet5(shards))}, "fit_lenet5", out_dir)
    return _tensor_rows(spark, result)


def _class_report(spark: SparkSession, data_dir: str, kind: str, preset: TrainConfig, job: str, out_dir: str | None,
                  source: str = "flat") -> DataFrame:
    """Train one network and return its held-out report per digit."""
    _, out = fit_image_networks(spark, data_dir, {job: (kind, preset)}, job, out_dir, source)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report").filter(F.col("run_id") == job).select(
        "row_label", "precision", "recall", "f1", "support")


def digit_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train LeNet-5 and report held-out precision, recall and F1 per digit."""
    return _class_report(spark, data_dir, "lenet5", lenet5(shards), "digit_classifier_job", out_dir)


def digit_network_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train both digit networks on the same images; settings, final losses and accuracies side by side."""
    networks = {"cnn_small": ("cnn_small", small_cnn(shards)), "lenet5": ("lenet5", lenet5(shards))}
    _, out = fit_image_networks(spark, data_dir, networks, "digit_network_comparison", out_dir, split=proportional_digits)
    summary = spark.read.schema(f"{SUMMARY_SCHEMA}, run_id string").parquet(f"{out}/summary")
    return summary.filter(F.col("run_id").isin(list(networks))).select(F.col("run_id").alias("network"), *summary.columns[:-1])


# ------------------------------------------------------------------ scoring with saved networks

def model_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/model_tensors.parquet")


def credit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every cleaned credit row under each saved binary network."""
    models = load_models(model_tensors(spark, data_dir), ["mlp_binary"])
    rows = credit.cleaned_credit(spark, data_dir)
    return score_mlp(rows, models, ["source_order"]).select("model_id", "source_order", "probability", "prediction")


def wine_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted quality of every deduplicated wine row under each saved regression network."""
    models = load_models(model_tensors(spark, data_dir), ["mlp_regression_tanh", "mlp_regression_relu"])
    rows = wine.prepared_wine(spark, data_dir)
    return score_mlp(rows, models, ["color", "line_no"]).select("model_id", "color", "line_no", "predicted_quality")


def _flat_images(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = shape_flat_images(spark.read.parquet(f"{data_dir.rstrip('/')}/digit_images.parquet"))
    return good


def small_cnn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten class scores and the predicted digit of every image under the saved small network."""
    return score_images(_flat_images(spark, data_dir), load_models(model_tensors(spark, data_dir), ["cnn_small"]))


def lenet5_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten class scores and the predicted digit of every image under the saved LeNet-5."""
    return score_images(_flat_images(spark, data_dir), load_models(model_tensors(spark, data_dir), ["lenet5"]))


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled feature maps of every image from the saved small network's filters."""
    models = load_models(model_tensors(spark, data_dir), ["cnn_small"])
    model = models[sorted(models)[0]]
    return feature_maps(_flat_images(spark, data_dir), model.tensors["conv1_w"], model.tensors["conv1_b"])


def evaluate_image_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax loss and accuracy of each saved image network on all labelled images."""
    images = _flat_images(spark, data_dir).filter(F.col("label").isNotNull())
    models = load_models(model_tensors(spark, data_dir), ["cnn_small", "lenet5"])
    scored = score_images(images, models, keep=("label",))
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(M.softmax_row_loss("logits", "label")).alias("loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def full_batch_steps(spark: SparkSession, data_dir: str, model_id: str = "cr-mlp-sgd-r11", steps: int = 3,
                     lr: float = 0.01) -> DataFrame:
    """Three exact full-batch gradient steps from a saved binary network over all cleaned rows.

    Each step sums gradients over all partitions with a tree aggregation of per-task sums, so
    the result is the same on one partition or many.
    """
    models = load_models(model_tensors(spark, data_dir), model_ids=[model_id])
    model = models[model_id]
    arch, _ = mlp_architecture(model)
    params = {k: model.tensors[k].copy() for k in arch.names}
    rows = credit.cleaned_credit(spark, data_dir).select(
        *[F.col(f).cast("double") for f in model.features], F.col(CREDIT_TARGET).cast("double").alias("y"))
    rows = rows.cache()
    m = rows.count()
    mean, std = model.tensors["input_mean"], model.tensors["input_std"]
    feats = model.features
    ship_package(spark)
    for _ in range(steps):
        bc = spark.sparkContext.broadcast(params)

        def grads(batches):
            p = bc.value
            total = {k: np.zeros_like(v) for k, v in p.items()}
            for pdf in batches:
                if pdf.empty:
                    continue
                x = (pdf[feats].to_numpy(dtype=np.float64) - mean) / std
                y = pdf["y"].to_numpy(dtype=np.float64)
                s, cache = N.forward(arch, p, x, keep=True)
                g = N.backward(arch, p, cache, N.sigmoid(s) - y)
                for k in total:
                    total[k] += g[k]
            yield pd.DataFrame({"g": [N.flatten(total, arch).tolist()]})

        g = N.unflatten(tree_sum(rows.mapInPandas(grads, "g array<double>"), "g") / m, arch)
        params = {k: params[k] - lr * g[k] for k in params}
        bc.unpersist()
    extra = {"input_mean": mean, "input_std": std}
    return tensors_frame(spark, model_id, model.kind, params, model.features, extra).select("tensor", "shape", "vals")


# ------------------------------------------------------------------ library-variant jobs

def credit_default_adam_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """The credit default job with the Adam preset (L2 penalty, batch 200); held-out metrics."""
    out = output_dir(spark, "credit_default_adam_job", out_dir, data_dir)
    result, rows, features = fit_credit_network(spark, data_dir, credit_adam, "credit_default_adam_job", out, shards=shards)
    report = _binary_test_report(spark, rows, result, credit_adam(len(features)).arch)
    report.write.mode("overwrite").parquet(f"{out}/test_report")
    return spark.read.parquet(f"{out}/test_report")


def wine_quality_regression_adam_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     shards: int = SHARDS) -> DataFrame:
    """The wine regression job with the ReLU/Adam preset trained on the raw score; held-out error."""
    out = output_dir(spark, "wine_quality_regression_adam_job", out_dir, data_dir)
    result, data, _, _, cfg = fit_wine_network(spark, data_dir, wine_adam, False, "mlp_regression_relu",
                                               "wine_quality_regression_adam_job", out, shards)
    ship_package(spark)
    bc = spark.sparkContext.broadcast(result.params)
    arch = cfg.arch

    def apply(batches):
        params = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            s = N.forward(arch, params, np.stack(pdf["x"].to_numpy()))
            yield pdf[["color", "line_no", "split", "truth"]].assign(prediction=s)

    pairs = data.mapInPandas(apply, "color int, line_no long, split string, truth double, prediction double")
    pairs.write.mode("overwrite").parquet(f"{out}/predictions")
    test = spark.read.parquet(f"{out}/predictions").filter(F.col("split") == "test")
    return M.regression_metrics(test, ["split"], "truth", "prediction").select(
        "split", F.col("n").cast("long"), "mse", "rmse", "mae", "r2")


def small_cnn_digit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Train the one-convolution network on six of seven images of each digit; held-out report per digit."""
    return _class_report(spark, data_dir, "cnn_small", small_cnn(shards), "small_cnn_digit_job", out_dir)


def idx_digit_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = SHARDS) -> DataFrame:
    """LeNet-5 trained on images decoded from the raw IDX files (labels paired by position);
    held-out report per digit."""
    return _class_report(spark, data_dir, "lenet5", lenet5(shards), "idx_digit_classifier_job", out_dir, source="idx")
