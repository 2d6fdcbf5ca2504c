"""Saved models: one row per tensor (``model_id, model_kind, tensor, position, shape, vals,
features``), stored as Parquet partitioned by model. Only these weights travel to the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_COLUMNS = ["model_id", "model_kind", "tensor", "position", "shape", "vals", "features"]


@dataclass
class SavedModel:
    model_id: str
    kind: str
    features: list[str] | None
    tensors: dict[str, np.ndarray]


def load_models(tensors: DataFrame, kinds: list[str] | None = None,
                model_ids: list[str] | None = None) -> dict[str, SavedModel]:
    """Collect the tensors of the chosen models (weights only) into arrays by name.

    Rows repeated for the same model and tensor are copies; one is kept.
    """
    rows = tensors
    if kinds:
        rows = rows.filter(F.col("model_kind").isin(*kinds))
    if model_ids:
        rows = rows.filter(F.col("model_id").isin(*model_ids))
    rows = rows.dropDuplicates(["model_id", "tensor"])
    models: dict[str, SavedModel] = {}
    for r in rows.orderBy("model_id", "position").collect():
        m = models.setdefault(r["model_id"], SavedModel(r["model_id"], r["model_kind"], None, {}))
        if m.features is None and r["features"]:
            # Every tensor row repeats the input columns; any row that carries them will do.
            m.features = list(r["features"])
        m.tensors[r["tensor"]] = np.asarray(r["vals"], dtype=np.float64).reshape(tuple(r["shape"]))
    return models


def save_models(tensors: DataFrame, store_path: str) -> None:
    """Write tensors to the store partitioned by model; saving a model again replaces only it."""
    (tensors.select(*MODEL_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_id").parquet(store_path))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the model store back with the stored column order."""
    return spark.read.parquet(store_path).select(*MODEL_COLUMNS)


def tensors_frame(spark: SparkSession, model_id: str, kind: str, params: dict[str, np.ndarray],
                  features: list[str] | None = None, extra: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Weights of one model as tensor rows: ``extra`` tensors (for example scalers) first."""
    items = list((extra or {}).items()) + list(params.items())
    rows = [(model_id, kind, name, i, [int(s) for s in np.shape(v)] or [1],
             [float(x) for x in np.ravel(v)], features) for i, (name, v) in enumerate(items)]
    schema = ("model_id string, model_kind string, tensor string, position int, shape array<int>, "
              "vals array<double>, features array<string>")
    return spark.createDataFrame(rows, schema)
