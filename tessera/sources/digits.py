"""Digit images: flat 784-value rows, and raw IDX image and label files.

IDX files do not split, so parallelism comes from many files: each task decodes whole files
(gunzipping those whose path ends in ``.gz``) and emits one row per image or label. Images are
then paired with their labels by a join on ``(shard, position)``.
"""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
IMAGE_SUFFIX = "-images-idx3-ubyte"
LABEL_SUFFIX = "-labels-idx1-ubyte"
SIDE = 28
N_PIXELS = SIDE * SIDE

IMAGE_TABLE_COLUMNS = ["image_id", "label", "channels", "height", "width", "pixels"]


# ------------------------------------------------------------------ flat rows

def shape_flat_images(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat rows into shaped images (exactly 784 pixels) and a quarantine of the rest.

    Images: ``image_id, label, channels 1, height 28, width 28, pixels array<float>``.
    Quarantine: ``image_id, n_pixels``.
    """
    n = F.size("pixels")
    good = rows.filter(n == N_PIXELS).select(
        F.col("image_id").cast("long"), F.col("label").cast("int"), F.lit(1).alias("channels"),
        F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"),
        F.col("pixels").cast("array<float>").alias("pixels"))
    bad = rows.filter((n != N_PIXELS) | F.col("pixels").isNull()).select(
        F.col("image_id").cast("long"), F.coalesce(n, F.lit(-1)).alias("n_pixels"))
    return good, bad


def flat_digit_ingest(spark: SparkSession, rows_path: str, out_path: str) -> DataFrame:
    """Write ``<out>/images`` and ``<out>/quarantine`` (reruns replace them); return the images."""
    good, bad = shape_flat_images(spark.read.parquet(rows_path))
    good.write.mode("overwrite").parquet(f"{out_path}/images")
    bad.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return spark.read.parquet(f"{out_path}/images")


# ------------------------------------------------------------------ IDX files

def split_idx_path(path: str) -> tuple[str | None, str | None]:
    """``(shard prefix, 'images' | 'labels')`` of an IDX file path, or ``(None, None)``."""
    base = path[:-3] if path.endswith(".gz") else path
    for suffix, kind in ((IMAGE_SUFFIX, "images"), (LABEL_SUFFIX, "labels")):
        if base.endswith(suffix):
            return base[: -len(suffix)], kind
    return None, None


def decode_idx(path: str, content: bytes) -> dict:
    """Header and body of one IDX file; ``reason`` is set when the file is not valid."""
    shard, kind = split_idx_path(path)
    info = {"shard": shard, "kind": kind, "count": None, "rows": None, "cols": None, "reason": None,
            "body": None}
    if kind is None:
        info["reason"] = "not an IDX image or label file name"
        return info
    try:
        data = gzip.decompress(content) if path.endswith(".gz") else content
    except (OSError, EOFError, zlib.error) as exc:
        info["reason"] = f"cannot decompress: {exc}"
        return info
    header = 16 if kind == "images" else 8
    if len(data) < header:
        info["reason"] = f"file shorter than its {header}-byte header"
        return info
    if kind == "images":
        magic, count, rows, cols = struct.unpack(">IIII", data[:16])
        expected_magic, size = IMAGE_MAGIC, count * rows * cols
        info.update(rows=rows, cols=cols)
    else:
        magic, count = struct.unpack(">II", data[:8])
        expected_magic, size = LABEL_MAGIC, count
    info["count"] = count
    if magic != expected_magic:
        info["reason"] = f"wrong magic number {magic}, expected {expected_magic}"
    elif kind == "images" and rows * cols == 0:
        info["reason"] = f"images of {rows} x {cols} pixels"
    elif len(data) - header != size:
        info["reason"] = f"body holds {len(data) - header} bytes, header promises {size}"
    else:
        info["body"] = np.frombuffer(data, dtype=np.uint8, offset=header)
    return info


#: Images or labels of one file that leave a task as one batch.
BATCH_ITEMS = 4_096

DECODED_SCHEMA = ("row_kind string, path string, shard string, kind string, n_items int, height int, "
                  "width int, reason string, position int, label int, pixels array<smallint>")

_ARROW_FIELDS = [("row_kind", "string"), ("path", "string"), ("shard", "string"), ("kind", "string"),
                 ("n_items", "int32"), ("height", "int32"), ("width", "int32"), ("reason", "string"),
                 ("position", "int32"), ("label", "int32")]


def _batch(n: int, values: dict, pixels=None):
    """A record batch of ``n`` rows; scalars are repeated, missing columns are null."""
    import pyarrow as pa

    arrays = []
    for name, typ in _ARROW_FIELDS:
        v = values.get(name)
        t = pa.type_for_alias(typ)
        if isinstance(v, np.ndarray):
            arrays.append(pa.array(v, type=t))
        else:
            arrays.append(pa.array([v] * n, type=t))
    if pixels is None:
        arrays.append(pa.nulls(n, type=pa.list_(pa.int16())))
    else:
        width = pixels.shape[1]
        offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
        arrays.append(pa.ListArray.from_arrays(offsets, pa.array(pixels.ravel().astype(np.int16))))
    return pa.RecordBatch.from_arrays(arrays, names=[f for f, _ in _ARROW_FIELDS] + ["pixels"])


def _decode_files(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            info = decode_idx(path, content)
            yield _batch(1, {"row_kind": "file", "path": path, "shard": info["shard"], "kind": info["kind"],
                             "n_items": info["count"], "height": info["rows"], "width": info["cols"],
                             "reason": info["reason"]})
            body = info["body"]
            if body is None:
                continue
            items = body if info["kind"] == "labels" else body.reshape(info["count"], info["rows"] * info["cols"])
            for first in range(0, info["count"], BATCH_ITEMS):
                part = items[first:first + BATCH_ITEMS]
                common = {"path": path, "shard": info["shard"], "kind": info["kind"],
                          "position": np.arange(first, first + len(part), dtype=np.int32)}
                if info["kind"] == "labels":
                    yield _batch(len(part), common | {"row_kind": "label", "label": part.astype(np.int32)})
                else:
                    yield _batch(len(part), common | {"row_kind": "image", "height": info["rows"], "width": info["cols"]}, part)


def decode_idx_files(files: DataFrame) -> DataFrame:
    """Decode every file: one 'file' status row each, plus 'image' or 'label' rows of valid files."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_files, DECODED_SCHEMA)


def attach_labels(images: DataFrame, labels: DataFrame, keys: Sequence[str] = ("shard", "position")) -> DataFrame:
    """Pair the i-th image of each shard with the i-th label by joining on ``(shard, position)``.

    Raises when the two sides hold different numbers of rows per shard (they must pair one to one).
    """
    per_img = images.groupBy(keys[0]).agg(F.count(F.lit(1)).alias("_ni"))
    per_lbl = labels.groupBy(keys[0]).agg(F.count(F.lit(1)).alias("_nl"))
    bad = per_img.join(per_lbl, keys[0], "full").filter(
        F.coalesce(F.col("_ni"), F.lit(-1)) != F.coalesce(F.col("_nl"), F.lit(-1))).limit(5).collect()
    if bad:
        raise ValueError(f"image and label counts differ for {[(r[keys[0]], r['_ni'], r['_nl']) for r in bad]}")
    return images.join(labels, list(keys), "inner")


def assemble_shards(decoded: DataFrame, hold_incomplete: bool = False) -> tuple[DataFrame, DataFrame]:
    """Images of good shards with their labels, and a quarantine of every file of a bad shard.

    A shard is good when its images file and its labels file both exist, are valid, and hold the
    same number of items. With ``hold_incomplete`` a shard still missing one of its two files is
    neither used nor quarantined: its partner may yet arrive.
    """
    status = decoded.filter(F.col("row_kind") == "file")
    per_shard = status.groupBy("shard").agg(
        F.count_if(F.col("kind") == "images").alias("n_img_files"),
        F.count_if(F.col("kind") == "labels").alias("n_lbl_files"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        F.max(F.when(F.col("kind") == "images", F.col("n_items"))).alias("img_count"),
        F.max(F.when(F.col("kind") == "labels", F.col("n_items"))).alias("lbl_count"))
    problem = (F.when(F.col("shard").isNull(), "file name is not an IDX image or label file")
               .when(F.col("n_img_files") == 0, "shard has no images file")
               .when(F.col("n_lbl_files") == 0, "shard has no labels file")
               .when((F.col("n_img_files") > 1) | (F.col("n_lbl_files") > 1), "shard has more than one file of a kind")
               .when(F.col("n_invalid") > 0, "a file of the shard is invalid")
               .when(F.col("img_count") != F.col("lbl_count"), "image and label counts differ"))
    shards = per_shard.withColumn("shard_reason", problem)
    if hold_incomplete:
        shards = shards.filter((F.col("n_img_files") > 0) & (F.col("n_lbl_files") > 0) | F.col("shard").isNull())
    good = shards.filter(F.col("shard_reason").isNull()).select("shard")
    images = decoded.filter(F.col("row_kind") == "image").select("shard", "position", "height", "width", "pixels")
    labels = decoded.filter(F.col("row_kind") == "label").select("shard", "position", "label")
    paired = images.join(labels, ["shard", "position"], "inner").join(good, "shard", "left_semi")
    # Shards decided in this call (used or quarantined); held shards appear in neither table.
    table = paired.select("shard", "position", "label", "height", "width", "pixels")
    quarantine = status.join(shards.filter(F.col("shard_reason").isNotNull()), "shard", "inner").select(
        "path", "shard", "kind", F.coalesce(F.col("reason"), F.col("shard_reason")).alias("reason"))
    return table, quarantine


def idx_digit_ingest(spark: SparkSession, files: DataFrame, out_path: str) -> DataFrame:
    """Decode IDX files into ``<out>/images`` and ``<out>/quarantine`` (reruns replace them)."""
    decoded = decode_idx_files(files)
    decoded.write.mode("overwrite").parquet(f"{out_path}/decoded")
    table, quarantine = assemble_shards(spark.read.parquet(f"{out_path}/decoded"))
    table.write.mode("overwrite").parquet(f"{out_path}/images")
    quarantine.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return spark.read.parquet(f"{out_path}/images")


def encode_idx_images(pixels: np.ndarray, compress: bool = False) -> bytes:
    """IDX bytes for images ``(count, rows, cols)`` of uint8; the inverse of :func:`decode_idx`."""
    count, rows, cols = pixels.shape
    data = struct.pack(">IIII", IMAGE_MAGIC, count, rows, cols) + pixels.astype(np.uint8).tobytes()
    return gzip.compress(data) if compress else data


def encode_idx_labels(labels: np.ndarray, compress: bool = False) -> bytes:
    """IDX bytes for uint8 labels; the inverse of :func:`decode_idx`."""
    data = struct.pack(">II", LABEL_MAGIC, len(labels)) + labels.astype(np.uint8).tobytes()
    return gzip.compress(data) if compress else data
