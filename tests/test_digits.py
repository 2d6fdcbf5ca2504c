"""Digit sources: IDX files decoded into labelled image rows, and flat rows shaped."""

import gzip
import struct

import numpy as np

from tessera.sources.digits import (
    assemble_shards, decode_idx, decode_idx_files, encode_idx_images, encode_idx_labels, shape_flat_images,
)


def _files(spark, shards):
    rows = []
    for name, (images, labels, gz) in shards.items():
        suffix = ".gz" if gz else ""
        rows.append((f"in/{name}-images-idx3-ubyte{suffix}", bytearray(images)))
        rows.append((f"in/{name}-labels-idx1-ubyte{suffix}", bytearray(labels)))
    return spark.createDataFrame(rows, "path string, content binary")


def test_round_trip_and_quarantine(spark):
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(5, 28, 28), dtype=np.uint8)
    lab = rng.integers(0, 10, size=5, dtype=np.uint8)
    # Made-up shards for the test, two of them deliberately corrupted.
    bad_magic = bytearray(encode_idx_images(img))
    bad_magic[3] = 0x99
    truncated = encode_idx_labels(lab)[:-2]
    shards = {
        "good": (encode_idx_images(img), encode_idx_labels(lab), False),
        "zipped": (encode_idx_images(img, True), encode_idx_labels(lab, True), True),
        "magic": (bytes(bad_magic), encode_idx_labels(lab), False),
        "short": (encode_idx_images(img), truncated, False),
        "count": (encode_idx_images(img[:4]), encode_idx_labels(lab), False),
    }
    table, quarantine = assemble_shards(decode_idx_files(_files(spark, shards)))
    rows = table.orderBy("shard", "position").collect()
    assert {r.shard for r in rows} == {"in/good", "in/zipped"}
    for r in rows:
        assert r.label == lab[r.position] and r.height == 28 and r.width == 28
        assert list(r.pixels) == img[r.position].ravel().tolist()
    q = quarantine.collect()
    assert {r.shard for r in q} == {"in/magic", "in/short", "in/count"} and len(q) == 6
    assert all(r.reason for r in q)


def test_decode_reports_the_problem():
    assert "magic" in decode_idx("x-labels-idx1-ubyte", encode_idx_images(np.zeros((1, 2, 2))))["reason"]
    assert "promises" in decode_idx("x-labels-idx1-ubyte", encode_idx_labels(np.arange(3))[:-1])["reason"]
    assert decode_idx("x-labels-idx1-ubyte", encode_idx_labels(np.arange(3)))["reason"] is None


def test_flat_rows_are_shaped_or_quarantined(spark):
    rows = [(1, [0] * 784, 3), (2, [1] * 783, 4), (3, [2] * 1568, None), (4, [5] * 784, None)]
    df = spark.createDataFrame(rows, "image_id long, pixels array<smallint>, label int")
    good, bad = shape_flat_images(df)
    g = {r.image_id: r for r in good.collect()}
    assert set(g) == {1, 4} and g[4].label is None and g[1].channels == 1 and len(g[1].pixels) == 784
    assert sorted((r.image_id, r.n_pixels) for r in bad.collect()) == [(2, 783), (3, 1568)]


def test_unreadable_files_give_a_reason():
    """A compressed file with a damaged body (made for the test) and images without pixels."""
    packed = bytearray(gzip.compress(struct.pack(">II", 2049, 5000) + bytes(range(250)) * 20))
    packed[20:40] = b"\xff" * 20
    assert "decompress" in decode_idx("/x/s1-labels-idx1-ubyte.gz", bytes(packed))["reason"]
    assert "pixels" in decode_idx("/x/s1-images-idx3-ubyte", struct.pack(">IIII", 2051, 3, 0, 0))["reason"]
