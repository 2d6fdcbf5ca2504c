"""Column expressions: number parsing, labels, probabilities and pixel scaling."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    argmax_index, bucket_label, denormalize_pixels, normalize_pixels, parse_number, sigmoid, softmax,
    threshold_label,
)


def test_parse_number_accepts_plain_decimals_only(spark):
    cells = ["1", "2.5", "1e3", " 7 ", "-.5", "+3.", "x", "", "NaN", "1d", "1,204", "１", "n/a", None]
    want = [1.0, 2.5, 1000.0, 7.0, -0.5, 3.0, None, None, None, None, None, None, None, None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(parse_number("c")).collect()]
    assert got == want


def test_bucket_label_closes_on_the_right(spark):
    df = spark.createDataFrame([(i, q) for i, q in enumerate([3, 4, 5, 6, 7, None])], "i int, q int")
    assert [r[0] for r in df.orderBy("i").select(bucket_label("q")).collect()] == [0, 0, 1, 1, 2, 2]


def test_threshold_and_argmax(spark):
    df = spark.createDataFrame([(0.5, [0.0] * 10), (0.49, [1.0, 3.0, 3.0]), (None, None)],
                               "p double, z array<double>")
    rows = df.select(threshold_label("p").alias("t"), argmax_index("z").alias("a")).collect()
    assert [(r.t, r.a) for r in rows] == [(1, 0), (0, 1), (None, None)]


def test_softmax_and_sigmoid(spark):
    df = spark.createDataFrame([([0.0] * 10, 1000.0), ([1.0, 2.0, 3.0], -1000.0)], "z array<double>, s double")
    rows = df.select(softmax("z").alias("q"), sigmoid("s").alias("p")).collect()
    assert rows[0].q == pytest.approx([0.1] * 10)
    e = [math.exp(v - 3) for v in (1, 2, 3)]
    assert rows[1].q == pytest.approx([v / sum(e) for v in e])
    assert rows[0].p == pytest.approx(1.0) and rows[1].p == pytest.approx(0.0, abs=1e-200)


def test_pixel_scaling_round_trip(spark):
    df = spark.createDataFrame([([0, 255, 128],)], "p array<smallint>")
    norm = df.select(normalize_pixels("p").alias("n")).first().n
    assert norm[0] == pytest.approx(-0.424213, abs=1e-6) and norm[1] == pytest.approx(2.821487, abs=1e-6)
    back = df.select(denormalize_pixels(normalize_pixels("p")).alias("d")).first().d
    assert back == pytest.approx([0.0, 1.0, 128 / 255], abs=1e-6)
    clamped = spark.createDataFrame([([-5.0, 50.0],)], "z array<double>").select(
        denormalize_pixels(F.col("z")).alias("d")).first().d
    assert clamped == [0.0, 1.0]
