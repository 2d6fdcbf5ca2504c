"""Jobs that store tables keep the results of different inputs apart."""

from pyspark.sql import functions as F

from tessera.functions.numeric import parse_number
from tessera.plans import inventory, runs, wine


def test_results_of_two_inputs_stay_apart(spark, small_dir, data_root):
    other = f"{data_root}/odd"
    for job, key in ((runs.run_report_write, "run_id"), (inventory.model_store_roundtrip, "model_id"), (wine.ingest, "color")):
        first = job(spark, small_dir)
        rows = first.count()
        job(spark, other).count()
        assert first.count() == rows == job(spark, small_dir).count(), key


def test_shared_folder_returns_the_runs_of_the_call(spark, small_dir, data_root, out_dir):
    runs.run_report_write(spark, f"{data_root}/odd", out_dir)
    got = {r.run_id for r in runs.run_report_write(spark, small_dir, out_dir).select("run_id").distinct().collect()}
    given = {r.run_id for r in runs.scored_rows(spark, small_dir).select("run_id").distinct().collect()}
    assert got <= given


def test_number_ends_with_the_cell(spark):
    cells = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("12\r",)], "cell string")
    assert [r[0] for r in cells.select(parse_number(F.col("cell"))).collect()] == [12.0, 12.0, None, None]
