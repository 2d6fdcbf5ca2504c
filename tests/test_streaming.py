"""Streaming jobs: exactly-once ingest across restarts, held IDX shards, idempotent merges."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import credit as credit_plan
from tessera.plans import wine as wine_plan
from tessera.sources.digits import encode_idx_images, encode_idx_labels
from tessera.streaming import credit as sc
from tessera.streaming import digits as sd
from tessera.streaming import runs as sr
from tessera.streaming import wine as sw
from tessera.sources.credit import CREDIT_COLUMNS


def _land(folder, name, table):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / name)


def test_credit_stream_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    raw = pq.read_table(f"{data_dir}/credit_raw.parquet")
    half = raw.num_rows // 2
    landing = tmp_path / "landing"
    _land(landing, "credit_raw-000.parquet", raw.slice(0, half))
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    first = sc.stream_credit_ingest(spark, str(landing), out, ck).count()
    _land(landing, "credit_raw-001.parquet", raw.slice(half))
    got = sc.stream_credit_ingest(spark, str(landing), out, ck)
    batch = credit_plan.parsed_credit(spark, data_dir).select(*CREDIT_COLUMNS)
    assert first < got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_credit_stream_reads_tables_of_several_part_files(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    raw = pq.read_table(f"{small_dir}/credit_raw.parquet")
    for part in range(2):
        _land(landing / "credit_raw.parquet", f"part-{part}.parquet", raw.slice(part * 10, 10 if part == 0 else None))
    got = sc.stream_credit_ingest(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "ck"))
    want = credit_plan.parsed_credit(spark, small_dir).select(*CREDIT_COLUMNS)
    assert got.count() == want.count() > 10
    assert got.exceptAll(want).count() == 0


def test_idx_stream_holds_a_shard_until_its_partner_lands(spark, tmp_path):
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(3, 28, 28), dtype=np.uint8)
    lab = np.array([1, 2, 3], dtype=np.uint8)
    schema = pa.schema([("path", pa.string()), ("content", pa.binary())])
    landing = tmp_path / "landing"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(landing, "digit_files-0.parquet", pa.table(
        {"path": ["s/a-images-idx3-ubyte", "s/b-images-idx3-ubyte"],
         "content": [encode_idx_images(img), encode_idx_images(img)]}, schema=schema))
    assert sd.stream_idx_ingest(spark, str(landing), out, ck).count() == 0
    _land(landing, "digit_files-1.parquet", pa.table(
        {"path": ["s/a-labels-idx1-ubyte.gz", "s/a-images-idx3-ubyte"],
         "content": [encode_idx_labels(lab, True), encode_idx_images(img)]}, schema=schema))
    got = sd.stream_idx_ingest(spark, str(landing), out, ck)
    assert sorted((r.shard, r.position, r.label) for r in got.collect()) == [("s/a", 0, 1), ("s/a", 1, 2), ("s/a", 2, 3)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
    assert sd.stream_idx_ingest(spark, str(landing), out, ck).count() == 3


def test_idx_batches_settle_without_collecting_shard_names(spark, tmp_path, monkeypatch):
    images = encode_idx_images(np.zeros((2, 28, 28), np.uint8))
    labels = encode_idx_labels(np.array([1, 2], np.uint8), True)
    batches = [spark.createDataFrame(rows, "path string, content binary") for rows in (
        [("s/a-images-idx3-ubyte", images), ("s/b-images-idx3-ubyte", images)],
        [("s/a-labels-idx1-ubyte.gz", labels), ("unnamed", labels)])]
    out = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(type(batches[0]), "collect", lambda self: pytest.fail("rows were collected"))
        for number, batch in enumerate(batches):
            sd.settle_batch(spark, batch, number, out)
    assert {(r.shard, r.label) for r in spark.read.parquet(f"{out}/images").collect()} == {("s/a", 1), ("s/a", 2)}


def test_run_metrics_and_volume_count_every_row(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    rows = pq.read_table(f"{data_dir}/scored_rows.parquet")
    landing = tmp_path / "landing"
    _land(landing, "scored_rows-0.parquet", rows.slice(0, 5000))
    _land(landing, "scored_rows-1.parquet", rows.slice(5000))
    metrics = sr.stream_run_metrics(spark, str(landing), str(tmp_path / "m"), str(tmp_path / "mck"))
    assert metrics.agg(F.sum("n_rows")).first()[0] == rows.num_rows
    volume = sr.stream_daily_run_volume(spark, str(landing), str(tmp_path / "v"), str(tmp_path / "vck"))
    assert volume.agg(F.sum("n_rows")).first()[0] == rows.num_rows
    pdf = rows.to_pandas()
    day = pdf.scored_at.dt.tz_convert("UTC").dt.date
    want = pdf.groupby([pdf.run_id, day]).size()
    got = {(r.run_id, r.day): r.n_rows for r in volume.collect()}
    assert got == {k: v for k, v in want.items()}


def _land_in_parts(landing, small_dir):
    rows = pq.read_table(f"{small_dir}/scored_rows.parquet")
    _land(landing / "scored_rows.parquet", "part-0.parquet", rows.slice(0, 700))
    _land(landing / "scored_rows.parquet", "part-1.parquet", rows.slice(700))
    return rows.num_rows


def test_daily_volume_reads_tables_of_several_part_files(spark, small_dir, tmp_path):
    n = _land_in_parts(tmp_path / "landing", small_dir)
    volume = sr.stream_daily_run_volume(spark, str(tmp_path / "landing"), str(tmp_path / "v"), str(tmp_path / "ck"))
    assert volume.agg(F.sum("n_rows")).first()[0] == n


def test_run_metrics_read_tables_of_several_part_files(spark, small_dir, tmp_path):
    n = _land_in_parts(tmp_path / "landing", small_dir)
    metrics = sr.stream_run_metrics(spark, str(tmp_path / "landing"), str(tmp_path / "m"), str(tmp_path / "ck"))
    assert metrics.agg(F.sum("n_rows")).first()[0] == n


def test_wine_merge_counts_copies_once(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    out = str(tmp_path / "merge")
    landing = tmp_path / "landing"
    for name in ("wine_red.parquet", "wine_white.parquet"):
        _land(landing, name, pq.read_table(f"{data_dir}/{name}"))
    got = sw.stream_wine_merge(spark, str(landing), out, str(tmp_path / "ck"))
    red = sw.typed_rows(spark.read.parquet(f"{data_dir}/wine_red.parquet").withColumn("color", F.lit(0)))
    sw.merge_batch(spark, red, 99, out)
    again = sw.current_samples(spark, out)
    distinct = wine_plan.drop_duplicates(spark, data_dir)
    total = wine_plan.wine_rows(spark, data_dir).count()
    for table in (got, again):
        assert table.count() == distinct.count()
        assert table.agg(F.sum("copies")).first()[0] == total
    assert again.join(distinct.select("color", "line_no"), ["color", "line_no"], "left_anti").count() == 0


def test_wine_merge_reads_tables_of_several_part_files(spark, small_dir, tmp_path):
    """The part files of both colours have the same names and arrive one by one, or all at once."""
    landing = tmp_path / "wine_red_landing"
    for name in ("wine_red.parquet", "wine_white.parquet"):
        rows = pq.read_table(f"{small_dir}/{name}")
        for part in range(2):
            _land(landing / name, f"part-{part}.parquet", rows.slice(part * 10, 10 if part == 0 else None))
    distinct = wine_plan.drop_duplicates(spark, small_dir)
    keys = sorted((r.color, r.line_no) for r in distinct.collect())
    total = wine_plan.wine_rows(spark, small_dir).count()
    for max_files in (1, None):
        out = f"{tmp_path}/{max_files}"
        got = sw.stream_wine_merge(spark, str(landing), f"{out}/merge", f"{out}/ck", max_files=max_files).collect()
        assert sorted((r.color, r.line_no) for r in got) == keys
        assert sum(r.copies for r in got) == total


def test_stateful_streams_resume_without_double_counting(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    rows = pq.read_table(f"{data_dir}/scored_rows.parquet")
    landing = tmp_path / "landing"
    _land(landing, "scored_rows-0.parquet", rows.slice(0, 700))
    m_out, m_ck = str(tmp_path / "m"), str(tmp_path / "mck")
    v_out, v_ck = str(tmp_path / "v"), str(tmp_path / "vck")
    first = sr.stream_run_metrics(spark, str(landing), m_out, m_ck).agg(F.sum("n_rows")).first()[0]
    sr.stream_daily_run_volume(spark, str(landing), v_out, v_ck)
    assert first == 700
    _land(landing, "scored_rows-1.parquet", rows.slice(700))
    metrics = sr.stream_run_metrics(spark, str(landing), m_out, m_ck)
    volume = sr.stream_daily_run_volume(spark, str(landing), v_out, v_ck)
    # Running the caught-up streams again adds nothing.
    again = sr.stream_run_metrics(spark, str(landing), m_out, m_ck)
    assert metrics.agg(F.sum("n_rows")).first()[0] == rows.num_rows
    assert again.agg(F.sum("n_rows")).first()[0] == rows.num_rows
    assert volume.agg(F.sum("n_rows")).first()[0] == rows.num_rows
    from tessera.plans import runs as batch_runs
    acc = {(r.run_id, r.split): r.accuracy for r in batch_runs.run_accuracy(spark, data_dir).collect()}
    for r in metrics.filter("accuracy IS NOT NULL").collect():
        assert r.accuracy == pytest.approx(acc[(r.run_id, r.split)])
