"""Whole jobs against brute-force pandas versions, on the tables with odd rows and on sf0.001."""

import pytest

from tests import bruteforce as B
from tessera.plans import credit, inventory, runs, trees, wine


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_wine_ranking_matches_brute_force(spark, data_dir, tmp_path):
    want, dropped = B.wine_ranking(data_dir)
    got = {r.feature: r for r in wine.feature_ranking(spark, data_dir, str(tmp_path)).collect()}
    assert set(got) == set(want)
    for f, (score, rank, selected) in want.items():
        assert got[f].gain_ratio == pytest.approx(score, abs=1e-9)
        assert (got[f].rank, got[f].selected) == (rank, selected)
    assert sorted(r.column_name for r in spark.read.parquet(f"{tmp_path}/dropped_columns").collect()) == sorted(dropped)


def test_credit_selection_matches_brute_force(spark, data_dir, tmp_path):
    want, dropped = B.credit_ranking(data_dir)
    got = {r.feature: r for r in credit.clean_and_select(spark, data_dir, str(tmp_path)).collect()}
    assert set(got) == set(want)
    for f, (score, rank, selected) in want.items():
        assert got[f].gain_ratio == pytest.approx(score, abs=1e-9)
        assert (got[f].rank, got[f].selected) == (rank, selected)
    assert spark.read.parquet(f"{tmp_path}/cleaned").count() == len(B.credit_clean(data_dir))


def test_wine_ingest_keeps_every_row_in_order(spark, data_dir, tmp_path):
    got = wine.ingest(spark, data_dir, str(tmp_path)).orderBy("row_order").toPandas()
    want = B.wine_rows(data_dir)
    assert got.row_order.tolist() == list(range(1, len(want) + 1))
    assert got.line_no.tolist() == want.line_no.tolist() and got.color.tolist() == want.color.tolist()
    again = wine.ingest(spark, data_dir, str(tmp_path)).count()
    assert again == len(want)


def test_credit_ingest_orders_and_parses(spark, data_dir, tmp_path):
    got = credit.ingest(spark, data_dir, str(tmp_path)).orderBy("source_order").toPandas()
    raw = B.credit_clean.__globals__["pd"].read_parquet(f"{data_dir}/credit_raw.parquet").drop(columns=["_c0"])
    header = raw.apply(lambda col: col.str.lower().isin(["limit_bal", "default payment next month"])).any(axis=1)
    kept = raw[~header].reset_index(drop=True)
    assert got.source_order.tolist() == list(range(1, len(kept) + 1))
    for src, dst in (("X1", "LIMIT_BAL"), ("X6", "PAY_0"), ("Y", "DEFAULT_NEXT_MONTH")):
        want = kept[src].map(B.parse)
        same = (got[dst].isna() & want.isna()) | (got[dst] == want)
        assert same.all()


def test_run_evaluation_is_consistent(spark, data_dir):
    acc = {(r.run_id, r.split): r for r in runs.run_accuracy(spark, data_dir).collect()}
    conf = runs.run_confusion(spark, data_dir).groupBy("run_id", "split").sum("n").collect()
    for r in conf:
        assert acc[(r.run_id, r.split)].n == r["sum(n)"]
    report = runs.run_class_report(spark, data_dir).filter("row_label = 'accuracy'").collect()
    for r in report:
        assert r.f1 == pytest.approx(acc[(r.run_id, r.split)].accuracy)
    board = runs.run_leaderboard(spark, data_dir).collect()
    assert sorted(r.rank for r in board if r.task == "regression") == list(
        range(1, 1 + sum(r.task == "regression" for r in board)))


def test_saved_tree_importances_sum_to_one(spark, data_dir):
    imp = trees.saved_tree_importance(spark, data_dir).groupBy("tree_id").sum("importance").collect()
    for r in imp:
        assert r["sum(importance)"] == pytest.approx(1.0) or r["sum(importance)"] == 0


def test_table_shapes(spark, data_dir):
    shapes = {r.table_name: r for r in inventory.shapes(spark, data_dir).collect()}
    assert shapes["credit_raw"].n_columns == 25 and len(shapes) == 8


def test_wine_approx_bins_stay_close_to_exact(spark, data_dir):
    import numpy as np
    exact = wine.quartile_bins(spark, data_dir).withColumnRenamed("bin", "exact")
    approx = wine.approx_quartile_bins(spark, data_dir).withColumnRenamed("bin", "approx")
    ranks = wine.value_ranks(spark, data_dir)
    got = exact.join(approx, ["column_name", "color", "line_no"]).join(
        ranks, ["column_name", "color", "line_no"]).toPandas()
    assert (got.exact.isna() == got.approx.isna()).all()
    got = got.dropna(subset=["exact"])
    for _, g in got.groupby("column_name"):
        n = len(g)
        g = g.sort_values("value_rank")
        change = np.flatnonzero(np.diff(g.exact.to_numpy())) + 1
        diff = (g.approx - g.exact).abs().to_numpy()
        assert diff.max() <= 1
        for pos in np.flatnonzero(diff):
            assert np.min(np.abs(change - pos)) <= 0.01 * n


def test_train_only_selection_uses_training_rows(spark, data_dir):
    import numpy as np
    got = {r.feature: r for r in credit.train_only_selection(spark, data_dir).collect()}
    split = credit.split_rows(spark, data_dir).toPandas()
    clean = credit.cleaned_credit(spark, data_dir).toPandas().merge(split[["source_order", "split"]], on="source_order")
    train = clean[clean.split == "train"].sort_values("source_order").reset_index(drop=True)
    features = B.CREDIT_COLUMNS[:-1]
    dropped = B.prune(train, features, 0.90)
    y = train.DEFAULT_NEXT_MONTH
    for f in features:
        if f in dropped:
            assert f not in got
            continue
        x = train[f]
        bins = np.trunc(x) if x.nunique() <= 5 else B.rank_bins(x, 5)
        assert got[f].gain_ratio == pytest.approx(B.gain_ratio(B.pd.Series(bins, index=x.index), y), abs=1e-9)
