"""Saved-model jobs against independent NumPy versions written out loop by loop."""

import numpy as np
import pandas as pd
import pytest

from tests import bruteforce as B
from tessera.plans import networks, trees


def _model(data_dir, model_id):
    t = pd.read_parquet(f"{data_dir}/model_tensors.parquet")
    t = t[t.model_id == model_id].drop_duplicates(["tensor"])
    tensors = {r.tensor: np.asarray(r.vals, dtype=float).reshape(tuple(r.shape)) for r in t.itertuples()}
    features = list(t.features.iloc[0]) if t.features.iloc[0] is not None else None
    return tensors, features


def _mlp_probs(T, X):
    h1 = np.maximum(X @ T["W1"] + T["b1"], 0)
    h2 = np.maximum(h1 @ T["W2"] + T["b2"], 0)
    s = np.clip((h2 @ T["W3"] + T["b3"])[:, 0], -500, 500)
    return 1 / (1 + np.exp(-s)), (X, h1, h2)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_full_batch_steps_match_numpy(spark, data_dir):
    T, feats = _model(data_dir, "cr-mlp-sgd-r11")
    clean = B.credit_clean(data_dir)
    X = (clean[feats].to_numpy() - T["input_mean"]) / T["input_std"]
    y = clean.DEFAULT_NEXT_MONTH.to_numpy()
    m = len(y)
    for _ in range(3):
        p, (x0, h1, h2) = _mlp_probs(T, X)
        d3 = ((p - y) / m)[:, None]
        g = {"W3": h2.T @ d3, "b3": d3.sum(0)}
        d2 = (d3 @ T["W3"].T) * (h2 > 0)
        g.update(W2=h1.T @ d2, b2=d2.sum(0))
        d1 = (d2 @ T["W2"].T) * (h1 > 0)
        g.update(W1=x0.T @ d1, b1=d1.sum(0))
        T = {k: (v - 0.01 * g[k] if k in g else v) for k, v in T.items()}
    got = {r.tensor: np.asarray(r.vals) for r in networks.full_batch_steps(spark, data_dir).collect()}
    assert set(got) == {"input_mean", "input_std", "W1", "b1", "W2", "b2", "W3", "b3"}
    for k, v in got.items():
        assert np.allclose(v, T[k].ravel(), rtol=1e-9, atol=1e-12), k


def test_credit_scoring_matches_numpy(spark, data_dir):
    got = networks.credit_scoring(spark, data_dir).toPandas()
    clean = B.credit_clean(data_dir)
    for model_id, g in got.groupby("model_id"):
        T, feats = _model(data_dir, model_id)
        X = (clean[feats].to_numpy() - T["input_mean"]) / T["input_std"]
        p, _ = _mlp_probs(T, X)
        assert np.allclose(np.sort(g.probability.to_numpy()), np.sort(p), rtol=1e-9)
        assert ((g.probability >= 0.5).astype(int) == g.prediction).all()


def _conv_loops(x, w, b, pad=0):
    x = np.pad(x, ((0, 0), (pad, pad), (pad, pad)))
    k, c, kh, kw = w.shape
    ho, wo = x.shape[1] - kh + 1, x.shape[2] - kw + 1
    out = np.zeros((k, ho, wo))
    for f in range(k):
        for i in range(ho):
            for j in range(wo):
                out[f, i, j] = (w[f] * x[:, i:i + kh, j:j + kw]).sum() + b[f]
    return out


def _pool(a):
    h, w = a.shape[1] // 2, a.shape[2] // 2
    return np.array([[[a[c, 2 * i:2 * i + 2, 2 * j:2 * j + 2].mean() for j in range(w)] for i in range(h)]
                     for c in range(a.shape[0])])


def test_image_scoring_matches_loop_convolutions(spark, data_dir):
    imgs = pd.read_parquet(f"{data_dir}/digit_images.parquet")
    imgs = imgs[imgs.pixels.map(len) == 784].head(3)
    ids = set(imgs.image_id)
    small = networks.small_cnn_predict(spark, data_dir).toPandas()
    lenet = networks.lenet5_predict(spark, data_dir).toPandas()
    for r in imgs.itertuples():
        x = ((np.asarray(r.pixels, float) / 255 - 0.1307) / 0.3081).reshape(1, 28, 28)
        mid = small.model_id.iloc[0]
        T, _ = _model(data_dir, mid)
        f = _pool(np.maximum(_conv_loops(x, T["conv1_w"], T["conv1_b"]), 0)).ravel()
        z = np.maximum(f @ T["fc1_w"] + T["fc1_b"], 0) @ T["fc2_w"] + T["fc2_b"]
        row = small[small.image_id == r.image_id].iloc[0]
        assert np.allclose(row.logits, z, rtol=1e-9) and row.prediction == int(np.argmax(z))
        T, _ = _model(data_dir, lenet.model_id.iloc[0])
        a = _pool(np.tanh(_conv_loops(x, T["conv1_w"], T["conv1_b"], pad=2)))
        a = _pool(np.tanh(_conv_loops(a, T["conv2_w"], T["conv2_b"]))).ravel()
        a = np.tanh(T["fc1_w"] @ a + T["fc1_b"])
        a = np.tanh(T["fc2_w"] @ a + T["fc2_b"])
        z = T["fc3_w"] @ a + T["fc3_b"]
        row = lenet[lenet.image_id == r.image_id].iloc[0]
        assert np.allclose(row.logits, z, rtol=1e-9) and row.prediction == int(np.argmax(z))
    assert ids <= set(small.image_id)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_saved_trees_score_like_a_traversal(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    nodes = pd.read_parquet(f"{data_dir}/tree_nodes.parquet").drop_duplicates(["tree_id", "node_id"])
    rows = B.wine_rows(data_dir)
    got = trees.saved_tree_predictions(spark, data_dir).toPandas().set_index(["tree_id", "color", "line_no"])
    for tid, t in nodes.groupby("tree_id"):
        by_id = {int(r.node_id): r for r in t.itertuples()}
        for r in rows.head(200).itertuples():
            node, pred = by_id[0], None
            while True:
                if node.feature is None:
                    pred = int(node.prediction)
                    break
                v = getattr(r, node.feature)
                if pd.isna(v):
                    break
                nxt = node.left_child if v <= node.threshold else node.right_child  # NaN threshold: right
                if pd.isna(nxt) or int(nxt) not in by_id:
                    pred = int(node.prediction)
                    break
                node = by_id[int(nxt)]
            g = got.loc[(tid, r.color, r.line_no), "prediction"]
            assert (pred is None and pd.isna(g)) or g == pred
