"""Score text quality with a generalised additive model that has pairwise interactions.

Each feature has a lookup table over its bins, and some pairs of features have a table over both.
The tables are learned by boosting shallow trees in turn, one feature or pair at a time. A score is
a sum of table entries, looked up for many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import shingle_sets, text_blocks, word_hashes
from tessera.session import ship_package, stored

#: What is measured on the whole text; shares are of its bytes.
FEATURES = ["log_bytes", "log_words", "word_length", "upper", "digit", "symbol", "sentence_mark", "line_break",
            "other_script", "distinct_words", "distinct_phrases", "longest_word"]
_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "symbol": b"#$%&*+/<=>@[\\]^_`{|}~!",
            "sentence_mark": b".,;:?'\"()-", "line_break": b"\n", "other_script": range(128, 256)}
_MARKS = np.zeros((len(_CLASSES), 256), np.int64)
for _i, _members in enumerate(_CLASSES.values()):
    _MARKS[_i, list(_members)] = 1


def measure(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Features of every text of a block, one row each."""
    size = np.diff(starts)
    hashes, rows, length = word_hashes(data, starts)
    n = len(size)
    words = np.bincount(rows, minlength=n)
    share = []
    for marks in _MARKS:
        total = np.concatenate([[0], np.cumsum(marks[data])])
        share.append((total[starts[1:]] - total[starts[:-1]]) / np.maximum(size, 1))
    order = np.lexsort((hashes, rows))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    distinct = np.bincount(rows[order][fresh], minlength=n)
    phrases = np.diff(shingle_sets(data, starts, 3)[1])
    longest = np.zeros(n)
    np.maximum.at(longest, rows, length)
    return np.stack([np.log1p(size), np.log1p(words), np.bincount(rows, length, n) / np.maximum(words, 1), *share,
                     distinct / np.maximum(words, 1), phrases / np.maximum(words - 2, 1), np.log1p(longest)], 1)


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the features of each whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in text_blocks(batch.column("text")):
                values = measure(data, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(values)), *[pa.array(v) for v in values.T]], ["id", *FEATURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"id {kind}", *[f"{f} double" for f in FEATURES]]))


@dataclass
class AdditiveModel:
    """Bin limits and lookup tables; the score is the logistic function of the summed entries."""

    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        total = np.full(len(values), self.base)
        for table, own in zip(self.single, at):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def _split(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Step for every cell of a grid from a shallow tree: the best cut along any axis, then both halves."""
    whole = gradient.sum() / (weight.sum() + 1.0)
    step, best = np.full(gradient.shape, whole), 1e-9
    cut = None
    if depth:
        for axis in range(gradient.ndim):
            rest = tuple(a for a in range(gradient.ndim) if a != axis)
            g, w = np.cumsum(gradient.sum(rest))[:-1], np.cumsum(weight.sum(rest))[:-1]
            g_all, w_all = gradient.sum(), weight.sum()
            gain = g**2 / (w + 1) + (g_all - g)**2 / (w_all - w + 1) - g_all**2 / (w_all + 1)
            gain[(w < least) | (w_all - w < least)] = 0
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is not None:
        axis, at = cut
        for part in (slice(None, at), slice(at, None)):
            own = tuple(part if a == axis else slice(None) for a in range(gradient.ndim))
            step[own] = _split(gradient[own], weight[own], depth - 1, least)
    return step


def fit_additive_model(values: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.15,
                       pairs: int = 6, depth: int = 2) -> AdditiveModel:
    """Boost the feature tables in turn, then the tables of the pairs that explain most of what is left."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(v, quantiles)) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(labels):
        return model
    at, total = model.bins(values), np.full(len(labels), model.base)

    def grids(cells: tuple[np.ndarray, ...], shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1.0 / (1.0 + np.exp(-total))
        flat, size = np.ravel_multi_index(cells, shape), int(np.prod(shape))
        return (np.bincount(flat, labels - chance, size).reshape(shape),
                np.bincount(flat, chance * (1 - chance), size).reshape(shape))

    def boost(tables: list[tuple[tuple[np.ndarray, ...], np.ndarray]]) -> None:
        for _ in range(rounds):
            for cells, table in tables:
                step = rate * _split(*grids(cells, table.shape), depth, 1.0)
                table += step
                total[:] += step[cells]

    boost([((own,), table) for own, table in zip(at, model.single)])
    gains = {}
    for i, j in combinations(range(len(edges)), 2):
        gradient, weight = grids((at[i], at[j]), (len(edges[i]) + 1, len(edges[j]) + 1))
        gains[i, j] = float((gradient * _split(gradient, weight, depth, 1.0)).sum())
    for i, j in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[i, j] = np.zeros((len(edges[i]) + 1, len(edges[j]) + 1))
    boost([((at[i], at[j]), table) for (i, j), table in model.pairs.items()])
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", labelled_rows: int = 50_000) -> DataFrame:
    """One row per document: ``id_col, score`` between 0 and 1, higher for better texts.

    The model is fitted on ``labelled`` rows (``id_col``, ``label_col`` 0 or 1): all of them or, where
    there are more, about ``labelled_rows`` chosen by a hash of the id. Null labels and ids take no
    part; without labels every score is 0.5. Null and empty texts are scored like any other.
    """
    features = stored(text_features(docs, id_col, text_col), "quality-features")
    labels = labelled.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    part = labelled_rows / max(labels.count(), 1)
    sample = labels.filter(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < part * 1_000_000).join(
        features, "id").orderBy("id", *FEATURES, "label").toPandas()
    model = fit_additive_model(sample[FEATURES].to_numpy(np.float64), sample["label"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([c.to_numpy(np.float64) for c in columns], 1)))

    return features.select(F.col("id").alias(id_col), score(*FEATURES).alias("score"))
