"""Nearest vectors by cosine with query-aware collision counting.

Vectors are scaled to length one, where the nearest by cosine are the nearest by distance. Every
block of vectors is projected on many random directions, and each projection is kept as one sorted
array. Around a query's own projections, windows widen step by step; a vector that falls into enough
of them is compared exactly. A query is done with a block when the windows are so wide that a vector
as near as the last of its best ones would have been found.

Vectors and queries are dealt into blocks of bounded size, and every query block meets every vector
block in a task of its own; only a query's best few of each block leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package, stored

PROJECTIONS = 48
#: Share of the windows that a vector has to fall into before it is compared.
COLLISIONS = 0.6
#: Standard deviations of the collision count allowed for when a search ends.
CAUTION = 1.5
#: Windows start at this half-width and grow by this factor.
FIRST_WIDTH, GROWTH = 0.6, 1.3
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 8_192


def _quantile(share: float) -> float:
    """The x for which a standard normal value lies within -x and x with probability ``share``."""
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if math.erf(middle / math.sqrt(2)) < share else (low, middle)
    return high


class CollisionIndex:
    """Sorted projections of a block of vectors of length one."""

    def __init__(self, vectors: np.ndarray, projections: int = PROJECTIONS) -> None:
        self.vectors = vectors.astype(np.float32)
        self.directions = np.random.RandomState(11).standard_normal((vectors.shape[1], projections))
        placed = (vectors @ self.directions).T
        order = np.argsort(placed, axis=1, kind="stable")
        #: Place of every vector in each sorted array.
        self.place = np.empty(placed.shape, np.uint16 if len(vectors) <= 1 << 16 else np.uint32)
        np.put_along_axis(self.place, order, np.arange(len(vectors), dtype=self.place.dtype)[None, :], 1)
        # One array holds all sorted projections, each moved behind the one before it.
        self.apart = np.arange(projections) * (4 * np.abs(placed).max(initial=1.0) + 4)
        self.sorted = (np.take_along_axis(placed, order, 1) + self.apart[:, None]).ravel()
        self.first = np.arange(projections) * len(vectors)
        self.needed = math.ceil(COLLISIONS * projections)
        share = min(0.99, COLLISIONS + CAUTION * math.sqrt(COLLISIONS * (1 - COLLISIONS) / projections))
        self.reach = _quantile(share)

    def search(self, query: np.ndarray, k: int, excluded: np.ndarray) -> np.ndarray:
        """Rows of the ``k`` nearest vectors found and of all that rounding could put among them."""
        query32 = query.astype(np.float32)
        at = query @ self.directions + self.apart
        n, compared = len(self.vectors), excluded.copy()
        distance = np.full(n, np.inf)
        width = FIRST_WIDTH
        while True:
            low = np.clip(np.searchsorted(self.sorted, at - width) - self.first, 0, n)
            high = np.clip(np.searchsorted(self.sorted, at + width, "right") - self.first, 0, n)
            # A vector collides where its place lies inside the window; places below it wrap around.
            inside = self.place - low.astype(self.place.dtype)[:, None] < (high - low).astype(self.place.dtype)[:, None]
            hits = inside.view(np.uint8).sum(0, dtype=np.uint8)
            found = np.flatnonzero((hits >= self.needed) & ~compared)
            compared[found] = True
            distance[found] = np.sqrt(np.maximum(2 - 2 * (self.vectors[found] @ query32), 0))
            last = np.partition(distance, k - 1)[k - 1] if n > k else np.inf
            if compared.all() or last * self.reach <= width:
                return np.flatnonzero(distance <= last + 1e-3) if np.isfinite(last) else np.flatnonzero(np.isfinite(distance))
            width *= GROWTH


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * math.sqrt((query * query).sum()))


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple]:
    if not len(vectors) or not len(queries):
        return
    original = np.array(vectors["vector"].tolist(), np.float64)
    index = CollisionIndex(original / np.sqrt((original**2).sum(1, keepdims=True)))
    row, ids = vectors["row"].to_numpy(), vectors["id"].to_numpy()
    for query_row, query_id, query in zip(queries["query_row"], queries["query_id"], queries["query_vector"]):
        query = np.asarray(query, np.float64)
        found = index.search(query / math.sqrt((query**2).sum()), k, row == query_row)
        score = _cosines(original[found], query)
        for i in np.lexsort((ids[found], -score))[:k]:
            yield query_row, query_id, ids[found[i]], float(score[i])


def nearest_vectors(table: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` rows nearest to each query row by cosine.

    Queries are the rows of ``table`` for which ``is_query`` holds; a query is no neighbour of its
    own row, but of rows that repeat it. Ties go to the smaller id. Rows take no part when their id
    or vector is null, or the vector is empty, zero, or holds a null or non-finite component; vectors
    of another length than most are compared among themselves. The search is approximate, the scores
    are exact.
    """
    ship_package(table.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    fine = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(table.withColumn("query", F.coalesce(is_query, F.lit(False))).filter(F.col(id_col).isNotNull() & fine).select(
        F.col(id_col).alias("id"), vector.alias("vector"), "query", F.size(vector).alias("width"),
        F.monotonically_increasing_id().alias("row")), "near-vectors")
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = max(1, -(-total // BLOCK_VECTORS)), max(1, -(-queries // BLOCK_QUERIES))
    own = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", own(blocks, 1).alias("block"), every(query_blocks).alias("query_block"))
    right = rows.filter("query").select(
        F.col("row").alias("query_row"), F.col("id").alias("query_id"), F.col("vector").alias("query_vector"),
        F.col("width").alias("query_width"), own(query_blocks, 2).alias("for_query_block"), every(blocks).alias("for_block"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_search_block(vectors, asked, k), columns=["query_row", "query_id", "id", "score"])

    found = left.groupBy("width", "block", "query_block").cogroup(
        right.groupBy("query_width", "for_block", "for_query_block")).applyInPandas(
        search, f"query_row long, query_id {kind}, id {kind}, score double")
    # At most k rows for each query and block.
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
