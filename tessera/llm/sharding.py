"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Texts are hashed into a fixed number of cells; a cell is atomic, so equal texts always share a
shard. Only the cells' sizes reach the driver. They are laid out in a row, the smallest capacity
for which a greedy fill needs no more shards than wanted is found by binary search, and the row is
cut there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_rank
from tessera.session import stored

#: Atomic cells: their number bounds what is collected and broadcast, at any input size.
CELLS = 1 << 16


def _fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Where a greedy fill starts a new shard: each takes consecutive cells up to ``capacity``."""
    ends, start = np.cumsum(sizes), 0
    cuts = [0]
    while True:
        full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + capacity, "right"))
        if full >= len(sizes):
            return np.array(cuts)
        start = full
        cuts.append(start)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which consecutive cells fit into ``shards`` shards."""
    low, high = max(int(sizes.max(initial=0)), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(_fill(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _row_of_cells(sizes: np.ndarray, shards: int) -> np.ndarray:
    """An order of the cells that lets cuts fall between small cells.

    The largest cells are spread first, each to the emptiest of ``shards`` stretches of the row;
    the small ones fill the stretches up, in cell order.
    """
    heavy = np.flatnonzero(sizes > sizes.sum() / shards / 100)
    heavy = heavy[np.argsort(-sizes[heavy], kind="stable")]
    stretches = [(0, k, []) for k in range(shards)]
    for cell in heavy:
        load, k, held = heapq.heappop(stretches)
        heapq.heappush(stretches, (load + int(sizes[cell]), k, [*held, cell]))
    light = np.setdiff1d(np.arange(len(sizes)), heavy)
    ends, fair = np.cumsum(sizes[light]), sizes.sum() / shards
    row, at, wanted = [], 0, 0.0
    for load, _, held in sorted(stretches, key=lambda s: s[1]):
        wanted += max(0.0, fair - load)
        until = int(np.searchsorted(ends, wanted, "right"))
        row += [*held, *light[at:until]]
        at = max(at, until)
    return np.array([*row, *light[at:]], np.int64)


def cut_cells(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard number of every cell. A cell above the fair share of what is left gets its own shard."""
    shard = np.zeros(len(sizes), np.int64)
    order, alone = np.argsort(-sizes, kind="stable"), 0
    while alone < shards - 1 and sizes[order[alone]] > sizes[order[alone:]].sum() / (shards - alone):
        shard[order[alone]] = alone
        alone += 1
    rest = np.sort(order[alone:])
    row = rest[_row_of_cells(sizes[rest], shards - alone)]
    cuts = _fill(sizes[row], smallest_capacity(sizes[row], shards - alone))
    shard[row] = alone + np.searchsorted(cuts, np.arange(len(row)), "right") - 1
    return shard


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24,
                  row_bytes: int = 8) -> DataFrame:
    """One row per document: ``id_col, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus ``row_bytes`` (null text: ``row_bytes``). ``slot``
    numbers a shard's documents from 0 by id; repeated ids take neighbouring slots. A group of equal
    texts larger than a shard's fair share fills a shard alone. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell")), "shard-rows")
    measured = rows.groupBy("cell").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(CELLS, np.int64)
    sizes[measured["cell"]] = measured["size"]
    plan = docs.sparkSession.createDataFrame(
        pd.DataFrame({"cell": np.arange(CELLS, dtype=np.int32), "shard": cut_cells(sizes, shards).astype(np.int32)}),
        "cell int, shard int")
    placed = rows.join(F.broadcast(plan), "cell").drop("cell")
    ranked = global_rank(placed, ["id", "text_crc32"], ["shard"])
    return ranked.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rank") - 1).alias("slot"))
