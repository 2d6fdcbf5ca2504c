"""Pack documents into as few token sequences of a fixed capacity as possible.

Documents are encoded and only those above the capacity are cut. What matters for packing is how
many pieces there are of each length, a table of at most ``capacity`` counts at any corpus size.
On these counts, small sets of lengths that dominate every other set with the same largest length
are fixed as finished sequences (Martello and Toth's reduction); the remaining lengths are placed
best fit, longest first. The plan's sequences are then handed out to the pieces by their rank
within each length.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import encoded_blocks
from tessera.operators.ranking import global_rank
from tessera.session import ship_package, stored

#: Some sequences with the same content: how often, and the count of each length.
Pattern = tuple[int, dict[int, int]]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids``: each document's ids and an end id, as 32-bit little-endian bytes.

    A document above ``capacity`` is cut so that all pieces but the first are full. A null text is
    empty and has the end id alone.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, limits in encoded_blocks(batch.column("text"), tokenizer, end_id):
                total = np.diff(limits)
                count = -(-total // capacity)
                owner = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                last = total[owner] - capacity * (count[owner] - 1 - piece)
                start = np.maximum(0, last - capacity)
                raw = ids.astype("<u4", copy=False).tobytes()
                at = limits[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(total)).take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(last - start, pa.int64()),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(at + start, at + last)], pa.binary())],
                    ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary")


class _Lengths:
    """Counts of the lengths still to pack, with the available lengths in order."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.counts = Counter({k: n for k, n in counts.items() if n})
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            self.order.remove(length)

    def smallest(self, k: int) -> list[int]:
        found: list[int] = []
        for length in self.order:
            found += [length] * min(k - len(found), self.counts[length])
            if len(found) == k:
                break
        return found

    def fitting(self, room: int) -> int:
        """The largest available length of at most ``room``, else 0."""
        at = bisect.bisect_right(self.order, room)
        return self.order[at - 1] if at else 0


def _dominating(rest: _Lengths, room: int) -> list[int] | None:
    """Lengths that belong beside a piece that leaves ``room``: no other choice can be better."""
    best = rest.fitting(room)
    if not best:
        return []
    if best == room or sum(rest.smallest(2)) > room or len(rest.smallest(2)) < 2:
        return [best]
    three = rest.smallest(3)
    if len(three) == 3 and sum(three) <= room:
        return None
    # At most two more pieces fit. Compare every pair (large, small) with the best single piece and
    # with the pair of the best piece and the largest one that still fits beside it.
    rest.counts[best] -= 1
    second = max((x for x in rest.order if x <= room - best and rest.counts[x]), default=0)
    rest.counts[best] += 1
    single = double = True
    for small in rest.order:
        large = rest.fitting(room - small)
        if large < small or (large == small and rest.counts[small] < 2):
            continue
        single &= large + small <= best
        double &= small <= second or large + small <= best
    return [best] if single else [best, second] if double and second else None


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Finished sequences that some best packing has, and the counts of the lengths that remain."""
    rest, fixed = _Lengths(counts), []
    changed = True
    while changed:
        changed = False
        for length in sorted(rest.order, reverse=True):
            while rest.counts[length]:
                rest.take(length, 1)
                beside = _dominating(rest, capacity - length)
                if beside is None:
                    rest.counts[length] += 1
                    if rest.counts[length] == 1:
                        bisect.insort(rest.order, length)
                    break
                rest.counts[length] += 1
                if rest.counts[length] == 1:
                    bisect.insort(rest.order, length)
                held = Counter([length, *beside])
                times = min(rest.counts[x] // n for x, n in held.items())
                for x, n in held.items():
                    rest.take(x, n * times)
                fixed.append((times, dict(held)))
                changed = True
    return fixed, dict(rest.counts)


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit, longest first, for many equal pieces at a time."""
    by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(times: int, held: dict[int, int], room: int) -> None:
        if times:
            if room not in by_room:
                by_room[room] = []
                bisect.insort(rooms, room)
            by_room[room].append((times, held))

    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                times, held, room = left, {}, capacity
            else:
                room = rooms[at]
                times, held = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            # A sequence that has taken a piece fits the next one best, while it has room for it.
            each = room // length
            full = min(times, left // each)
            put(full, {**held, length: held.get(length, 0) + each}, room - each * length)
            left -= full * each
            used = full
            if left and full < times:
                put(1, {**held, length: held.get(length, 0) + left}, room - left * length)
                left, used = 0, full + 1
            if held:
                put(times - used, held, room)
    return [pattern for patterns in by_room.values() for pattern in patterns]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences of at most ``capacity`` that hold all pieces of the given lengths."""
    fixed, rest = fix_dominating_sets(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _handout(patterns: list[Pattern]) -> pd.DataFrame:
    """Which ranks of each length go to which sequences: a row per pattern and length."""
    rows, sequence, given = [], 0, Counter()
    for times, held in patterns:
        offset = 0
        for length, each in held.items():
            rows.append((length, given[length], given[length] + times * each, each, sequence, offset))
            given[length] += times * each
            offset += length * each
        sequence += times
    names = ["for_length", "from_rank", "to_rank", "each", "first_sequence", "first_offset"]
    return pd.DataFrame(rows, columns=names).astype("int64")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``id, piece, length``; other columns stay.

    Rows that repeat an id are packed as documents of their own. An empty table gives no rows.
    """
    pieces = stored(pieces, "pack-pieces")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = _handout(pack_lengths(counts, capacity))
    # At most a few rows for each pair of lengths, whatever the number of documents.
    plan = F.broadcast(pieces.sparkSession.createDataFrame(
        plan, "for_length long, from_rank long, to_rank long, each long, first_sequence long, first_offset long"))
    ranked = global_rank(pieces, ["id", "piece"], ["length"]).withColumn("rank", F.col("rank") - 1)
    placed = ranked.join(plan, (F.col("length") == F.col("for_length")) & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank")))
    place = F.col("rank") - F.col("from_rank")
    return placed.select(
        *pieces.columns, (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(place, F.col("each")) * F.col("length")).alias("offset"))
