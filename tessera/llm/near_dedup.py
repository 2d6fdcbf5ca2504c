"""Near-duplicate groups of documents by SetSketch registers.

A document is the set of its distinct word shingles. Its sketch holds, for each of many hash
functions, the smallest hash of the set on an exponential scale, truncated to 16 bits: sketches of
parts merge by taking the larger register, and equal registers are as likely as the sets are alike.

1. One pass over the texts makes a sketch for each document; equal sets collapse into one class.
2. Bands of registers deal classes into buckets. Buckets are compared inside tasks, as blocks of
   bounded size, so that a bucket of any size is compared whole and no pair is written that a
   likelihood estimate over both sketches and set sizes rules out.
3. In each bucket, the class in the middle is compared with all others and takes in those that are
   likely similar, then the middle of the rest, and so on: many copies of one text cost one comparison
   each. These links are confirmed on the full sets and joined into components. Every pair that still
   lies between two components of a bucket is then confirmed as well, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, shingle_sets, text_blocks
from tessera.session import default_partitions, ship_package, stored

#: SetSketch parameters: base of the exponential scale, hash rate, largest register value.
SCALE_BASE, RATE, LARGEST = 1.001, 20.0, 65_535

#: Standard deviations that an estimate may lie below the threshold before a pair is ruled out.
SLACK = 4.0

#: Classes of one bucket that are compared with each other in one block.
BLOCK = 2_048

#: Rows of buckets for each cell, on average (about 10 MB).
CELL_ROWS = 20_000

#: Up to so many classes (about 50 MB), their texts are picked out of the corpus without moving it.
BROADCAST_ROWS = 1_000_000


def _multipliers(registers: int) -> np.ndarray:
    draw = np.random.RandomState(7).randint(0, 2**63 - 1, registers).astype(np.uint64)
    return draw * np.uint64(2) + np.uint64(1)


def sketches(values: np.ndarray, limits: np.ndarray, registers: int) -> np.ndarray:
    """Registers of non-empty sets: ``values[limits[i]:limits[i+1]]`` are the hashes of set ``i``."""
    smallest = np.empty((len(limits) - 1, registers), np.uint64)
    for i, factor in enumerate(_multipliers(registers)):
        smallest[:, i] = np.minimum.reduceat(values * factor, limits[:-1])
    uniform = (smallest.astype(np.float64) + 1.0) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    level = np.floor(1.0 - np.log(exponential) / math.log(SCALE_BASE))
    return np.clip(level, 0, LARGEST).astype(np.uint16)


def estimate_similarity(greater: np.ndarray, less: np.ndarray, equal: np.ndarray,
                        size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity given register comparisons and both set sizes."""
    u = (size_a / (size_a + size_b))[:, None]
    v = 1.0 - u
    grid = np.linspace(0.4, 1.0, 61)[None, :] * np.minimum(u / v, v / u)
    part = (SCALE_BASE - 1) / SCALE_BASE
    p_greater = -np.log1p(-np.maximum(u - v * grid, 1e-12) * part) / math.log(SCALE_BASE)
    p_less = -np.log1p(-np.maximum(v - u * grid, 1e-12) * part) / math.log(SCALE_BASE)
    p_equal = np.maximum(1.0 - p_greater - p_less, 1e-12)
    likelihood = (greater[:, None] * np.log(p_greater) + less[:, None] * np.log(p_less)
                  + equal[:, None] * np.log(p_equal))
    return grid[np.arange(len(grid)), likelihood.argmax(1)]


def _set_rows(batch: pa.RecordBatch, width: int):
    """For every text of a batch: (row, sorted shingle hashes), None for an empty set."""
    for first, data, starts in text_blocks(batch.column("text")):
        values, limits = shingle_sets(data, starts, width)
        yield first, values, limits


def _key(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def sketch_table(docs: DataFrame, width: int, registers: int) -> DataFrame:
    """``id, n_shingles, set_key, sketch`` for each row of ``id, text``; an empty set has no key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, limits in _set_rows(batch, width):
                sizes = np.diff(limits)
                full = np.flatnonzero(sizes)
                keys, marks = np.full(len(sizes), None, object), np.full(len(sizes), None, object)
                if len(full):
                    made = sketches(values, np.append(limits[:-1][full], len(values)), registers)
                    for i, sketch in zip(full, made):
                        keys[i], marks[i] = _key(values[limits[i]:limits[i + 1]]), sketch.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                    ["id", "n_shingles", "set_key", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, set_key binary, sketch binary")


def _buckets(classes: DataFrame, registers: int, band: int) -> DataFrame:
    """``set_key, band, bucket`` for every band of a class's sketch, for buckets that hold several classes.

    A bucket of more than ``BLOCK`` classes becomes one sub-bucket for every pair of its blocks, so
    that all its classes still meet while no task holds the whole bucket.
    """
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", 1 + 2 * band * i, 2 * band))
             for i in range(registers // band)]
    entries = classes.select("set_key", F.posexplode(F.array(*bands)).alias("band", "bucket"))
    counts = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    entries = entries.join(counts, "bucket")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key", "bucket"), blocks).cast("int")
    return entries.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "set_key", "band", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))


class _Cell:
    """The buckets of one task's cell, with their classes' sketches side by side."""

    def __init__(self, rows: pd.DataFrame, percent: int, registers: int, band: int) -> None:
        rows = rows.sort_values(["bucket", "set_key"], kind="stable").reset_index(drop=True)
        self.rows, self.keys = rows, rows["set_key"].to_numpy()
        self.sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, registers)
        self.size = rows["n_shingles"].to_numpy(np.float64)
        self.part = pd.factorize(rows["part"])[0]
        self.percent, self.registers, self.band = percent, registers, band
        share = percent / 100
        self.least = share - SLACK * math.sqrt(share * (1 - share) / registers)

    def buckets(self) -> Iterator[tuple[int, int]]:
        """Limits of the buckets that hold more than one component."""
        bucket = self.rows["bucket"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if (self.part[begin:end] != self.part[begin]).any():
                yield begin, end

    def partners(self, at: int, other: np.ndarray) -> np.ndarray:
        """Those of ``other`` classes, of other components, that may be similar enough to class ``at``."""
        # Sets whose sizes differ too much cannot reach the threshold.
        low, high = np.minimum(self.size[other], self.size[at]), np.maximum(self.size[other], self.size[at])
        other = other[(self.part[other] != self.part[at]) & (100 * low >= self.percent * high)]
        equal = (self.sketch[other] == self.sketch[at]).sum(1)
        close = equal >= self.registers * (self.least - 0.1)
        other, equal = other[close], equal[close]
        if not len(other):
            return other
        less = (self.sketch[at] < self.sketch[other]).sum(1)
        like = estimate_similarity(self.registers - equal - less, less, equal,
                                   np.full(len(other), self.size[at]), self.size[other])
        return other[like >= self.least]

    def middle(self, members: np.ndarray) -> int:
        """The class that agrees with the registers' medians most often: of many copies, the one they stem from."""
        if len(members) < 3:
            return members[0]
        median = np.partition(self.sketch[members], len(members) // 2, axis=0)[len(members) // 2]
        return members[(self.sketch[members] == median).sum(1).argmax()]

    def proposed(self) -> pd.DataFrame:
        """``a, b``: for each bucket, likely links between a class in the middle and those around it; and
        ``a`` alone for every class that has a likely partner."""
        found, live = set(), set()
        for begin, end in self.buckets():
            everyone = np.arange(begin, end)
            rest = np.ones(end - begin, bool)
            while rest.any():
                at = self.middle(everyone[rest])
                rest[at - begin] = False
                other = self.partners(at, everyone)
                if len(other):
                    live.update(self.keys[other], [self.keys[at]])
                    found.update(tuple(sorted((self.keys[at], self.keys[j]))) for j in other[rest[other - begin]])
                    rest[other - begin] = False
        return pd.DataFrame([*found, *((key, None) for key in live)], columns=["a", "b"])

    def first_met(self, begin: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """The likely pairs of a bucket that share no earlier band, so that each pair comes up once."""
        number = self.rows["band"].to_numpy()
        for at in range(begin, end - 1):
            other = self.partners(at, np.arange(at + 1, end))
            if not len(other):
                continue
            same = (self.sketch[other] == self.sketch[at]).reshape(len(other), -1, self.band).all(2)
            yield at, other[same.argmax(1) == number[at]]

    def open_members(self) -> pd.DataFrame:
        """``bucket, set_key`` of classes that have a likely partner in another component."""
        live = np.zeros(len(self.rows), bool)
        for begin, end in self.buckets():
            for at, other in self.first_met(begin, end):
                live[at] |= len(other) > 0
                live[other] = True
        return self.rows.loc[live, ["bucket", "set_key"]]

    def confirmed(self) -> pd.DataFrame:
        """``a, b``: similar classes of different components, compared on their full sets."""
        sets = [np.frombuffer(s, np.uint64) for s in self.rows["shingles"]]
        found = []
        for begin, end in self.buckets():
            for at, other in self.first_met(begin, end):
                for j in other:
                    if _similar(sets[at], sets[j], self.percent):
                        found.append(sorted((self.keys[at], self.keys[j])))
        return pd.DataFrame(found, columns=["a", "b"])


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.intersect1d(x, y, assume_unique=True).size
    return 100 * both >= percent * (x.size + y.size - both)


def _cells(rows: DataFrame, count: int, *more: str) -> DataFrame:
    """Bucket rows grouped into ``count`` cells of many buckets; a cell is what one call compares."""
    return rows.select("bucket", "band", "set_key", "n_shingles", "sketch", "part", *more,
                       F.pmod(F.xxhash64("bucket"), F.lit(count)).alias("cell")).groupBy("cell")


def _shingle_table(keys: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``set_key, shingles``: the full sorted sets of the given classes, from one text of each."""
    needed = stored(keys.distinct().join(classes, "set_key").select(
        "set_key", F.col("id").alias("needed_id")), "near-needed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, limits in _set_rows(batch, width):
                sets = [values[a:b] for a, b in zip(limits[:-1], limits[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_key").slice(first, len(sets)), pa.array([_key(s) for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "own_key", "shingles"])

    # Rows that share an id may hold different texts: the set's own key tells which one is meant.
    if needed.count() <= BROADCAST_ROWS:  # else both sides are shuffled by id
        needed = F.broadcast(needed)
    texts = docs.join(needed, F.col("id").eqNullSafe(F.col("needed_id"))).select("set_key", "text")
    sets = texts.mapInArrow(run, "set_key binary, own_key binary, shingles binary").filter(
        "set_key = own_key").select("set_key", "shingles")
    return stored(sets, "near-sets").dropDuplicates(["set_key"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a binary, b binary"))


def components(links: DataFrame) -> DataFrame:
    """``set_key, part``: the smallest key reachable from every key that has a link ``a, b``.

    Labels spread along links and are then replaced by their own label's label, which halves the
    remaining distance in every round.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-edges")
    labels = stored(edges.groupBy(F.col("a").alias("set_key")).agg(
        F.least(F.min("b"), F.first("a")).alias("part")), "component-labels")
    while True:
        near = edges.join(labels.withColumnRenamed("set_key", "b"), "b").groupBy(
            F.col("a").alias("set_key")).agg(F.min("part").alias("near"))
        spread = labels.join(near, "set_key").select(
            "set_key", F.least("part", "near").alias("part"), F.col("part").alias("was"))
        above = labels.select(F.col("set_key").alias("part"), F.col("part").alias("above"))
        moved = stored(spread.join(above, "part").select(
            "set_key", F.least("part", "above").alias("part"), "was"), "component-labels")
        labels = moved.select("set_key", "part")
        if moved.filter("part != was").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80, registers: int = 160, band: int = 5) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``percent`` / 100; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document with that id. A text shorter than a shingle is one shingle; null
    and empty texts, and texts without words, have an empty set and stand alone. Rows that repeat
    an id are rows of their own; a null id is a group's id only if the group has no other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(sketch_table(docs, words, registers), "near-sketches")
    classes = stored(sketched.filter("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "near-classes")
    buckets = stored(_buckets(classes, registers, band), "near-buckets")
    cells = max(8 * default_partitions(docs.sparkSession), buckets.count() // CELL_ROWS)
    members = buckets.join(classes.drop("id"), "set_key")

    likely = stored(_cells(members.withColumn("part", F.col("set_key")), cells).applyInPandas(
        lambda rows: _Cell(rows, percent, registers, band).proposed(), "a binary, b binary").distinct(), "near-pairs")
    # The full sets of all classes that any later step compares, from one pass over the texts.
    sets = _shingle_table(likely.filter("b is null").select(F.col("a").alias("set_key")), classes, docs, words)
    links = stored(_confirmed(likely.filter("b is not null"), sets, percent), "near-links")
    parts = components(links)

    # What is left to compare: classes with a likely partner outside their own component.
    members = members.join(parts, "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
    still_open = stored(_cells(members, cells).applyInPandas(
        lambda rows: _Cell(rows, percent, registers, band).open_members(), "bucket bigint, set_key binary"), "near-open")
    more = stored(_cells(members.join(still_open, ["bucket", "set_key"], "left_semi").join(sets, "set_key"), cells, "shingles")
                  .applyInPandas(lambda rows: _Cell(rows, percent, registers, band).confirmed(), "a binary, b binary"),
                  "near-links")
    if not more.isEmpty():
        parts = components(links.union(more))

    least = classes.join(parts, "set_key", "left").select(
        "set_key", "id", F.coalesce("part", "set_key").alias("part"))
    smallest = least.groupBy("part").agg(F.min("id").alias("component_id"))
    named = stored(least.join(smallest, "part").select("set_key", "component_id"), "near-components")
    linked = sketched.filter("set_key is not null").select("id", "n_shingles", "set_key").join(named, "set_key")
    alone = sketched.filter("set_key is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.select("id", "n_shingles", "component_id").union(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
