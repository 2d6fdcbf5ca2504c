"""Remove passages that repeat an earlier document, byte for byte.

Every suffix of every text that begins with the same ``length`` bytes belongs together, and the one in
the smallest document stays. The suffixes are sorted one bucket at a time: a bucket holds those whose
digest falls to it, so its memory does not depend on how long passages run on.

Most suffixes have no equal. To leave them out, a difference cover is ranked first: of ``PERIOD``
consecutive positions only ``COVER`` is looked at, and any two positions have a common distance below
``PERIOD`` at which both lie in the cover. Two equal strings of ``length`` bytes therefore show equal
strings of ``length - PERIOD + 1`` bytes at covered positions, and only suffixes near such a tie are sorted.

Both steps first settle what a task sees in its own texts and send on one text for each string, so a
passage that stands in a third of all texts does not fill a bucket. Of equal texts only the first is
sorted at all.

Either step deals its strings in several rounds, each a share of all digests, so that only that share lies
on disk at once. A bucket sends what it found to the places where texts are put together again, in one row
for each of them. The size of all texts sets the number of buckets, so that rows are few however the input
is split into files and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, text_blocks
from tessera.session import default_partitions, ship_package, short_lived_shuffles, stored

#: A perfect difference cover: every difference modulo 31 is that of two of these six.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
#: Suffixes that a task holds before it deals them to buckets (about 100 MB).
HELD_SUFFIXES = 1 << 20
#: Places whose digests are computed at once, so that a processor's cache holds them.
CACHED_PLACES = 1 << 14
#: Shares of all digests that are dealt and sorted one after the other.
ROUNDS = 3
#: Bytes of text for each bucket; a task sorts one of its buckets at a time.
BUCKET_BYTES = 8 << 20
#: Bytes of a digest that tell the strings of a bucket apart. A false tie costs a little work, a false
#: repetition would cost text.
TIE_BYTES, REPEAT_BYTES = 5, 8

_BYTE_VALUE = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_DEALT = pa.schema({"bucket": pa.int32(), "digests": pa.binary(), "documents": pa.binary(), "texts": pa.binary(),
                    "runs": pa.binary(), "places": pa.binary()})
_DEALT_SQL = "bucket int, digests binary, documents binary, texts binary, runs binary, places binary"
_FOUND = pa.schema({"part": pa.int32(), "texts": pa.binary(), "runs": pa.binary(), "places": pa.binary()})
_FOUND_SQL = "part int, texts binary, runs binary, places binary"
_PLACES = pa.schema({"same": pa.int64(), "places": pa.list_(pa.int32())})
_PLACES_SQL = "same bigint, places array<int>"


def string_digests(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit digest of the ``length`` bytes from every place on."""
    out = np.zeros(max(0, len(data) - length + 1), np.uint64)
    for at in range(0, len(out), CACHED_PLACES):
        out[at:at + CACHED_PLACES] = _digests(data[at:at + CACHED_PLACES + length - 1], length)
    return out


def _digests(data: np.ndarray, length: int) -> np.ndarray:
    """Digests put together from those of shorter strings, whose lengths are powers of two."""
    n = len(data) - length + 1
    part, out, size, base, done = _BYTE_VALUE[data], np.zeros(n, np.uint64), 1, _BASE, 0
    while size <= length:
        if length & size:
            out *= np.uint64(base)
            out += part[done:done + n]
            done += size
        if 2 * size <= length:
            part = part[:-size] * np.uint64(base) + part[size:]
        size, base = 2 * size, base * base % 2**64
    return mix(out)


def _packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values, all first bytes before all second ones, which compresses well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    """The values of a column's only row."""
    planes = np.frombuffer(column[0].as_buffer(), np.uint8).reshape(width, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :width] = planes.T
    return wide.view(np.int64).ravel()


def _settled(digests: np.ndarray, documents: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of the suffixes at hand, those already known to count, and those that others must hear of.

    A suffix counts if another document has its string; with ``earlier``, if a smaller document has it.
    """
    order = np.argsort(digests)
    sorted_, owner = digests[order], documents[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]])[:len(order)])
    if not len(first):
        return order, order
    size = np.diff(first, append=len(order))
    least = np.repeat(np.minimum.reduceat(owner, first), size)
    if earlier:
        return order[owner > least], order[owner == least]
    common = np.repeat(np.maximum.reduceat(owner, first), size) > least
    speaks = ~common
    speaks[first] = True
    return order[common], order[speaks]


def _distinct(texts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and place once, by text and then by place."""
    order = np.argsort(texts)
    texts = texts[order]
    first = np.concatenate([[True], texts[1:] != texts[:-1]])[:len(order)]
    pairs = np.sort((np.cumsum(first) - 1) << 32 | places[order])  # far faster than sorting by two keys
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)]]
    return texts[first][pairs >> 32], pairs & 0xFFFFFFFF


def _limits(texts: np.ndarray) -> np.ndarray:
    """Limits of the runs of equal texts."""
    return np.concatenate([[0], np.flatnonzero(texts[1:] != texts[:-1]) + 1, [len(texts)]])


def _dealt(suffixes: Iterator[tuple], turn: int, buckets: int, earlier: bool, held: int) -> Iterator[pa.RecordBatch]:
    """Deal ``(digests, documents, texts, places)`` whose digest has its turn to buckets; what is settled here
    travels without a digest.

    A text's places in a bucket follow each other, so texts are sent as runs and places as steps.
    """
    parts, size = [], 0

    def deal():
        digests, documents, texts, places = (np.concatenate(c) for c in zip(*parts))
        known, asked = _settled(digests, documents, earlier)
        width = REPEAT_BYTES if earlier else TIE_BYTES
        for rows, bucket, settled in ((asked, digests[asked] // np.uint64(ROUNDS) % np.uint64(buckets), False), (known, documents[known] % buckets, True)):
            both = np.sort(bucket.astype(np.int64) << 32 | rows)  # far faster than sorting by two keys
            rows, bucket = both & 0xFFFFFFFF, both >> 32
            limits = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
            for at, (lo, hi) in enumerate(zip(limits, limits[1:])):
                if lo < hi:
                    r = rows[lo:hi]
                    first = np.flatnonzero(np.concatenate([[True], (texts[r[1:]] != texts[r[:-1]]) | (documents[r[1:]] != documents[r[:-1]])]))
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": [at],
                         "digests": [None if settled else _packed(digests[r] >> np.uint64(64 - 8 * width), width)],
                         "documents": [_packed(documents[r[first]], 8) if earlier else None],
                         "texts": [_packed(texts[r[first]], 8)], "runs": [_packed(np.diff(first, append=len(r)), 4)],
                         "places": [_packed(np.diff(places[r], prepend=0), 4)]}, schema=_DEALT)

    for part in suffixes:
        due = part[0] % np.uint64(ROUNDS) == turn
        parts.append(tuple(column[due] for column in part))
        size += len(parts[-1][0])
        if size >= held:
            yield from deal()
            parts, size = [], 0
    if size:
        yield from deal()


def _by_number(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each number in a column; rows with the same number follow each other."""
    rows = (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows))
    return (list(group) for _, group in groupby(rows, key=lambda row: row.column(name)[0].as_py()))


def _sorted_buckets(batches: Iterator[pa.RecordBatch], parts: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Places whose string counts, of the buckets of a task; a row for each bucket and part of the texts."""
    width = REPEAT_BYTES if earlier else TIE_BYTES
    for bucket in _by_number(batches, "bucket"):
        asked, found = [], []
        for row in bucket:
            runs = _unpacked(row.column("runs"), 4)
            texts = np.repeat(_unpacked(row.column("texts"), 8), runs)
            places = np.cumsum(_unpacked(row.column("places"), 4)) & 0xFFFFFFFF  # steps back count modulo 2^32
            if row.column("digests").null_count:
                found.append((texts, places))
            else:
                documents = np.repeat(_unpacked(row.column("documents"), 8), runs) if earlier else texts
                asked.append((_unpacked(row.column("digests"), width), documents, texts, places))
        if asked:
            digests, documents, texts, places = (np.concatenate(c) for c in zip(*asked))
            known, _ = _settled(digests, documents, earlier)
            found.append((texts[known], places[known]))
        texts, places = _distinct(*(np.concatenate(c) for c in zip(*found)))
        # Parts are ranges of the texts' hashes, so they follow each other.
        limits = np.searchsorted(((texts >> 32) + 2**31) * parts >> 32, np.arange(parts + 1)).tolist()
        rows = []
        for part, (lo, hi) in enumerate(zip(limits, limits[1:])):
            if lo < hi:
                runs = _limits(texts[lo:hi])
                rows.append((part, _packed(texts[lo:hi][runs[:-1]], 8), _packed(np.diff(runs), 4), _packed(places[lo:hi], 4)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), _FOUND.types)], schema=_FOUND)


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with its places in order."""
    for part in _by_number(batches, "part"):
        texts = np.concatenate([np.repeat(_unpacked(row.column("texts"), 8), _unpacked(row.column("runs"), 4)) for row in part])
        places = np.concatenate([_unpacked(row.column("places"), 4) for row in part])
        texts, places = _distinct(texts, places)
        limits = _limits(texts)
        yield pa.RecordBatch.from_arrays([pa.array(texts[limits[:-1]], pa.int64()), pa.ListArray.from_arrays(
            pa.array(limits, pa.int32()), pa.array(places, pa.int32()))], schema=_PLACES)


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Strings at the covered positions of all texts. Positions may count from anywhere, here from a block's start."""
    short = length - PERIOD + 1
    for batch in batches:
        same = batch.column("same").to_numpy()
        for row, data, starts in text_blocks(batch.column("text")):
            places = (np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()
            places = places[places <= len(data) - short]
            owner = np.searchsorted(starts, places, "right") - 1
            once = np.zeros(len(starts) - 1, bool)  # copies of a text have the same ties
            once[np.unique(same[row:row + len(once)], return_index=True)[1]] = True
            inside = (places + short <= starts[owner + 1]) & (starts[owner + 1] - starts[owner] >= length) & once[owner]
            places, owner = places[inside], owner[inside]
            yield string_digests(data, short)[places], same[row + owner], same[row + owner], places - starts[owner]


def _near_ties(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """All strings of ``length`` bytes that begin less than a period before a place with a tie."""
    for batch in batches:
        numbers, same, ties = batch.column("number").to_numpy(), batch.column("same").to_numpy(), batch.column("places")
        for row, data, starts in text_blocks(batch.column("text")):
            here = ties.slice(row, len(starts) - 1)
            offset = np.repeat(starts[:-1], here.value_lengths().to_numpy())
            places = here.flatten().to_numpy() + offset
            change = np.bincount(np.maximum(places - PERIOD + 1, offset), minlength=len(data) + 1)
            change -= np.bincount(places + 1, minlength=len(data) + 1)
            places = np.flatnonzero(np.cumsum(change)[:max(0, len(data) - length + 1)])
            owner = np.searchsorted(starts, places, "right") - 1
            inside = places + length <= starts[owner + 1]
            places, owner = places[inside], owner[inside]
            yield string_digests(data, length)[places], numbers[row + owner], same[row + owner], places - starts[owner]


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that the found strings cover."""
    names = ["id", "n_bytes", "n_removed", "spans", "kept"]
    for batch in batches:
        rows = []
        for text, copy, places in zip(batch.column("text").cast(pa.binary()), batch.column("copy"), batch.column("places")):
            raw, starts = text.as_py(), places.values.to_numpy() if places.is_valid else np.zeros(0, np.int32)
            if copy.as_py():
                starts = np.arange(0, len(raw) - length + 1)
            fresh = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
            begin, end = starts[fresh], np.append(starts[fresh[1:] - 1], starts[-1:])[:len(fresh)] + length
            spans = list(zip(begin.tolist(), end.tolist()))
            edges = [0, *(x for span in spans for x in span), len(raw)]
            kept = b"".join(raw[lo:hi] for lo, hi in zip(edges[::2], edges[1::2])) if spans else raw
            rows.append((len(raw), len(raw) - len(kept), [{"start": s, "end": e} for s, e in spans], kept))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   held: int = HELD_SUFFIXES) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a smaller document.

    Texts are UTF-8 bytes (null: none), and strings are looked up in the texts as given, not in what is
    left of them. Returns, for each row, ``id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (start
    and end, apart from each other) and the ``kept`` bytes, which a cut inside a character may leave
    invalid. Ids are whole numbers; a null id counts as larger than all others. Rows that share an id do
    not count as earlier than each other.

    Texts and strings are compared by 64-bit digests. ``length`` must exceed the period of the cover, 31.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    ship_package(docs.sparkSession)
    tasks = default_partitions(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("number"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))

    def equal(texts: DataFrame, strings: Callable[..., Iterator[tuple]], earlier: bool, job: str) -> DataFrame:
        """One row for each text with the places found in any bucket."""
        def found(turn: int) -> DataFrame:
            dealt = texts.mapInArrow(lambda batches: _dealt(strings(batches, length), turn, buckets, earlier, held), _DEALT_SQL)
            return stored(dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
                lambda batches: _sorted_buckets(batches, buckets, earlier), _FOUND_SQL), job)

        return reduce(DataFrame.union, map(found, range(ROUNDS))).repartition(tasks, "part").sortWithinPartitions(
            "part").mapInArrow(_by_text, _PLACES_SQL)

    with short_lived_shuffles(docs.sparkSession):
        first = stored(rows.groupBy("same").agg(
            F.min("number").alias("first"), F.sum(F.octet_length("text")).alias("size")), "first-texts")
        buckets = 1 + (first.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
        first = first.drop("size")
        # Ties are sought between different texts, repetitions between the first rows that hold them.
        ties = equal(rows.select("same", "text"), _covered, False, "cover-ties")
        near = rows.join(ties.join(first, "same").withColumnRenamed("first", "number"),
                         ["same", "number"])
        found = equal(near.select("number", "same", "text", "places"), _near_ties, True, "repeated-strings")
    known = first.join(found, "same", "left")
    return rows.join(known, "same").select(
        "id", "text", (F.col("number") > F.col("first")).alias("copy"), "places").mapInArrow(
        lambda batches: _cut(batches, length),
        f"id {kind}, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
