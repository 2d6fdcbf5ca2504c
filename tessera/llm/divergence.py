"""How far the word use of sources of one language differs, pair by pair and term by term.

Tasks index their texts in memory: how often, and in how many texts, every term stands in each source.
When the index is full, it is written out as a run sorted by term, dealt into shards by a hash of the
term. A shard's runs are merged through a heap into the frequencies of one term after the other. Spark
moves and sorts the runs in slices, so a task holds one slice of each run at a time.

Most terms are missing in most sources, where their smoothed share depends on the source alone. A pair
of sources therefore starts from the distance of those shares, and one pass over the frequencies adds
a correction for every term that stands in either.
"""

from __future__ import annotations

import heapq
import itertools
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import default_partitions, ship_package, stored

#: Terms of all sources together that a task indexes before it writes a run (about 100 MB).
HELD_TERMS = 400_000
#: Terms in a slice of a run.
SLICE_TERMS = 4_096
#: Cells of the tables of shares and corrections that a task holds.
HELD_CELLS = 1 << 21
#: Added to every count, and the whole that shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000

# On UTF-8 bytes, a letter A-Z or any character beyond ASCII; texts are lower-cased first.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_RUN = pa.schema({"shard": pa.int32(), "first": pa.binary(), "terms": pa.list_(pa.binary()),
                  "groups": pa.list_(pa.int32()), "counts": pa.list_(pa.int64()), "texts": pa.list_(pa.int64())})
_RUN_SQL = "shard int, first binary, terms array<binary>, groups array<int>, counts array<bigint>, texts array<bigint>"
_FREQUENCY = pa.schema({"lang": pa.int32(), "term": pa.string(), "groups": pa.list_(pa.int32()),
                        "counts": pa.list_(pa.int64())})
_FREQUENCY_SQL = "lang int, term string, groups array<int>, counts array<bigint>"
_FINDING = pa.schema({"group": pa.int32(), "other": pa.int32(), "term": pa.string(), "value": pa.int64()})
_FINDING_SQL = "group int, other int, term string, value bigint"


def _runs(index: dict[int, tuple[Counter, Counter]], shards: int) -> Iterator[pa.RecordBatch]:
    """An index as slices of term-sorted runs, one run for each shard."""
    terms = [term for counts, _ in index.values() for term in counts]
    postings = pa.table({
        "shard": np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % shards,
        "terms": pa.array(terms, pa.binary()),
        "groups": np.repeat(np.array(list(index), np.int32), [len(counts) for counts, _ in index.values()]),
        "counts": pa.array([n for counts, _ in index.values() for n in counts.values()], pa.int64()),
        "texts": pa.array([texts[term] for counts, texts in index.values() for term in counts], pa.int64())})
    postings = postings.take(pc.sort_indices(postings, [("shard", "ascending"), ("terms", "ascending")])).combine_chunks()
    shard = postings.column("shard").to_numpy()
    for lo, hi in zip(np.searchsorted(shard, np.arange(shards)).tolist(), np.searchsorted(shard, np.arange(shards), "right").tolist()):
        for at in range(lo, hi, SLICE_TERMS):
            part = [c.combine_chunks() for c in postings.slice(at, min(SLICE_TERMS, hi - at)).columns[1:]]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in part]
            yield pa.RecordBatch.from_arrays([pa.array([shard[at]], pa.int32()), part[0][:1], *lists], schema=_RUN)


def _index(batches: Iterator[pa.RecordBatch], numbers: dict, shards: int, held: int) -> Iterator[pa.RecordBatch]:
    """Index texts until ``held`` terms are in memory, write them as runs, and start anew."""
    index: dict[int, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0
    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for name, text in zip(names, batch.column("text").cast(pa.binary())):
            counts, texts = index[numbers[name]]
            terms = _TERM.findall(text.as_py().lower())
            size -= len(counts)
            counts.update(terms)
            texts.update(set(terms))
            size += len(counts)
            if size >= held:
                yield from _runs(index, shards)
                index.clear()
                size = 0
    yield from _runs(index, shards)


def _merged(slices: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """Postings ``(term, group, count, texts)`` of all runs in term order, each term whole in one list.

    The slices come sorted by their first term, and a heap holds the open ones by their next term. Up to
    the first term of the coming slice, every open slice gives a stretch of postings at once.
    """
    heap: list[tuple] = []
    for number, coming in enumerate(itertools.chain(slices, [None])):
        merged = []
        while heap and (coming is None or heap[0][0] < coming[0][0]):
            _, opened, at, postings = heapq.heappop(heap)
            end = len(postings) if coming is None else bisect_left(postings, coming[0][:1], at)
            merged += postings[at:end]
            if end < len(postings):
                heapq.heappush(heap, (postings[end][0], opened, end, postings))
        merged.sort()
        yield merged
        if coming is not None:
            heapq.heappush(heap, (coming[0][0], number, 0, coming))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        for at in range(batch.num_rows):
            columns = [batch.column(name).slice(at, 1).flatten() for name in ("terms", "groups", "counts", "texts")]
            yield list(zip(*[c.to_numpy(zero_copy_only=False).tolist() for c in columns]))


def _frequencies(batches: Iterator[pa.RecordBatch], languages: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """For every language, the terms in at least ``least`` of its texts with their count in each group."""
    rows = []
    for term, found in (group for merged in _merged(_slices(batches)) for group in groupby(merged, key=itemgetter(0))):
        postings = list(found)
        if sum(n for *_, n in postings) < least:
            continue
        texts, counts = Counter(), defaultdict(Counter)
        for _, group, count, n in postings:
            lang = int(languages[group])
            texts[lang] += n
            counts[lang][group] += count
        rows += [{"lang": lang, "term": term.decode(), "groups": list(counts[lang]), "counts": list(counts[lang].values())}
                 for lang, n in texts.items() if n >= least]
        if len(rows) >= SLICE_TERMS:
            yield pa.RecordBatch.from_pylist(rows, schema=_FREQUENCY)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=_FREQUENCY)


def shares(counts: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """``1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms))``, exact in 64 bits.

    Long division, three decimal digits at a time: exact for totals below 9 * 10^15.
    """
    rest, divisor = np.broadcast_arrays(counts + SMOOTHING, np.maximum(total + SMOOTHING * terms, 1))
    out = np.zeros(rest.shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        out = out * 1000 + digits
    return out + 1


def _findings(batches: Iterator[pa.RecordBatch], languages: np.ndarray, totals: np.ndarray, kept: np.ndarray,
              whole: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Terms that a group uses more than its language, and parts of the corrections of pairs of groups."""
    absent = shares(np.zeros_like(totals), totals, kept[languages])
    sums: dict[int, np.ndarray] = {}

    def flush():
        for group, row in sums.items():
            others = np.flatnonzero(row)
            members = np.flatnonzero(languages == languages[group])[others]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), group, np.int32)), pa.array(members, pa.int32()),
                                              pa.nulls(len(others), pa.string()), pa.array(row[others])], schema=_FINDING)
        sums.clear()

    for batch in batches:
        for lang in np.unique(batch.column("lang").to_numpy()).tolist():
            here = batch.filter(pc.equal(batch.column("lang"), lang))
            members = np.flatnonzero(languages == lang)
            block = max(1, HELD_CELLS // len(members))
            for at in range(0, here.num_rows, block):
                part = here.slice(at, block)
                sizes = part.column("groups").value_lengths().to_numpy()
                row = np.repeat(np.arange(part.num_rows), sizes)
                group = part.column("groups").flatten().to_numpy()
                count = part.column("counts").flatten().to_numpy()
                share = shares(count, totals[group], kept[lang])
                together = np.add.reduceat(count, np.cumsum(sizes) - sizes)
                everywhere = shares(together, whole[lang], kept[lang])
                more = share > everywhere[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[more]), pa.nulls(int(more.sum()), pa.int32()), part.column("term").take(pa.array(row[more])),
                     pa.array((share - everywhere[row])[more])], schema=_FINDING)
                place = np.searchsorted(members, group)
                table = np.tile(absent[members], (part.num_rows, 1))
                table[row, place] = share
                present = np.zeros(table.shape, bool)
                present[row, place] = True
                for own in np.unique(place):
                    rows = present[:, own]
                    change = np.abs(table[rows] - table[rows, own][:, None]) - np.abs(absent[members] - absent[members[own]])
                    change[:, :own][present[rows, :own]] = 0  # the other group of the pair has counted it
                    total = sums.setdefault(int(members[own]), np.zeros(len(members), np.int64))
                    total += change.sum(axis=0)
                if sum(map(len, sums.values())) > HELD_CELLS:
                    yield from flush()
    yield from flush()


def audit_sources(docs: DataFrame, least_texts: int = 30, top_terms: int = 50, held_terms: int = HELD_TERMS) -> DataFrame:
    """Distance of every source from each other source of its language, and the terms that it uses more.

    Reads ``text``, ``lang`` and ``source``; null counts as ''. Terms are runs of letters A-Z and of
    characters beyond ASCII, lower-cased A-Z only; those in at least ``least_texts`` texts of a language
    count. Returns ``lang, source, part, item, value, rank``: for part ``pair`` every other source with the
    summed difference of smoothed term shares (in billionths), for part ``term`` the ``top_terms`` terms
    whose share lies furthest above the language's. Ties rank by item. Sources without terms have only
    pairs; an empty table gives no rows.

    The list of sources goes through the driver. It is small beside the result, which has a row for each
    pair of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    names = sorted(tuple(r) for r in texts.select("lang", "source").distinct().collect())
    tongues = sorted({lang for lang, _ in names})
    languages = np.array([tongues.index(lang) for lang, _ in names], np.int64)
    numbers = {name: i for i, name in enumerate(names)}
    shards = default_partitions(spark)

    runs = texts.mapInArrow(lambda batches: _index(batches, numbers, shards, held_terms), _RUN_SQL)
    frequencies = stored(runs.repartition(shards, "shard").sortWithinPartitions("first").mapInArrow(
        lambda batches: _frequencies(batches, languages, least_texts), _FREQUENCY_SQL), "term-frequencies")

    totals, kept, whole = np.zeros(len(names), np.int64), np.zeros(len(tongues), np.int64), np.zeros(len(tongues), np.int64)
    counted = frequencies.select(F.inline(F.arrays_zip("groups", "counts"))).groupBy("groups").agg(F.sum("counts"))
    for group, total in counted.collect():
        totals[group] = total
        whole[languages[group]] += total
    for lang, n in frequencies.groupBy("lang").count().collect():
        kept[lang] = n
    found = stored(frequencies.mapInArrow(
        lambda batches: _findings(batches, languages, totals, kept, whole), _FINDING_SQL), "term-findings")

    absent = shares(np.zeros_like(totals), totals, kept[languages])
    groups = spark.createDataFrame(
        [(i, lang, source, int(absent[i]), int(kept[languages[i]])) for i, (lang, source) in enumerate(names)],
        "group int, lang string, source string, absent bigint, terms bigint")
    others = groups.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"), F.col("absent").alias("_absent"))
    corrections = found.filter(F.col("other").isNotNull())
    corrections = corrections.select("group", "other", "value").union(corrections.select("other", "group", "value"))
    corrections = corrections.groupBy("group", "other").agg(F.sum("value").alias("_change"))
    pairs = (groups.join(others, "lang").filter(F.col("group") != F.col("other"))
             .join(corrections, ["group", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * F.abs(F.col("absent") - F.col("_absent"))
                      + F.coalesce("_change", F.lit(0))).alias("value")))
    terms = found.filter(F.col("term").isNotNull()).join(groups, "group").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(
        terms.withColumn("rank", place).filter(F.col("rank") <= top_terms))
