"""Token files compressed with a static range asymmetric numeral system.

All files share one table of token frequencies, counted over every document. Documents are laid out
by id and encoded in independent blocks. Inside a block, many lanes are interleaved, so that NumPy
codes one token of each lane at a time. A block carries checkpoints: lane states, a position and a
checksum, from which its stretches decode on their own and in parallel. Blocks are rows of a
Parquet table; any of them can be read and verified alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoded_blocks
from tessera.session import default_partitions, scratch_dir, ship_package

SCALE_BITS = 18
LANES = 1024
#: Tokens of a block (a longer document is a block of its own), and steps between checkpoints.
BLOCK_TOKENS, CHECKPOINT_STEPS = 1 << 20, 256
#: Distinct pieces of text that a worker keeps while it encodes (about 200 MB).
KEPT_PIECES = 1_000_000
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MAGIC = 0x534E4152


class FrequencyTable:
    """Token frequencies scaled to a power of two; every counted token keeps at least one slot."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(tokens)
        self.tokens, counts = tokens[order].astype(np.uint32), counts[order].astype(np.float64)
        self.bits = max(SCALE_BITS, int(len(tokens)).bit_length() + 1)
        slots = 1 << self.bits
        scaled = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * slots)).astype(np.int64)
        over = int(scaled.sum()) - slots
        for at in np.argsort(-scaled, kind="stable"):
            if over <= 0:
                break
            cut = min(over, int(scaled[at]) // 2)
            scaled[at] -= cut
            over -= cut
        if len(scaled):
            scaled[scaled.argmax()] -= over
        self.frequency = scaled.astype(np.uint64)
        self.first = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.number = np.zeros(int(self.tokens.max(initial=0)) + 1, np.int32)
        self.number[self.tokens] = np.arange(len(self.tokens))
        self.by_slot = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress token ids, all of which the table has counted."""
    bits = np.uint64(table.bits)
    symbol = table.number[ids]
    lanes = int(np.clip(len(ids) // CHECKPOINT_STEPS, 1, LANES))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words, states, places, written = [], [], [], 0
    # The last token goes in first, so that decoding runs forwards.
    for step in range(steps - 1, -1, -1):
        now = symbol[step * lanes:(step + 1) * lanes]
        x, frequency = state[:len(now)], table.frequency[now]
        full = x >= frequency << (np.uint64(63) - bits)
        out = x[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        x = np.where(full, x >> _WORD, x)
        quotient = x // frequency
        state[:len(now)] = (quotient << bits) + (x - quotient * frequency) + table.first[now]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            places.append(written)
    stretch = CHECKPOINT_STEPS * lanes
    sums = [zlib.crc32(ids[i:i + stretch].astype("<u4").tobytes()) for i in range(0, len(ids), stretch)]
    head = np.array([_MAGIC, lanes, len(ids), len(states)], "<u4")
    places = written - np.array(places[::-1], np.int64)
    return b"".join([head.tobytes(), places.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(),
                     *[s.astype("<u8").tobytes() for s in states[::-1]], *[w.astype("<u4").tobytes() for w in words[::-1]]])


def decode_block(data: bytes, table: FrequencyTable, stretches: range | None = None) -> np.ndarray:
    """Token ids of a block, or of some of its stretches between checkpoints.

    Raises ``ValueError`` when the bytes are not a block or a stretch does not match its checksum.
    """
    if len(data) < 16 or np.frombuffer(data, "<u4", 1)[0] != _MAGIC:
        raise ValueError("not a token block")
    _, lanes, total, count = (int(x) for x in np.frombuffer(data, "<u4", 4))
    places = np.frombuffer(data, "<u4", count, 16)
    sums = np.frombuffer(data, "<u4", count, 16 + 4 * count)
    states = np.frombuffer(data, "<u8", count * lanes, 16 + 8 * count).reshape(count, lanes)
    words = np.frombuffer(data, "<u4", -1, 16 + 8 * count + 8 * count * lanes).astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    found = []
    for k in stretches if stretches is not None else range(count):
        state, at = states[k].astype(np.uint64), int(places[k])
        begin = k * CHECKPOINT_STEPS * lanes
        end = min(total, begin + CHECKPOINT_STEPS * lanes)
        symbol = np.empty(end - begin, np.uint32)
        for i in range(0, end - begin, lanes):
            x = state[:min(lanes, end - begin - i)]
            slot = x & mask
            now = table.by_slot[slot]
            symbol[i:i + len(x)] = now
            x = table.frequency[now] * (x >> bits) + slot - table.first[now]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        ids = table.tokens[symbol]
        if zlib.crc32(ids.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"stretch {k} of a token block does not match its checksum")
        found.append(ids)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _load_table(spark: SparkSession, path: str) -> FrequencyTable:
    """The shared frequencies: one row per token of the vocabulary at most."""
    counts = spark.read.parquet(f"{path}/frequencies").toPandas()
    return FrequencyTable(counts["token"].to_numpy(), counts["n"].to_numpy())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write ``path/blocks`` and ``path/frequencies``.

    Documents stand in ascending id order, null ids first; rows that repeat an id follow each other.
    Each document ends with ``end_id``; a null or empty text has that id alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, ids, limits in encoded_blocks(
                    batch.column("text"), tokenizer, end_id, limit=1 << 23, kept=KEPT_PIECES):
                # Cut behind the document that reaches each multiple of the block size.
                ends = np.searchsorted(limits, np.arange(BLOCK_TOKENS, limits[-1], BLOCK_TOKENS))
                cuts = np.unique([0, *ends, len(limits) - 1])
                for a, b in zip(cuts[:-1], cuts[1:]):
                    tokens = ids[limits[a]:limits[b]]
                    width = 2 if tokens.max() < 1 << 16 else 4
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
                         _one_list(batch.column("id").slice(row + a, b - a)),
                         _one_list(pa.array(np.diff(limits[a:b + 1]), pa.int64())), pa.array([width], pa.int32()),
                         pa.array([tokens.astype(f"<u{width}").tobytes()], pa.binary())],
                        ["part", "block", "before", "ids", "lengths", "width", "tokens"])
                    block, before = block + 1, before + len(tokens)

    scratch = scratch_dir(spark, "token-ids")
    head = f"part int, block int, before bigint, ids array<{kind}>, lengths array<bigint>"
    (rows.repartitionByRange(default_partitions(spark), "id").sortWithinPartitions("id")
     .mapInArrow(encode, f"{head}, width int, tokens binary").write.option("compression", "zstd").parquet(scratch))
    encoded = spark.read.parquet(scratch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for tokens in _tokens(batch):
                found = np.bincount(tokens, minlength=len(total))
                found[:len(total)] += total
                total = found
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token, pa.int64()), pa.array(total[token])], ["token", "n"])

    encoded.select("width", "tokens").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(
        F.sum("n").alias("n")).write.parquet(f"{path}/frequencies")
    table = _load_table(spark, path)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([encode_block(tokens, table) for tokens in _tokens(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], packed], [*batch.schema.names[:5], "data"])

    encoded.mapInArrow(compress, f"{head}, data binary").write.option("compression", "none").parquet(f"{path}/blocks")


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, data in zip(batch.column("width").to_pylist(), batch.column("tokens")):
        yield np.frombuffer(data.as_buffer(), f"<u{width}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, tokens`` for each document of written token files.

    ``start`` counts the ids of all documents before it, ``tokens`` holds the document's own ids as
    32-bit little-endian values. Every checksum is verified.
    """
    ship_package(spark)
    blocks = spark.read.parquet(f"{path}/blocks")
    table = _load_table(spark, path)
    # One row per written partition: ids in all partitions before it.
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy(
        "part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, lengths, data in zip(*(batch.column(c) for c in ("start", "ids", "lengths", "data"))):
                raw = decode_block(data.as_py(), table).astype("<u4", copy=False).tobytes()
                size = lengths.values.to_numpy()
                end = np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + end - size), lengths.values,
                     pa.array([raw[4 * (b - n):4 * b] for b, n in zip(end, size)], pa.binary())],
                    ["id", "start", "n_tokens", "tokens"])

    return blocks.join(offsets, "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "ids", "lengths", "data").mapInArrow(
        decode, f"id {kind}, start bigint, n_tokens bigint, tokens binary")
