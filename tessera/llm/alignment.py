"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

The ends of both tokenizers' tokens are merged. Binary searches along the diagonals of the merge divide
it into pieces of equal work, whatever the lengths of words and texts; all pieces then advance side by
side, each emitting the pairs of tokens that overlap. Where both tokenizers end a token, a group ends,
and counting these places across the pieces stitches groups that a border has cut.

No token of either tokenizer spans the place between a character and the space behind it, so a text is
aligned as its distinct pieces between such places, each aligned once and kept.

How many documents hold a pair is counted per block of documents and summed over all blocks. Every
block then asks for the sums of its own pairs, so that nothing of the size of the vocabulary's square
is sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package, stored

#: Bytes of text in a block of documents; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21
#: Steps of the merge in one piece.
PIECE_STEPS = 64
#: Distinct pieces of text that a worker keeps (about 100 MB); a full table starts anew.
KEPT_PIECES = 120_000
#: Pieces encoded at once; encodings take far more memory than ids.
ENCODED_PIECES = 10_000
#: A row of the stored blocks takes megabytes. Tasks that write or read them hold one row group at a time, whose
#: size is otherwise looked at only after a hundred rows.
WIDE_ROWS = {"parquet.block.size": str(1 << 24), "parquet.page.size.row.check.min": "1"}

_PIECE_START = re.compile(r"(?<=\S)(?= )")
_DOUBLE_SPACE = r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"


def merge_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two sequences over the same bytes, given the byte offsets of their ends.

    Returns the numbers of the tokens of each overlap in order, and whether both tokens end together.
    """
    total = len(a) + len(b)
    start = np.arange(0, total, steps)
    low, high = np.maximum(start - len(b), 0), np.minimum(start, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a.take(middle, mode="clip") <= b.take(start - middle - 1, mode="clip")
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, start - low
    begin = np.concatenate([[0], a])
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    shape = (steps, len(start))
    tokens_a, tokens_b = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    overlap, together = np.zeros(shape, bool), np.zeros(shape, bool)
    for step in range(steps):
        end_a, end_b = a.take(i, mode="clip"), b.take(j, mode="clip")
        inside = (i < len(a) - 1) & (j < len(b) - 1)
        tokens_a[step], tokens_b[step] = i, j
        overlap[step] = inside & (begin.take(i, mode="clip") < end_b)
        together[step] = inside & (end_a == end_b)
        i, j = i + (end_a <= end_b), j + (end_a > end_b)
    found = overlap.T.ravel()
    return tokens_a.T.ravel()[found], tokens_b.T.ravel()[found], together.T.ravel()[found]


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class AlignedPieces:
    """Both tokenizers' ids of pieces of text, and how they overlap."""

    def __init__(self, path_a: str, path_b: str, kept: int = KEPT_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True  # their names inside texts are plain text
        byte = _byte_level()
        self._bytes_a = {i: bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
                         for token, i in self._a.get_vocab().items()}
        model = sentencepiece_model_pb2.ModelProto()
        with open(path_b, "rb") as f:
            model.ParseFromString(f.read())
        model.normalizer_spec.add_dummy_prefix = False  # pieces carry their space
        self._b = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._bytes_b = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
                         for p in model.pieces]
        self._kept = kept
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self.groups: list[str] = []  # the text form of each piece's groups
        #: Of each piece: tokens of A and B, groups, overlaps, and 1 if the tokens do not give the piece back.
        self.sizes = np.zeros((0, 5), np.int64)
        self.starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def number(self, pieces: list[str]) -> np.ndarray:
        """Numbers of distinct pieces in the table; new ones are encoded and aligned."""
        if len(self._numbers) > self._kept:
            self._clear()
        fresh = [piece for piece in pieces if piece not in self._numbers]
        if fresh:
            self._numbers.update(zip(fresh, range(len(self._numbers), len(self._numbers) + len(fresh))))
            for at in range(0, len(fresh), ENCODED_PIECES):
                self._add(fresh[at:at + ENCODED_PIECES])
        return np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))

    def _add(self, pieces: list[str]) -> None:
        ids_a = [e.ids for e in self._a.encode_batch_fast(pieces, add_special_tokens=False)]
        ids_b = self._b.encode(pieces, num_threads=1)
        good = np.zeros(len(pieces), bool)
        for at, (piece, one, two) in enumerate(zip(pieces, ids_a, ids_b)):
            raw = piece.encode()
            good[at] = b"".join(map(self._bytes_a.__getitem__, one)) == raw == b"".join(map(self._bytes_b.__getitem__, two))
        used = np.flatnonzero(good).tolist()
        all_a, all_b = [i for at in used for i in ids_a[at]], [i for at in used for i in ids_b[at]]
        ends_a = np.cumsum([len(self._bytes_a[i]) for i in all_a], dtype=np.int64)
        ends_b = np.cumsum([len(self._bytes_b[i]) for i in all_b], dtype=np.int64)
        link_a, link_b, last = merge_ends(ends_a, ends_b)

        cut_a, cut_b = link_a[last] + 1, link_b[last] + 1
        text_a, text_b = list(map(str, all_a)), list(map(str, all_b))
        spans = zip([0, *cut_a.tolist()], cut_a.tolist(), [0, *cut_b.tolist()], cut_b.tolist())
        groups = [",".join(text_a[i:k]) + "|" + ",".join(text_b[j:l]) for i, k, j, l in spans]

        sizes = np.zeros((len(pieces), 5), np.int64)
        sizes[:, 0], sizes[:, 1], sizes[:, 4] = [*map(len, ids_a)], [*map(len, ids_b)], ~good
        sizes[~good, :2] = 0
        after_a = np.cumsum(sizes[:, 0])
        after_groups, after_links = np.searchsorted(cut_a, after_a, "right"), np.searchsorted(link_a, after_a)
        sizes[:, 2], sizes[:, 3] = np.diff(after_groups, prepend=0), np.diff(after_links, prepend=0)
        limits = [0, *after_groups.tolist()]
        self.groups += [";".join(groups[i:k]) for i, k in zip(limits, limits[1:])]
        self.starts = np.concatenate([self.starts, self.starts[-1] + after_links])
        pairs = np.array(all_a, np.int64).take(link_a) << 32 | np.array(all_b, np.int64).take(link_b)
        self.pairs, self.sizes = np.concatenate([self.pairs, pairs]), np.concatenate([self.sizes, sizes])


def _pieces(texts: pa.Array) -> pa.Array:
    """Every text, with a space before it, cut at each space that follows another character; none of an empty text."""
    marked = pc.replace_substring(pc.binary_join_element_wise("", texts, " "), " ", "\0 ")
    odd = pc.or_(pc.match_substring_regex(texts, _DOUBLE_SPACE), pc.match_substring_regex(texts, "^\\s|\0"))
    cut = pc.split_pattern(marked, "\0")
    if pc.any(odd).as_py():
        whole = [_PIECE_START.split(" " + text) for text in texts.filter(odd).to_pylist()]
        lists = cut.to_pylist()
        for at, pieces in zip(np.flatnonzero(odd.to_numpy(zero_copy_only=False)), whole):
            lists[at] = pieces
        cut = pa.array(lists, pa.list_(pa.string()))
    return cut


_TABLES: dict[tuple[str, str], AlignedPieces] = {}


def _aligned_blocks(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: figures of its documents, their pairs, and the block's distinct pairs."""
    if (path_a, path_b) not in _TABLES:
        _TABLES[path_a, path_b] = AlignedPieces(path_a, path_b)
    table, block = _TABLES[path_a, path_b], TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + BLOCK_BYTES, "right")))
            yield _aligned_block(block, ids.slice(row, end - row), texts.slice(row, end - row), table)
            row, block = end, block + 1
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks


def _aligned_block(block: int, ids: pa.Array, texts: pa.Array, table: AlignedPieces) -> pa.RecordBatch:
    pieces = _pieces(texts)
    coded = pc.list_flatten(pieces).dictionary_encode()
    piece = table.number(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    limits = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(), dtype=np.int64)])
    sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(table.sizes[piece], axis=0)])
    figures = sums[limits[1:]] - sums[limits[:-1]]
    figures[(figures[:, 4] > 0) | (pc.binary_length(texts).to_numpy() == 0)] = 0
    digests, numbers = [], piece.tolist()
    for at, (lo, hi) in enumerate(zip(limits.tolist(), limits[1:].tolist())):
        groups = ";".join(filter(None, map(table.groups.__getitem__, numbers[lo:hi]))) if figures[at, 0] else ""
        digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")

    document = np.repeat(np.arange(len(texts)), np.diff(limits))
    used = figures[document, 0] > 0
    piece, document = piece[used], document[used]
    length = table.starts[piece + 1] - table.starts[piece]
    until = np.cumsum(length)
    links = table.pairs.take(np.repeat(table.starts[piece] - until + length, length) + np.arange(until[-1] if len(until) else 0))
    pairs, link = np.unique(links, return_inverse=True)
    # Sorted by document, then pair: equal links lie side by side.
    link = np.sort(np.repeat(document, length) * max(1, len(pairs)) + link)
    fresh = np.concatenate([[True], link[1:] != link[:-1]])[:len(link)]
    link %= max(1, len(pairs))
    holders = np.bincount(link[fresh], minlength=len(pairs))
    columns = {"ids": ids, "n_a": figures[:, 0], "n_b": figures[:, 1], "n_groups": figures[:, 2], "n_links": figures[:, 3],
               "digests": pa.array(digests, pa.string()), "links": link.astype(np.int32), "pairs": pairs, "holders": holders}
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists], ["block", *columns])


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of each document, with those of its links that need the counts of all documents."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name).slice(at, 1).flatten() for name in batch.schema.names}
            answers = row.pop("answers")
            pair, count, best = (pc.struct_field(answers, i).to_numpy(zero_copy_only=False) for i in range(3))
            order, link = np.argsort(pair), row.pop("links").to_numpy()
            ends = np.cumsum(row["n_links"].to_numpy())
            for name, value in (("n_best", best[order]), ("count_sum", count[order])):
                total = np.concatenate([[0], np.cumsum(value[link], dtype=np.int64)])
                row[name] = pa.array(np.diff(total[ends], prepend=0), pa.int64())
            names = ["ids", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "digests"]
            yield pa.RecordBatch.from_arrays([row[name] for name in names], ["id", *names[1:-1], "groups_sha256"])


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B) in every text.

    Both read the text with a space before it, without special tokens. Returns, for each row, ``id``,
    the numbers of tokens ``n_a`` and ``n_b``, of groups between common token ends ``n_groups``, and of
    overlapping pairs ``n_links``. Of these links, ``n_best`` join a token of A with a partner that no
    other partner surpasses in the number of documents that hold the pair, and ``count_sum`` adds up
    these numbers. ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that the tokens do not give back byte by byte, has zeros and an
    empty digest. Rows that repeat an id count as documents of their own.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    figures = ", ".join(f"{c} array<bigint>" for c in ("n_a", "n_b", "n_groups", "n_links"))
    blocks = stored(rows.mapInArrow(
        lambda batches: _aligned_blocks(batches, path_a, path_b),
        f"block bigint, ids array<{kind}>, {figures}, digests array<string>, links array<int>, pairs array<bigint>, "
        "holders array<bigint>"), "aligned-blocks", **WIDE_ROWS)
    held = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("holders").alias("held"))))
    counts = stored(held.groupBy("pair").agg(F.sum("held").alias("count")), "pair-counts")
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).join(best, "a").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    answers = held.select("block", "pair").join(counts, "pair").groupBy("block").agg(
        F.collect_list(F.struct("pair", "count", "best")).alias("answers"))
    empty = F.array().cast("array<struct<pair: bigint, count: bigint, best: int>>")
    return blocks.drop("pairs", "holders").join(answers, "block", "left").withColumn(
        "answers", F.coalesce("answers", empty)).drop("block").mapInArrow(
        _weighed, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string")
