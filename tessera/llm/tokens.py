"""Encode whole texts with a ``tokenizers`` file, each distinct piece of text once.

No token spans the place between a character and the space behind it, nor that between a letter or
digit and a punctuation mark behind it, so a text's ids are those of its pieces. Pieces repeat far
more often than they are new: Arrow finds the distinct ones of a block, and a bounded table keeps
the ids of those seen lately, from task to task of a Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Two neighbouring characters of white space, as Unicode defines it.
_DOUBLE_SPACE = (r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
                 r"\x{3000}]{2}")
_WORD_END = r"([\pL\pN])([.,!#$%&*;:?])"
_PIECE_START = re.compile(r"(?<=\S)(?= )")

#: Pieces that a worker keeps (about 80 MB); a full table starts anew.
KEPT_PIECES = 400_000
#: New pieces that are encoded at once; the tokenizer's own records of a piece take far more memory than its ids.
ENCODED_PIECES = 4096


def _gather(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[first:first + length]``, end to end."""
    until = np.cumsum(length, dtype=np.int64)
    at = np.repeat((first - until + length).astype(np.int32), length)
    at += np.arange(len(at), dtype=np.int32)
    return values.take(at)


class PieceEncoder:
    """Token ids of whole texts, as the tokenizer itself gives them without special tokens added."""

    def __init__(self, path: str, kept: int = KEPT_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._kept = Tokenizer.from_file(path), kept
        normalizer = self._tokenizer.normalizer
        #: Whether the tokenizer lower-cases texts anyway, so that fewer pieces differ.
        self._folds = normalizer is not None and normalizer.normalize_str("Az") == "az"
        self._clear()

    def _clear(self) -> None:
        # Piece number k has the ids self._ids[self._starts[k]:self._starts[k + 1]].
        self._numbers: dict[str, int] = {}
        self._starts, self._ids = np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def _number(self, pieces: Sequence[str]) -> np.ndarray:
        """Numbers of distinct pieces; new ones are encoded."""
        found = list(map(self._numbers.get, pieces))
        fresh = [piece for piece, number in zip(pieces, found) if number is None]
        if fresh:
            lengths, coded = [], [self._ids]
            for at in range(0, len(fresh), ENCODED_PIECES):
                ids = [e.ids for e in self._tokenizer.encode_batch_fast(fresh[at:at + ENCODED_PIECES], add_special_tokens=False)]
                lengths += map(len, ids)
                coded.append(np.array([i for one in ids for i in one], np.uint32))
            first = len(self._numbers)
            self._numbers.update(zip(fresh, range(first, first + len(fresh))))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int32)])
            self._ids = np.concatenate(coded)
            later = iter(range(first, first + len(fresh)))
            found = [next(later) if number is None else number for number in found]
        return np.array(found, np.int32)

    @staticmethod
    def _pieces(texts: pa.Array) -> pa.Array:
        """The pieces of every text, as lists."""
        if pc.any(pc.match_substring(texts, "\0")).as_py():
            return pa.array([_PIECE_START.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring_regex(texts, _WORD_END, "\\1\0\\2")
        marked = pc.replace_substring(pc.replace_substring(marked, " ", "\0 "), "\n", "\0\n\0")
        wide = pc.match_substring_regex(texts, _DOUBLE_SPACE)
        if pc.any(wide).as_py():
            # Runs of white space are tokens of their own: only a space behind another character starts a piece.
            cut = ["\0".join(_PIECE_START.split(text)) for text in texts.filter(wide).to_pylist()]
            marked = pc.replace_with_mask(marked, wide, pa.array(cut, pa.string()))
        return pc.split_pattern(marked, "\0")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, ``end_id`` behind each text, and the limits of the texts."""
        if len(self._numbers) > self._kept:
            self._clear()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if self._folds and not pc.any(pc.match_substring(texts, "<|")).as_py():  # names of special tokens keep their case
            texts = pc.ascii_lower(texts)
        pieces = self._pieces(texts)
        coded = pc.list_flatten(pieces).dictionary_encode()
        number = self._number(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self._starts[number + 1] - self._starts[number]
        ids = _gather(self._ids, self._starts[number], lengths)
        counts = np.cumsum(pc.list_value_length(pieces).to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[counts]
        return np.insert(ids, ends, np.uint32(end_id)), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


_ENCODERS: dict[str, PieceEncoder] = {}


def encoded_blocks(column: pa.Array, path: str, end_id: int,
                   limit: int = 1 << 20, kept: int = KEPT_PIECES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, ids, limits)`` for blocks of a text column; a null text is empty."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path, kept)
    column = column.cast(pa.string()).fill_null("")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    row = 0
    while row < len(column):
        base = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield row, *_ENCODERS[path].encode(column.slice(row, end - row), end_id)
        row = end
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks
