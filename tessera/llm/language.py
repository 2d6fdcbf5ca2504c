"""Identify the language of whole texts by unigram piece models, summed over all segmentations.

Pieces come from a fixed public vocabulary. For each language, piece probabilities are learned from
labelled texts by expectation maximisation. The probability of a word is the sum over all ways to
cut it into pieces, found by a forward pass; a text's score is that of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package, stored

#: Runs of more letters are cut where pieces are learned. Texts are scored with their whole runs.
LEARNED_LETTERS = 32
#: Words and letters in one pass over words of similar length.
PASS_WORDS, PASS_LETTERS = 16_384, 1 << 19
UNDETERMINED = "und"
_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RARE = 1e-7


class PieceLookup:
    """Numbers the vocabulary's pieces and finds them inside many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        pieces = sorted({p.lower() for p in pieces if p and p.lstrip(_START).isalpha()})
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.hashes = np.sort(hashes)
        self.size = len(pieces)
        #: Letters of the longest piece, its start mark included.
        self.longest = max(map(len, pieces), default=1)
        self.powers = np.cumprod(np.array([1, *[int(_BASE)] * (self.longest - 1)], np.uint64))

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_BASE) + ord(c)) % 2**64
        return value

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of the words with their start mark, and for every end and length the piece (-1: none)."""
        marked = np.array([_START + w for w in words], "U")
        width = marked.dtype.itemsize // 4
        letters = marked.view(np.uint32).reshape(len(words), width).astype(np.uint64)
        lengths = (letters != 0).sum(1)
        found = np.full((width + 1, self.longest + 1, len(words)), -1, np.int32)
        for end in range(1, width + 1):
            value = np.zeros(len(words), np.uint64)
            for size in range(1, min(end, self.longest) + 1):
                value = value + letters[:, end - size] * self.powers[size - 1]
                at = np.minimum(np.searchsorted(self.hashes, value), self.size - 1)
                found[end, size] = np.where((self.hashes[at] == value) & (end <= lengths), at, -1)
        return lengths, found


def _forward(found: np.ndarray, lengths: np.ndarray, prob: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
    """``sums[end, word, language]``: probability of a word's first ``end`` letters, over all segmentations.

    ``prob`` has a last row for a single letter that the vocabulary lacks. With ``scale``, sums that later
    letters build on are enlarged along the way, so that long words do not vanish; it takes the logarithm
    by which a word's last sum is to be corrected.
    """
    longest = found.shape[1] - 1
    sums = np.zeros((len(found), len(lengths), prob.shape[1]))
    sums[0] = 1.0
    for end in range(1, len(found)):
        live = np.flatnonzero(lengths >= end)
        single = found[end, 1, live]
        sums[end, live] = sums[end - 1, live] * prob[single]
        for size in range(2, min(end, longest) + 1):
            hit = live[found[end, size, live] >= 0]
            sums[end, hit] += sums[end - size, hit] * prob[found[end, size, hit]]
        if scale is not None and end % 16 == 0:
            ongoing = np.flatnonzero(lengths > end)
            top = np.maximum(sums[end, ongoing].max(1), 1e-300)
            sums[max(0, end - longest):end + 1, ongoing] /= top[:, None]
            scale[ongoing] += np.log(top)
    return sums


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of the words in groups of similar length, which bounds the tables of a pass."""
    order, at = np.argsort([len(w) for w in words], kind="stable"), 0
    while at < len(order):
        count = min(PASS_WORDS, len(order) - at)
        while count > 1 and count * len(words[order[at + count - 1]]) > PASS_LETTERS:
            count //= 2
        yield order[at:at + count]
        at += count


def word_scores(words: list[str], lookup: PieceLookup, prob: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), prob.shape[1]))
    for own in _by_length(words):
        lengths, found = lookup.find([words[i] for i in own])
        scale = np.zeros(len(own))
        last = _forward(found, lengths, prob, scale)[lengths, np.arange(len(own))]
        scores[own] = np.log(np.maximum(last, 1e-300)) + scale[:, None]
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, lookup: PieceLookup, prob: np.ndarray) -> np.ndarray:
    """How often each piece (last: a letter without one) is expected in ``counts`` occurrences of the words."""
    expected = np.zeros(lookup.size + 1)
    for own in _by_length(words):
        lengths, found = lookup.find([words[i] for i in own])
        sums, each = _forward(found, lengths, prob[:, None])[:, :, 0], np.arange(len(own))
        weight = counts[own] / np.maximum(sums[lengths, each], 1e-300)
        behind = np.zeros_like(sums)
        behind[lengths, each] = 1.0
        for end in range(len(found) - 1, 0, -1):
            live = np.flatnonzero(lengths >= end)
            for size in range(1, min(end, lookup.longest) + 1):
                hit = live if size == 1 else live[found[end, size, live] >= 0]
                part = prob[found[end, size, hit]] * behind[end, hit]
                expected += np.bincount(found[end, size, hit] % (lookup.size + 1),
                                        sums[end - size, hit] * part * weight[hit], lookup.size + 1)
                behind[end - size, hit] += part
    return expected


def _words(column: pa.Array, most: int | None = None) -> pa.Array:
    """Lower-case runs of letters of every text, as lists; runs of over ``most`` letters are cut."""
    text = pc.replace_substring_regex(pc.utf8_lower(column), r"[^\pL]+", " ")
    if most:
        text = pc.replace_substring_regex(text, rf"(\pL{{{most}}})", r"\1 ")
    return pc.split_pattern(text, " ")


def _blocks(column: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    column = column.cast(pa.string()).fill_null("")
    sizes, row = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64), 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + limit, "right")))
        yield row, column.slice(row, end - row)
        row = end


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, lookup: PieceLookup, languages: list[str], prob: np.ndarray) -> None:
        self.lookup, self.languages, self.prob = lookup, languages, prob

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for every text of a column."""
        words = _words(column)
        coded = pc.list_flatten(words).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        scores = np.zeros((len(distinct), len(self.languages)))
        real = [i for i, w in enumerate(distinct) if w]
        if not real or not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        scores[real] = word_scores([distinct[i] for i in real], self.lookup, self.prob)
        is_word = np.zeros(len(distinct), np.int64)
        is_word[real] = 1
        code = coded.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        add = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[code])])[ends], prepend=0)
        total = np.stack([add(scores[:, k]) for k in range(len(self.languages))], 1)
        likely = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        some = add(is_word) > 0
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, some)]
        return names, np.where(some, likely.max(1) / likely.sum(1), 0.0)


def fit_language_model(labelled: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", texts_per_language: int = 4_000, rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities from texts with a language.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of the id. Texts
    without a language take no part.
    """
    ship_package(labelled.sparkSession)
    lookup = PieceLookup(pieces)
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    shares = {r["lang"]: texts_per_language / r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel(lookup, [], np.full((lookup.size + 1, 0), _RARE))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    chosen = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _blocks(batch.column("text")):
                words = _words(texts, LEARNED_LETTERS)
                lang = batch.column("lang").slice(row, len(texts)).take(pc.list_parent_indices(words))
                table = pa.table({"lang": lang, "word": pc.list_flatten(words)}).group_by(["lang", "word"]).aggregate(
                    [([], "count_all")]).rename_columns(["lang", "word", "n"])
                yield from table.filter(pc.not_equal(table["word"], "")).to_batches()

    words = stored(chosen.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n")), "language-words")
    prob = np.full((lookup.size + 1, len(languages)), 1.0 / lookup.size)
    prob[-1] = _RARE
    number = {lang: k for k, lang in enumerate(languages)}
    for _ in range(rounds):
        current = prob

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros((lookup.size + 1, len(languages)))
            for batch in batches:
                lang = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
                spelled, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                for k in np.unique(lang):
                    own = np.flatnonzero(lang == k)
                    expected[:, k] += expected_pieces([spelled[i] for i in own], n[own], lookup, current[:, k])
            piece, k = np.nonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(expected[piece, k])], ["piece", "k", "n"])

        # One row per piece of the vocabulary and language at most.
        sums = words.mapInArrow(expect, "piece bigint, k bigint, n double").groupBy("piece", "k").agg(
            F.sum("n").alias("n")).toPandas()
        total = np.zeros_like(prob)
        total[sums["piece"], sums["k"]] = sums["n"]
        prob = (total + 0.01) / (total.sum(0) + 0.01 * len(total))
        prob[-1] = np.minimum(prob[-1], _RARE)
    return LanguageModel(lookup, languages, prob)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, lang_pred, score``.

    Whole texts are scored. A null text, or one without a letter, has the language ``und`` and score 0.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _blocks(batch.column("text")):
                names, score = model.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(texts)), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                    ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]
