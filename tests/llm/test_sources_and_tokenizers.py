"""Source audit and tokenizer alignment against brute force, on small tables with odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.alignment import align_tokenizers, merge_ends
from tessera.llm.divergence import audit_sources, shares
from tessera.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, value long, rank int, block string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _audited(rows, least, top):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [_lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = []
    for lang, held in texts.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
                 for s, c in groups.items()}
        for s in filter(lambda s: s is not None, groups):
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode())
                           for o in groups if o is not None and o != s)
            terms = sorted((share[None][t] - share[s][t], t.encode()) for t in kept
                           if groups[s][t] and share[s][t] > share[None][t])[:top]
            out += [(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", terms))
                    for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_sources(spark):
    """A hot source, one without terms, null columns, and indexes that are written out often."""
    rng = np.random.RandomState(5)
    words = ["the", "The", "été", "ÉTÉ", "日本", "a1b", "x_y", *("w" + chr(97 + i) for i in range(20))]
    rows = [(i, " ".join(rng.choice(words, rng.randint(0, 30))), ["en", "fr", None][i % 3],
             "hot" if i % 2 else ["s1", "s2", None][i // 2 % 3], 1, 1, "clash") for i in range(120)]
    rows += [(200, "12 34", "en", "bare", 1, 1, ""), (201, None, "de", "only", 1, 1, ""), rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = audit_sources(docs, least_texts=4, top_terms=5, held_terms=30)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _audited(rows, 4, 5)
    assert audit_sources(docs.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts():
    count, total, terms = 7_000_000_000_123, 8_000_000_000_000_001, 90_001
    assert shares(np.array([count]), np.array([total]), np.array([terms]))[0] == (
        1 + 10**9 * (count + 5) // (total + 5 * terms))


@pytest.mark.parametrize("steps", [1, 2, 7, 64])
def test_merge_ends(steps):
    """Any division of the merge gives the overlaps that a plain scan gives."""
    rng = np.random.RandomState(steps)
    for size in (1, 2, 50, 400):
        a, b = (np.append(np.flatnonzero(rng.rand(size - 1) < share) + 1, size) for share in (0.3, 0.6))
        begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
                if begin_a[i] < b[j] and begin_b[j] < a[i]]
        assert list(zip(*(x.tolist() for x in merge_ends(a, b, steps)))) == want


def _byte_tokens():
    """The bytes of every token of both tokenizers, read from what the libraries decode."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return folder, a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _ends_a(tokenizer, text):
    """Ids and byte ends; each character of a byte-level token stands for one byte."""
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return ids, np.cumsum([len(tokenizer.id_to_token(i)) for i in ids]).tolist()


def _ends_b(model, text):
    ids = model.encode(text)
    raw = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
           else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return ids, np.cumsum([*map(len, raw)]).tolist(), b"".join(raw)


def test_align_tokenizers(spark):
    texts = ["a  b", "", None, "  lead", "x\n\n y \t z ", "<|endoftext|> <s> </s> <0x41>", "▁ ▁a", "日本語テキスト" * 50, " ",
             "a\0b c\0 d", "　 x\x1c y\x85 z", "q" * 3000, "trail ", "\n", "Nothing's unfathomable, is it?", "it is it is it"]
    texts += ["it is unfathomable"] * 3
    folder, one, two = _byte_tokens()
    want, held = {}, Counter()
    for at, text in enumerate(texts):
        want[at] = None
        if not text:
            continue
        (a, ends_a), (b, ends_b, raw) = _ends_a(one, " " + text), _ends_b(two, text)
        if raw != (" " + text).encode():
            continue
        spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        part = lambda ids, ends, lo, hi: ",".join(str(i) for i, e in zip(ids, ends) if lo < e <= hi)
        groups = [part(a, ends_a, lo, hi) + "|" + part(b, ends_b, lo, hi) for lo, hi in zip(cuts, cuts[1:])]
        want[at] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        held.update(set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = [(at, 0, 0, 0, 0, 0, 0, "") if w is None else
                (at, *w[:3], len(w[3]), sum(held[l] == most[l[0]] for l in w[3]), sum(held[l] for l in w[3]), w[4])
                for at, w in want.items()]
    docs = spark.createDataFrame([(i, t, "", "", 1, 1, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    assert sorted(map(tuple, align_tokenizers(docs, *paths).collect())) == expected
    assert align_tokenizers(docs.limit(0), *paths).collect() == []


def test_blocks_are_stored_in_small_row_groups(spark, monkeypatch):
    """Tasks hold few of the wide rows at a time, however many a file has. The wide rows are made up for the test."""
    options = {}
    monkeypatch.setattr(alignment, "stored", lambda df, job, **o: (options.update({job: o}), stored(df, job, **o))[1])
    folder = _byte_tokens()[0]
    align_tokenizers(spark.createDataFrame([(1, "one text")], "doc_id long, text string"),
                     f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    wide = spark.range(0, 60, 1, 1).select(F.transform(F.sequence(F.lit(1), F.lit(125_000)), lambda i: F.xxhash64("id", i)).alias("x"))
    (path,) = stored(wide, "wide-rows", **options["aligned-blocks"]).inputFiles()
    file = pq.ParquetFile(path.removeprefix("file://")).metadata
    sizes = [file.row_group(i).total_byte_size for i in range(file.num_row_groups)]
    assert file.num_rows == 60 and max(sizes) < 40_000_000 < sum(sizes)
