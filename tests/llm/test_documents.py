"""Operators on documents against brute force, on small tables with nulls, empty and repeated rows."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import exact_dedup, mixing, near_dedup, packing, queries, sharding, token_files, tokens
from tessera.llm.near_dedup import near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, rank int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Invented texts: plain, copied, nearly copied, empty, null, very long, with repeated and null ids."""
    rng = np.random.RandomState(3)
    word = lambda: "".join(rng.choice(list("abcdeéXYZ"), rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += [texts[0].upper(), texts[0], texts[1] + " end", "x " + texts[2], texts[3], texts[3], "", None, " \n\t ", "one two"]
    texts += ["a  b\n\n c\0d <|endoftext|> it's 3.5%", " ".join(word() for _ in range(9000))]
    ids = [*range(len(texts) - 3), 5, 5, None]
    sources = [["b", "a", "é", None][i % 4] if i % 3 else "b" for i in range(len(texts))]
    rows = [(i, t, "xx", s, 1, "clash", 7, 7) for i, t, s in zip(ids, texts, sources)]
    return [*rows, rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_exact_groups(docs, digest):
    """Also with a digest so short that different texts share it."""
    got = exact_dedup.exact_groups(docs, digest=digest).collect()
    groups = {}
    for i, text, *_ in _rows():
        groups.setdefault(_lower(text), []).append(i)
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_digest(docs):
    got = exact_dedup.exact_groups(docs.filter("doc_id = 0")).first()
    assert got.digest == hashlib.sha256(_lower(_rows()[0][1]).encode()).hexdigest()


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups(docs, width):
    rows = _rows()
    sets = []
    for _, text, *_ in rows:
        words = WORDS.findall(_lower(text))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    named = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), len(s), str(named[g])) for r, s, g in zip(rows, sets, group))
    got = near_duplicate_groups(docs, words=width).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_across_blocks(spark, monkeypatch):
    """A bucket above the block size is compared block by block and loses no link."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(rows).collect()} == {0}


def test_similarity_estimate():
    rng = np.random.RandomState(1)
    pool = rng.randint(1, 2**62, 1400).astype(np.uint64)
    a, b = np.sort(pool[:1200]), np.sort(pool[200:])  # 1,000 of 1,400 in common
    x, y = (near_dedup.sketches(s, np.array([0, len(s)]), 1024)[0] for s in (a, b))
    like = near_dedup.estimate_similarity(*(np.array([n]) for n in ((x > y).sum(), (x < y).sum(), (x == y).sum(), 1200, 1200)))
    assert abs(like[0] - 1000 / 1400) < 0.05
    merged = near_dedup.sketches(np.sort(pool), np.array([0, len(pool)]), 1024)[0]
    assert (merged == np.maximum(x, y)).all()


def test_mix_sources(docs):
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.size for r in got) == sorted(len(WORDS.findall(t or "")) for _, t, *_ in _rows())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert all(r.copies in (0, 1, 2) and r.taken == r.copies * r.size for r in got)
    totals = {}
    for i, text, _, source, *_ in _rows():
        totals[source] = totals.get(source, 0) + len(WORDS.findall(text or ""))
    weights = dict(zip(["a", "b", "é", None], [3, 1, 2, 3]))
    want, free, left = {}, set(totals), 1.5 * sum(totals.values())
    while True:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * totals[s]}
        if not over:
            break
        want |= {s: 2 * totals[s] for s in over}
        left -= sum(2 * totals[s] for s in over)
        free -= over
    want |= {s: weights[s] * level for s in free}
    assert {r.source_size: round(r.target, 6) for r in got} == {totals[s]: round(t, 6) for s, t in want.items()}


def test_mix_takes_target_words(spark):
    rows = [(i, "w " * (1 + i % 40), "s" if i % 3 else "t") for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3))
    for r in got.groupBy("source_size").agg(F.first("target").alias("t"), F.sum("taken").alias("n")).collect():
        assert abs(r.n / r.t - 1) < 0.01


def test_assign_shards(docs):
    got = sharding.assign_shards(docs, shards=5).collect()
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, *_ in _rows())
    for shard in range(5):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert all(len({r.shard for r in got if r.text_crc32 == c}) == 1 for c in {r.text_crc32 for r in got})


def test_smallest_capacity():
    for seed in range(30):
        sizes = np.random.RandomState(seed).randint(0, 30, 12)
        cuts = itertools.combinations_with_replacement(range(13), 3)
        best = min(max(part.sum() for part in np.split(sizes, cut)) for cut in cuts)
        assert sharding.smallest_capacity(sizes, 4) == best
    loads = np.bincount(sharding.cut_cells(np.random.RandomState(1).randint(1, 9, 65536), 24), minlength=24)
    assert loads.min() > 0


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces(docs):
    path = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_pieces(packing.token_pieces(docs, path, 2, 256), 256).collect()
    want = sorted(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for _, t, *_ in _rows())
    assert sum(r.length for r in got) == sum(map(len, want)) // 4
    assert sum(r.piece == 0 for r in got) == len(want)
    assert all(r.length == 256 for r in got if r.piece > 0)
    whole = {w for w in want if len(w) <= 4 * 256}
    assert whole == {bytes(r.ids) for r in got if r.start == 0 and bytes(r.ids)[-4:] == b"\2\0\0\0"} & whole
    by_sequence = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256


def test_reduction_keeps_the_optimum():
    """On small instances, fixed sets never need more sequences than the best packing has."""
    def fewest(items, capacity):
        best = len(items)

        def place(i, loads):
            nonlocal best
            if len(loads) >= best:
                return
            if i == len(items):
                best = len(loads)
                return
            for k in {load: k for k, load in enumerate(loads)}.values():
                if loads[k] + items[i] <= capacity:
                    place(i + 1, [*loads[:k], loads[k] + items[i], *loads[k + 1:]])
            place(i + 1, [*loads, items[i]])

        place(0, [])
        return best

    for seed in range(60):
        items = sorted(np.random.RandomState(seed).randint(1, 20, 9).tolist(), reverse=True)
        counts = {x: items.count(x) for x in items}
        fixed, rest = packing.fix_dominating_sets(counts, 20)
        left = [x for x, n in rest.items() for _ in range(n)]
        assert sum(t for t, _ in fixed) + fewest(sorted(left, reverse=True), 20) == fewest(items, 20)
        patterns = packing.pack_lengths(counts, 20)
        assert all(sum(x * n for x, n in held.items()) <= 20 for _, held in patterns)
        assert {x: sum(t * held.get(x, 0) for t, held in patterns) for x in counts} == counts


def test_token_files(spark, docs, empty, out_dir):
    path = _tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{out_dir}/a", path, 2)
    got = sorted(token_files.read_token_files(spark, f"{out_dir}/a").collect(), key=lambda r: r.start)
    assert [r.id for r in got] == sorted((r[0] for r in _rows()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    want = sorted((str(i), np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
                  for i, t, *_ in _rows())
    assert sorted((str(r.id), bytes(r.tokens)) for r in got) == want
    token_files.write_token_files(empty, f"{out_dir}/b", path, 2)
    assert token_files.read_token_files(spark, f"{out_dir}/b").count() == 0


def test_token_blocks():
    ids = np.random.RandomState(2).zipf(1.3, 700_000).clip(0, 60_000).astype(np.uint32)
    table = token_files.FrequencyTable(*np.unique(ids, return_counts=True))
    for n in (1, 5, 700, 700_000):
        assert (token_files.decode_block(token_files.encode_block(ids[:n], table), table) == ids[:n]).all()
    data = token_files.encode_block(ids, table)
    stretch = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert (token_files.decode_block(data, table, range(1, 2)) == ids[stretch:2 * stretch]).all()
    middle = len(data) // 2
    damaged = data[:middle] + bytes([data[middle] ^ 1]) + data[middle + 1:]  # made for the test
    with pytest.raises(ValueError):
        token_files.decode_block(damaged, table)


def test_empty_tables(empty):
    path = _tokenizer("byte_bpe_50k.json")
    for result in (exact_dedup.exact_groups(empty), near_duplicate_groups(empty), mixing.mix_sources(empty),
                   sharding.assign_shards(empty), packing.pack_pieces(packing.token_pieces(empty, path, 2, 256), 256)):
        assert result.count() == 0


def test_new_pieces_are_encoded_a_few_at_a_time(monkeypatch):
    """The ids are those of whole texts, and the tokenizer never sees more new pieces at once than allowed."""
    monkeypatch.setattr(tokens, "ENCODED_PIECES", 5)
    path, sizes = queries.tokenizer_file("byte_bpe_50k.json"), []
    encoder = tokens.PieceEncoder(path)
    tokenizer = encoder._tokenizer

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return tokenizer.encode_batch_fast(pieces, **options)

    encoder._tokenizer = Watched()
    texts = ["invented words, some of them new: " + " ".join(f"word{i * k}" for k in range(9)) for i in range(7)]
    ids, limits = encoder.encode(pa.array(texts), 2)
    assert [ids[a:b].tolist() for a, b in zip(limits, limits[1:])] == [
        tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert max(sizes) == 5 and len(sizes) > 5
