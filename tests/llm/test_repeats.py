"""Removal of repeated passages against brute force on every string, on texts invented for the test."""

import numpy as np
import pytest

from tessera.llm import repeats
from tessera.llm.repeats import COVER, PERIOD, remove_repeats, string_digests
from tessera.session import stored


def test_cover_meets_every_difference():
    assert {int(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_string_digests():
    """Equal strings have equal digests wherever they stand, different ones do not."""
    data = np.random.RandomState(2).randint(0, 3, 500).astype(np.uint8)
    for length in (1, 2, 7, 20, 50):
        seen = {}
        for at, digest in enumerate(string_digests(data, length).tolist()):
            assert seen.setdefault(data[at:at + length].tobytes(), digest) == digest
        assert len(set(seen.values())) == len(seen)
    assert len(string_digests(data[:5], 6)) == 0


def _removed(rows, length):
    first = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], i)
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            earlier = first[text[at:at + length]]
            if earlier is not None and (i is None or earlier < i):
                gone[at:at + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0)).tolist()
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield repr((i, len(text), int(gone.sum()), list(zip(edges[::2], edges[1::2])), kept))


@pytest.mark.parametrize("held", [500, 1 << 20])
def test_remove_repeats(spark, held):
    """Shared passages at all offsets, strings of just the length and one less, copies, and odd rows."""
    rng = np.random.RandomState(9)
    text = lambda n: "".join(rng.choice(list("abcé \n"), n))
    passage, long_ = text(120), text(400)
    texts = [text(rng.randint(0, 200)) + passage[rng.randint(0, 60):][:rng.randint(40, 120)] + text(rng.randint(0, 90))
             for _ in range(60)]
    exact, short = "x" + "pq" * 24 + "y", "u" * 49
    texts += [long_, long_, "a" + long_[3:200] + "b" + long_[150:], exact, "1" + exact + "2", short, short + "!", "z" * 300, "z" * 70,
              "", None, passage[:49], "日本" * 40, "本" + "日本" * 30]
    rows = [(i, t) for i, t in enumerate(rng.permutation(np.array(texts, object)).tolist())] + [(None, passage), (None, text(80))]
    rows.append(rows[3])
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, document string, places int")
    got = remove_repeats(docs.repartition(4), held=held)
    assert got.columns == ["id", "n_bytes", "n_removed", "spans", "kept"]
    found = sorted(repr((r.id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept))) for r in got.collect())
    assert found == sorted(_removed([(i, (t or "").encode()) for i, t in rows], 50))
    assert remove_repeats(docs.limit(0)).collect() == []


def test_no_round_deals_all_strings(spark, monkeypatch):
    """Each table that is stored on the way comes from a shuffle of a part of the strings, whose files go with it."""
    jobs, cleaned = [], []

    def watch(df, job):
        jobs.append(job)
        cleaned.append(spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled"))
        return stored(df, job)

    monkeypatch.setattr(repeats, "stored", watch)
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    remove_repeats(spark.createDataFrame([(1, "invented " * 20)], "doc_id long, text string"))
    assert jobs.count("cover-ties") == jobs.count("repeated-strings") == repeats.ROUNDS > 1
    assert set(cleaned) == {"true"}
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == before
    digests = np.random.RandomState(3).randint(0, 2**62, 900).astype(np.uint64)
    strings = digests, np.arange(900), np.arange(900), np.arange(900)
    sent = [sum(len(b.column("places")[0].as_py()) // 4 for b in repeats._dealt(iter([strings]), turn, 8, False, 100))
            for turn in range(repeats.ROUNDS)]
    assert sum(sent) == 900 and max(sent) < 400


def test_rows_between_steps_do_not_grow_with_tasks(spark, monkeypatch):
    """Few texts make few rows between the steps, whatever the number of files, tasks and copies."""
    found = []
    monkeypatch.setattr(repeats, "stored", lambda df, job: (out := stored(df, job), job == "repeated-strings" and found.append(out.count()))[0])
    docs = spark.createDataFrame([(i, "invented passage number %d " % (i // 2) * 9) for i in range(40)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        rows = remove_repeats(docs.repartition(20)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == 40 and sum(found) <= repeats.ROUNDS


def test_digests_do_not_depend_on_where_data_is_cut(monkeypatch):
    data = np.random.RandomState(4).randint(0, 255, 1000).astype(np.uint8)
    whole = string_digests(data, 50)
    monkeypatch.setattr(repeats, "CACHED_PLACES", 7)
    assert (string_digests(data, 50) == whole).all()
