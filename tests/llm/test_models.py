"""Learned scores on held-out rows, vector search against brute force, page texts and the pipeline."""

import math
import os
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import html_text, queries
from tessera.llm.html_text import extract_main_text, main_text
from tessera.llm.language import PieceLookup, fit_language_model, predict_language, vocabulary_pieces, word_scores
from tessera.llm.neighbours import nearest_vectors
from tessera.llm.quality import score_quality
from tessera.session import read_table


def test_quality_on_held_out_rows(spark, mid_dir):
    scored = queries.quality_scores(spark, mid_dir)
    labels = read_table(spark, mid_dir, "labels")
    held = scored.filter("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    good, bad = (held.score[held.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95
    assert (held.predicted == held.quality).mean() > 0.9


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "Some text.", "x"), (2, "A b. " * 50_000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        assert all(0 <= r.score <= 1 for r in score_quality(docs, known).collect())
    assert score_quality(docs.limit(0), labels).count() == 0


def test_language_on_held_out_rows(spark, mid_dir):
    found = queries.document_languages(spark, mid_dir)
    right = found.filter("held_out").join(read_table(spark, mid_dir, "documents").select("doc_id", "lang"), "doc_id")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_word_probability_sums_all_segmentations():
    lookup = PieceLookup(["a", "b", "ab", "▁a", "aba"])
    prob = np.full((lookup.size + 1, 1), 0.1)
    prob[-1] = 0.01

    def total(text):
        if not text:
            return 1.0
        known = ("a", "b", "ab", "▁a", "aba")
        return sum((0.1 if text[:n] in known else 0.01 if n == 1 else 0.0) * total(text[n:]) for n in range(1, len(text) + 1))

    words = ["aba", "abab", "c", "ababcab"]
    assert np.allclose(word_scores(words, lookup, prob)[:, 0], [np.log(total("▁" + w)) for w in words])


def test_language_odd_rows(spark):
    pieces = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "die Katze und der Hund", "de"), (3, None, "en"),
                                  (4, "12 !!", "de"), (5, "x" * 5000, None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs, pieces)
    found = {r.doc_id: r.lang_pred for r in predict_language(docs, model).collect()}
    assert found[1] == "en" and found[2] == "de" and found[3] == found[4] == "und" and found[5] in ("en", "de")
    assert {r.lang_pred for r in predict_language(docs, fit_language_model(docs.limit(0), pieces)).collect()} == {"und"}


def test_neighbours(spark):
    rng = np.random.RandomState(5)
    vectors = rng.standard_normal((700, 16)).astype(np.float32).tolist()
    vectors[10] = vectors[20] = vectors[50]
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (951, [float("nan")] + [1.0] * 15), (952, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        near = unit @ unit[q]
        near[q] = -2
        want = np.lexsort((np.arange(len(near)), -np.round(near, 12)))[:5]
        hits += len(set(want) & {i for i, _ in found})
        assert len(found) == 5 and all(abs(near[i] - s) < 1e-12 for i, s in found)
    assert set(got) == set(range(0, 700, 50)) and hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[50][:2]] == [10, 20]
    assert nearest_vectors(table.filter("vec_id = 50"), F.lit(True)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="menu"><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div id=content><h1>The  title</h1>
<div class=body><p>First para with some longer text &amp; more of it,&nbsp;yes.<p>Second <a href=x>link</a> para with
<i>inline</i> text and many more words here.<script>var t = "</p>";</script></div></div>
<div class=comments><p>A reader writes a long comment here, longer than most of the paragraphs above it.</div>
<footer>&copy; 2020</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == ("The title\nFirst para with some longer text & more of it, yes.\n"
                               "Second link para with inline text and many more words here.")
    assert [main_text(t) for t in (None, "", "<div", "plain", "<p>a<p>b")] == ["", "", "<div", "plain", "a\nb"]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "", "</head><p>", "<noscript><p>No scripts</p></noscript><body>"])
def test_main_text_after_an_open_head(start):
    assert main_text(f"<html><head><meta charset=utf-8><title>T</title>{start}Some text.") == "Some text."


def test_main_text_of_deeply_nested_blocks():
    lines = [f"Line {i} of a long page." for i in range(5000)]
    assert main_text("".join(f"<div>{line}" for line in lines)).split("\n") == lines


SENTENCE = "This sentence stands for the text of a long article, which goes on for a while."
MENU = "<div class=menu><a href=a>One</a> <a href=b>Two</a></div>"


@pytest.mark.parametrize("page", [
    "<div class=content-sidebar-wrap><article>{0}{1}</article></div><div class=sidebar>Other</div>",
    "<div class=has-sidebar><main>{0}{1}</main></div>",
    "<span class=social><div>{0}{1}</div></span>",
    "<form action=/>{0}{1}</form><form>Your name</form>",
    "<div class=elementor-widget-container>{0}</div><div class=elementor-widget-container>{1}</div>",
    "<article>{0}<section id=related-work>{1}</section></article><section id=comments>Other</section>",
    "<section id=intro>{0}</section><section id=search>{1}</section>"])
def test_names_are_only_hints(page):
    first, second = (f"<h2 id=search>{name}</h2>" + f"<p>{SENTENCE}</p>" * 3 for name in ("Search", "Related"))
    want = ["Search", *[SENTENCE] * 3, "Related", *[SENTENCE] * 3]
    assert main_text(MENU + page.format(first, second)).split("\n") == want


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("menu", ["", "<nav><a href=a>One</a></nav>", "<div><a href=a>One</a> <a href=b>Two</a></div>"])
def test_main_text_in_several_parts(tag, menu):
    parts = [[f"{size} " + "word " * (size // 5)] * 10 for size in (300, 250, 250, 40)]
    page = "".join(f"<{tag}>" + "".join(f"<p>{p}</p>" for p in part) + f"</{tag}>" for part in parts)
    assert main_text(menu + page + menu).split("\n") == [p.strip() for part in parts for p in part]


def test_extract_replaces_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, None, None)], "page_id long, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "text"] and {r.text for r in got.collect()} == {main_text(PAGE), ""}


@pytest.mark.parametrize("table", ["small", "none"])
def test_pipeline(spark, small_dir, table):
    docs = read_table(spark, small_dir, "documents")
    docs = docs if table == "small" else docs.limit(0)
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), f"test-{name}")
        assert docs.columns == columns
        assert docs.count() <= rows or name == "mixing"
        rows = docs.count()
    packed = corpus_pipeline.packed(spark, docs, small_dir)
    assert packed.filter("piece = 0").count() == rows


def test_copies_go_when_scans_split_anew(spark, tmp_path):
    """Executors that come or go between two scans change how Spark deals files to tasks."""
    setting = "spark.sql.files.minPartitionNum"
    rows = spark.createDataFrame([(i, f"text {i % 20}") for i in range(40)], "doc_id long, text string")
    rows.repartition(8).write.parquet(str(tmp_path / "docs"))
    try:
        spark.conf.set(setting, "1")
        kept = corpus_pipeline.without_copies(spark, spark.read.parquet(str(tmp_path / "docs")), "")
        spark.conf.set(setting, "8")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(20, 40))
    finally:
        spark.conf.unset(setting)


def test_long_words_and_long_pieces_count_whole():
    """A run of hundreds of letters has the exact sum over its segmentations, far below the smallest double."""
    pieces = ["▁", "a", "b", "ab", "▁abababababababab", "babababababababababa"]
    lookup = PieceLookup(pieces)
    assert lookup.size == len(pieces) - 1 and lookup.longest == 20  # the bare start mark has no letter
    table = {int(lookup._hash(p)): p for p in pieces}
    prob = np.array([[0.01, 0.02], *[[0.001 * (i + 1), 0.002] for i in range(lookup.size - 1)], [1e-7, 1e-7]])
    word = "ab" * 300 + "c"
    text = "▁" + word
    share = {table[int(h)]: [Fraction(float(p)) for p in row] for h, row in zip(lookup.hashes, prob)}
    sums = [(Fraction(1), Fraction(1))]
    for end in range(1, len(text) + 1):
        total = [Fraction(0), Fraction(0)]
        for size in range(1, min(end, lookup.longest) + 1):
            known = share.get(text[end - size:end]) or ([Fraction(1e-7)] * 2 if size == 1 else None)
            if known:
                total = [t + s * k for t, s, k in zip(total, sums[end - size], known)]
        sums.append(tuple(total))
    want = [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]
    assert np.allclose(word_scores([word, "ab"], lookup, prob)[0], want)


SCHEMAS = {
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.packed_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.vector_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.token_file_digests: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.source_divergence: "lang string, source string, part string, item string, value bigint, rank int",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.tokenizer_alignment: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                 "count_sum bigint, groups_sha256 string",
}


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda q: q.__name__)
def test_query_columns_and_types(spark, small_dir, query):
    found = query(spark, small_dir)
    types = dict(found.dtypes)
    assert {name: types.get(name) for name in dict(c.split(" ") for c in SCHEMAS[query].split(", "))} == dict(
        c.split(" ") for c in SCHEMAS[query].split(", "))
    assert found.limit(1).count() == 1


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_density_finds_the_article_without_names(data_root, monkeypatch, table):
    """Pages that lose every class, id, role and article element keep their text, and only through density."""
    pages = pq.read_table(f"{data_root}/{table}/pages.parquet", columns=["html"])["html"].to_pylist()
    pages = [html for html in pages if html]
    bare = [re.sub(r"<(/?)(article|main)\b", r"<\1div", re.sub(r'\s(class|id|role)="[^"]*"', "", html)) for html in pages]
    want = [main_text(html) for html in pages]
    assert sum(main_text(html) == text for html, text in zip(bare, want)) >= 0.95 * len(pages)

    measure = html_text._measure

    def without_density(page):
        measure(page)
        for block in page.blocks:
            block.density = block.total = 0.0

    monkeypatch.setattr(html_text, "_measure", without_density)
    assert sum(main_text(html) == text for html, text in zip(bare, want)) <= 0.05 * len(pages)
