"""The jobs on small tables with nulls, empty and repeated texts, and clashing columns."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from wordtide.llm import language, near_duplicates, neighbours, packing, quality, repeats, shards, urls
from wordtide.llm.language import F


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    shared, base = prose(1, 60), prose(2, 200)
    texts = [
        " ".join(base),
        " ".join(base[:199]) + " other",
        " ".join(base),
        " ".join(prose(3, 40) + shared + prose(4, 40)),
        " ".join(prose(5, 30) + shared + prose(6, 70)),
        None, "", "one", "one", " ".join(prose(7, 5000)),
    ]
    rows = [(i, t, "x", 1, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, shard int, kept boolean")


def test_near_duplicates(documents):
    got = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(documents).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}


def test_documents_with_one_changed_word_in_forty_are_kept(spark):
    base = prose(9, 400)
    changed = [word if i % 40 != 20 else f"new{i}" for i, word in enumerate(base)]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate((base, changed, base))], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 1}


def test_repeated_passages_are_found_and_cut(documents):
    found = repeats.repeated_passages(documents.filter("doc_id in (3, 4, 5, 6, 9)"))
    assert [tuple(r) for r in found.collect()] == [(4, 30, 60, 3, 40)]
    cut = {r.doc_id: r.text for r in repeats.remove_passages(documents, found).collect()}
    assert cut[4].split() == prose(5, 30) + prose(6, 70)
    assert cut[5] is None and len(cut) == 10


def test_partial_copies_do_not_hide_a_repeated_passage(spark):
    # made-up texts: for each passage two full copies, and between them copies of its first and last words
    texts, expected = [], {}
    for n in range(40):
        passage, own = prose(100 + n, 50 + n % 6), [prose(1000 + 10 * n + i, 30) for i in range(8)]
        parts = [passage, passage[:48], passage[-45:], passage]
        first = len(texts)
        texts += [" ".join(own[2 * i] + part + own[2 * i + 1]) for i, part in enumerate(parts)]
        expected[first + 3] = (30, len(passage), first, 30)
    found = repeats.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_repeated_words_match_brute_force(spark):
    # made-up texts, cut together from a few sources so that many of them share parts of every length
    rng, sources = random.Random(8), [prose(50 + n, 160) for n in range(3)]
    texts = []
    for _ in range(60):
        cuts = [(rng.choice(sources), rng.randrange(100), rng.randrange(20, 90)) for _ in range(4)]
        texts.append([word for source, at, n in cuts for word in source[at : at + n]])
    seen, expected = set(), set()
    for doc, words in enumerate(texts):
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            expected |= {(doc, at + i) for i in range(50)} if window in seen else set()
            seen.add(window)
    rows = [(doc, " ".join(words)) for doc, words in enumerate(texts)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.start + i) for r in found for i in range(r.n_words)} == expected
    for r in found:
        earlier = texts[r.earlier_doc_id][r.earlier_start : r.earlier_start + r.n_words]
        assert r.n_words >= 50 and texts[r.doc_id][r.start : r.start + r.n_words] == earlier


def test_rare_toxic_documents_are_told_by_the_beginnings_of_words(spark):
    # made-up: toxic texts hold two words with a common beginning and an ending of their own
    def text(seed: int, toxic: bool) -> str:
        words = prose(seed, 80)
        if toxic:
            words[10], words[50] = (f"zorq{ending}" for ending in prose(seed + 10**6, 2))
        return " ".join(words)

    rows = [(n, text(n, n % 25 == 0), 1, int(n % 25 == 0)) for n in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    model = quality.train_quality(table.select("doc_id", "text"), table.drop("text"), max_rows=300)
    new = spark.createDataFrame([(text(10**5 + n, n < 100), n < 100) for n in range(300)], "text string, toxic boolean")
    judged = quality.judge_quality(new, model).collect()
    assert sum(r.p_toxic >= quality.MAX_TOXICITY for r in judged if r.toxic) >= 95
    assert sum(r.p_toxic >= quality.MAX_TOXICITY for r in judged if not r.toxic) <= 4


def test_packing_is_gapless_and_whole(documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = packing.pack_documents(documents, ranks).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert sum(r.length for r in rows) == sum(tokens.values()) and tokens[5] == tokens[6] == 1


def test_shards_are_balanced(documents):
    sized = documents.select("*", F.lit(10).alias("size"))
    rows = shards.balanced_shards(sized.drop("text"), "size", "doc_id", "id", 5).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(5) for k in range(2)]


def test_longest_url_rule_wins(spark):
    pages = [
        (1, "http://WWW.example.com/en/a?b"), (2, "https://example.com/en/"), (3, "http://a.net/es/1#x"),
        (4, "http://b.com/x"), (5, None), (6, "no url"), (7, "http://com.evil.org/"), (1, "http://WWW.example.com/en/a?b"),
    ]
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), urls.rule_table(spark, urls.SITE_RULES))
    got = sorted((r.page_id, r.rule or "", r.verdict) for r in judged.collect())
    www = (1, "www.example.com/en/", "allow")
    assert got == [
        www, www, (2, "example.com/en/", "block"), (3, "net/es/", "block"), (4, "com/", "allow"),
        (5, "", "allow"), (6, "", "allow"), (7, "", "allow"),
    ]


def test_neighbours_leave_out_unusable_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (1, [0.9, 0.1]), (2, [0.9, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    rows = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 1), (0, 2, 2)]


def test_language_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    joined = language.document_languages(spark, tables).join(truth, "doc_id").filter("held_out")
    assert joined.filter("lang = lang_pred").count() >= 0.95 * joined.count()


def test_empty_table(documents):
    empty = documents.filter("doc_id < 0")
    assert near_duplicates.link_near_duplicates(empty).count() == 0
    assert repeats.repeated_passages(empty).count() == 0


def test_index_finds_most_neighbours_with_part_of_the_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(40, 16))[rng.integers(40, size=3000)] * 2
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    index = neighbours.MultiIndex(vectors)
    sizes = np.bincount(index.cells(vectors), minlength=len(index.sizes))
    index.count(dict(enumerate(sizes.tolist())))
    compared = [sum(sizes[c] for cells in index.visit(q, 1650).values() for c in cells) for q in vectors[::20]]
    assert np.mean(compared) < 0.6 * len(vectors)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {v for _, v in found[q]})
        assert [rank for rank, _ in sorted(found[q])] == list(range(1, 21))
    assert hits >= 0.9 * 20 * 150


def test_missing_labels_leave_the_verdict_to_the_surface_counts(spark):
    docs = spark.createDataFrame([(0, " ".join(prose(1, 60))), (1, "too short"), (2, None), (3, "")], "doc_id bigint, text string")
    for labels in ([], [(0, 0, 1)], [(0, None, None)]):
        model = quality.train_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
        assert {r.doc_id: r.kept for r in quality.judge_quality(docs, model).collect()} == {0: True, 1: False, 2: False, 3: False}
