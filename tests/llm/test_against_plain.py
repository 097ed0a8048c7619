"""Operators against plain versions of their rules, with nulls, repeated rows, clashing columns and empty tables."""

import os
import random
from collections import Counter

import corpus_pipeline
from tests.tables import write_table
from wordtide.llm import language, shards, urls
from wordtide.session import read_table


def judged(url):
    """(rule, verdict) by trying every site rule."""
    if url is None or "://" not in url:
        return None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in urls.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_rules_equal_trying_every_rule(spark):
    # made-up addresses from parts of the rules' hosts and paths
    rng = random.Random(2)
    hosts = ["com", "example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "net", "x.net", "com.net", "org", "", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/es/", "/fr/x", "/EN/", "?/en/", "#/es/", "/es/?q#f", "/a://b.net/es/"]
    rows = [(n, f"{rng.choice(['http', 'ftp', ''])}://{rng.choice(hosts)}{rng.choice(paths)}", "x") for n in range(400)]
    rows += [(400, None, "x"), (401, "", "x"), (402, "example.com/en/", None), (0, rows[0][1], "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    rules = urls.rule_table(spark, urls.SITE_RULES)
    got = Counter((r.page_id, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect())
    assert got == Counter((n, *judged(url)) for n, url, _ in rows)
    assert urls.judge_urls(pages.filter("page_id < 0"), rules).count() == 0


def test_shards_are_gapless_and_near_equal_with_a_hot_text(spark, scratch_dir):
    # made-up: a third of all documents hold the same text
    rng = random.Random(4)
    texts = ["same text" * 5 if n % 3 == 0 else "é" * rng.randrange(60) for n in range(6000)] + [None, ""]
    write_table(spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)], "doc_id bigint, text string, shard int"), scratch_dir, "documents")
    rows = shards.document_shards(spark, scratch_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {n: len((t or "").encode()) + 8 for n, t in enumerate(texts)} and len(rows) == len(texts)
    slots, total = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        total[r.shard] += r.size
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(total.values()) / 24
    assert all(0.85 * share <= size <= 1.15 * share for size in total.values())
    write_table(read_table(spark, scratch_dir, "documents").filter("doc_id < 0"), os.path.join(scratch_dir, "none"), "documents")
    assert shards.document_shards(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_languages_of_odd_texts(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    model = language.train_languages(docs, "doc_id")
    known = docs.filter("lang IS NOT NULL AND length(text) > 500").orderBy("doc_id").first()
    odd = [(0, None, 5), (1, "", 5), (2, "12 34 !", 5), (3, known.text, 5), (3, known.text, 5), (4, known.text * 200, 5)]
    table = spark.createDataFrame(odd, "doc_id bigint, text string, score int")
    got = [(r.doc_id, r.lang_pred, r.lang_rejected) for r in language.identify_languages(table, model).orderBy("doc_id").collect()]
    assert got == [(n, "und", True) for n in range(3)] + [(n, known.lang, False) for n in (3, 3, 4)]
    assert language.identify_languages(table.filter("doc_id < 0"), model).count() == 0
    untaught = language.train_languages(table.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang"), "doc_id")
    assert {r.lang_pred for r in language.identify_languages(table, untaught).collect()} == {"und"}


def test_long_texts_in_unknown_languages_are_rejected(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    model = language.train_languages(docs.filter(~language.held_out()), "doc_id")
    rng = random.Random(1)
    # well-known sentences in languages that the documents don't hold, and made-up junk
    strange = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän "
        "on toimittava toisiaan kohtaan veljeyden hengessä. Jokaisella on oikeus elämään, vapauteen ja henkilökohtaiseen turvallisuuteen.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni "
        "postępować wobec innych w duchu braterstwa. Każdy człowiek ma prawo do życia, wolności i bezpieczeństwa swej osoby, bez wyjątku.",
        " ".join(f"{rng.getrandbits(32):08x}" for _ in range(60)),
        "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(400)),
    ]
    table = spark.createDataFrame([(text,) for text in strange], "text string")
    assert all(len(text.encode()) >= language.LONG_TEXT for text in strange)
    assert [r.lang_rejected for r in language.identify_languages(table, model).collect()] == [True] * 4
    held = language.identify_languages(docs.filter(language.held_out() & docs.text.rlike("[a-z]")), model)
    assert held.filter("lang_rejected").count() <= 0.005 * held.count()


def test_pipeline_keeps_one_copy_and_every_token(spark, data_dir, scratch_dir):
    # every given document once more under a new id, and documents that every stage has to bear
    tables = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, tables, "documents")
    shift = docs.selectExpr("max(doc_id) + 1").first()[0]
    odd = docs.limit(1).selectExpr(*(f"-1L AS {c}" if c == "doc_id" else f"CAST(NULL AS {t}) AS {c}" for c, t in docs.dtypes))
    copies = docs.withColumn("doc_id", docs.doc_id + shift)
    write_table(docs.unionByName(copies).unionByName(odd), scratch_dir, "documents")
    write_table(read_table(spark, tables, "labels"), scratch_dir, "labels")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept) > 0.3 * docs.count() and all(0 <= n < shift for n in kept)
    length, tokens = Counter(), {}
    for r in pieces:
        length[r.doc_id] += r.length
        tokens[r.doc_id] = r.doc_tokens
    assert length == tokens
