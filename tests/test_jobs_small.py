"""Hand-made inputs with known results, run through the jobs end to end."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import count_rows, feed_rows, topic_frame, write_table
from wordtide.config import KeywordSettings
from wordtide.operators.quota import admit_with_reserve
from wordtide.operators.scan import running_aggregate
from wordtide.plans import counts, feed, files, late


def secs(ts: dt.datetime) -> float:
    return ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()


def feed_table(spark, folder, messages):
    return write_table(topic_frame(spark, feed_rows(messages)), folder, "feed_messages")


def test_hopping_windows_example(spark, scratch_dir):
    tables = feed_table(spark, scratch_dir, [(0, 1, 100.5, "spark spark spark")])
    rows = feed.hopping_word_count(spark, tables).collect()
    assert sorted((secs(r.window_start), secs(r.window_end), r.word, r.cnt) for r in rows) == [
        (s, s + 4, "spark", 3) for s in (97.0, 98.0, 99.0, 100.0)
    ]
    tumbling = feed.tumbling_word_count(spark, tables).collect()
    assert [(secs(r.window_start), r.cnt) for r in tumbling] == [(100.0, 3)]


def test_redelivered_and_null_records(spark, scratch_dir):
    # made-up records: one copy delivered twice, one null value, one Latin-1 value
    tables = feed_table(spark, scratch_dir, [
        (0, 1, 100.5, "go go go"), (0, 1, 100.5, "go go go"), (0, 2, 100.7, None),
        (1, 7, 100.9, "caf\xe9 go".encode("latin-1")),
    ])
    counts_ = {r.word: r.cnt for r in feed.cumulative_word_count(spark, tables).collect()}
    assert counts_ == {"go": 4, "caf": 1}
    problems = {(r.partition, r.offset): (r.reason, r.copies) for r in feed.quarantine_feed_records(spark, tables).collect()}
    assert problems == {(0, 1): ("redelivered", 2), (0, 2): ("null_value", 1), (1, 7): ("invalid_utf8", 1)}


def test_lateness_example(spark, scratch_dir):
    tables = feed_table(spark, scratch_dir, [
        (0, 1, 100.5, "spark spark spark"), (0, 2, 102.0, "tick"), (0, 3, 103.0, "tick"),
        (0, 4, 100.6, "spark"), (0, 5, 90.0, "spark"),
    ])
    rows = late.late_data_grace(spark, tables).filter("word = 'spark'").collect()
    assert sorted((secs(r.window_start), r.cnt) for r in rows) == [(97.0, 3), (98.0, 3), (99.0, 4), (100.0, 4)]
    closed = {(secs(r.window_start), r.word): r.cnt for r in late.closed_window_counts(spark, tables).collect()}
    # newest record at 103 s closes windows ending at or before 102 s
    assert closed == {(97.0, "spark"): 3, (98.0, "spark"): 3}
    audit = {r.offset: r.missed for r in late.late_record_audit(spark, tables).collect()}
    assert audit == {4: 2, 5: 4}


def test_changelog_example(spark, scratch_dir):
    texts = ["hello world", "hello", "john", "Zhang", "Zhang"]
    tables = feed_table(spark, scratch_dir, [(0, i, 100.0 + i, t) for i, t in enumerate(texts)])
    rows = feed.word_count_changelog(spark, tables).orderBy("offset", "pos").collect()
    assert [(r.word, r.cnt) for r in rows] == [
        ("hello", 1), ("world", 1), ("hello", 2), ("john", 1), ("zhang", 1), ("zhang", 2)
    ]


def test_ranking_and_report(spark, scratch_dir):
    # count records in arrival order, one interval: peak, rank and report
    records = [(0, i, 400.0 + i * 0.1, w, c) for i, (w, c) in enumerate(
        [("spark", 3), ("spark", 7), ("spark", 5), ("data", 7), ("i", 4), ("rare", 2), ("", 6)])]
    tables = write_table(topic_frame(spark, count_rows(records)), scratch_dir, "count_records")
    board = counts.periodic_leaderboard(spark, tables).orderBy("rank").collect()
    assert [(r.rank, r.word, r.cnt) for r in board] == [(1, "data", 7), (2, "spark", 7), (3, "i", 4), (4, "rare", 2)]
    report = counts.render_report(spark, tables).first()
    assert report.report == "data ==> 7\nspark ==> 7\ni ==> 4\nrare ==> 2\n"
    assert report.ranked.startswith("1 data ==> 7\n2 spark ==> 7\n")
    running = counts.running_max_count(spark, tables).filter("word = 'spark'").orderBy("offset").collect()
    assert [r.max_cnt for r in running] == [3, 7, 7]


def test_undecodable_count_records(spark, scratch_dir):
    records = [(0, 1, 10.0, "ok", 3), (0, 2, 10.0, None, 3), (0, 3, 10.0, "x", None), (0, 4, 10.0, "y", bytes(4))]
    tables = write_table(topic_frame(spark, count_rows(records)), scratch_dir, "count_records")
    assert [(r.word, r.cnt) for r in counts.read_count_topic(spark, tables).collect()] == [("ok", 3)]
    reasons = {r.offset: r.reason for r in counts.quarantine_count_records(spark, tables).collect()}
    assert reasons == {2: "null_key", 3: "null_value", 4: "bad_length"}


def test_quota_example(spark):
    rows = [(0, i, 1 if i <= 20 else (2 if i == 21 else 5)) for i in range(1, 23)]
    df = spark.createDataFrame(rows, "grp int, n int, cnt int")
    admitted = admit_with_reserve(df, "grp", ["n"], KeywordSettings(queue_capacity=20))
    assert sorted(r.n for r in admitted.collect()) == list(range(1, 20)) + [21]


def test_line_ends(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a.txt", "one\r\ntwo\rthree"), ("b.txt", "x\n\n"), ("c.txt", ""), ("d.txt", None)],
        "path string, content string",
    )
    tables = write_table(df, scratch_dir, "text_files")
    got = {r.path: r.value for r in files.scan_text_files(spark, tables).collect()}
    assert got == {"a.txt": "one\ntwo\nthree\n", "b.txt": "x\n\n"}
    assert [r.path for r in files.unreadable_files(spark, tables).collect()] == ["d.txt"]


def test_balanced_scan_matches_plain_window(spark):
    rng = random.Random(7)
    # one hot key with most rows, many small ones, ties on the first order column
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(30)}", rng.randrange(50), i, rng.randrange(100))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    scanned = running_aggregate(df, ["k"], ["t", "i"], "v", "run", op="max", segments=16)
    plain = df.withColumn("run", F.max("v").over(
        Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(scanned.select("i", "run").collect()) == sorted(plain.select("i", "run").collect())
    summed = running_aggregate(df, ["k"], ["t", "i"], "v", "run", op="sum", inclusive=False, segments=16)
    plain_sum = df.withColumn("run", F.coalesce(F.sum("v").over(
        Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted(summed.select("i", "run").collect()) == sorted(plain_sum.select("i", "run").collect())


def test_document_keywords_are_per_file(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a", "zed zed zed the the the bo"), ("b", "zed zed zed the the the bo"), ("c", "one"), ("d", None)],
        "path string, content string",
    )
    tables = write_table(df, scratch_dir, "text_files")
    rows = sorted(tuple(r) for r in files.document_keywords(spark, tables).collect())
    assert rows == [("a", 1, "zed", 3), ("b", 1, "zed", 3)]
    reports = {r.path: r.report for r in files.document_reports(spark, tables).collect()}
    assert reports == {"a": "zed ==> 3\n", "b": "zed ==> 3\n", "c": ""}


def test_start_offsets_reach_the_scan(spark, scratch_dir):
    tables = feed_table(spark, scratch_dir, [(p, o, 100.0 + o, "go") for p in range(3) for o in range(4)])
    rows = feed.read_text_topic(spark, tables, {0: 2, 1: 9})
    assert sorted((r.partition, r.offset) for r in rows.collect()) == [(0, 2), (0, 3), (2, 0), (2, 1), (2, 2), (2, 3)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,2)" in plan
