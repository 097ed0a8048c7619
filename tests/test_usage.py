"""Jobs on producers, sessions, phrases and waits, on small made-up tables."""

import math
import os
from collections import Counter

from tests.tables import at, feed_rows, topic_frame, write_table
from wordtide.plans import feed, usage


def produced(spark, folder, messages):
    """(producer, partition, offset, seconds, text) as the feed of ``folder``."""
    rows = [(None if who is None else who.encode(), *feed_rows([rest])[0][1:]) for who, *rest in messages]
    return write_table(topic_frame(spark, rows), folder, "feed_messages")


def test_reach_counts_each_producer_once(spark, scratch_dir):
    tables = produced(spark, scratch_dir, [
        ("a", 0, 1, 0.0, "data data the"), ("b", 0, 2, 1.0, "data"), ("b", 1, 1, 4.0, "data"), ("c", 1, 2, 5.0, "Data!"),
        (None, 1, 3, 5.0, "data lake"), ("c", 1, 2, 5.0, "Data!"), ("a", 0, 3, 9.0, None),
    ])
    got = {(r.interval_start.timestamp(), r.word): tuple(r)[2:] for r in usage.keyword_reach(spark, tables).collect()}
    assert got == {(0, "data"): (2, 2), (4, "data"): (2, 3)}


def test_sessions_end_with_a_gap(spark, scratch_dir):
    messages = [("a", n % 2, n, seconds, "spark spark the") for n, seconds in enumerate((7.8, 0.0, 3.9, 11.8))]
    tables = produced(spark, scratch_dir, [*messages, ("a", 0, 9, 12.0, "spark"), ("b", 0, 10, 2.0, "spark spark"), (None, 0, 11, 2.0, "spark spark spark")])
    got = {(bytes(r.producer), *(t.timestamp() for t in (r.session_start, r.session_end)), r.rank, r.word, r.cnt)
           for r in usage.session_keywords(spark, tables).collect()}
    assert got == {(b"a", 0.0, 7.8, 1, "spark", 6), (b"a", 11.8, 12.0, 1, "spark", 3)}


def test_phrases_equal_plain_counting(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    texts: dict = {}
    for r in feed.feed_tokens(spark, tables).collect():
        texts.setdefault((r.topic, r.partition, r.offset), []).append((r.pos, r.word))
    single, phrases = Counter(), Counter()
    stops = set(usage.DEFAULTS.stop_list())
    for found in texts.values():
        words = [w for _, w in sorted(found)]
        single.update(words)
        for n in (2, 3):
            phrases.update(p for p in zip(*(words[i:] for i in range(n)), strict=False) if not {p[0], p[-1]} & stops)
    n, want = sum(single.values()), {}
    for phrase, cnt in phrases.items():
        chance = math.prod(single[w] for w in phrase)
        if cnt > 2 and cnt * n ** (len(phrase) - 1) > chance:
            want[" ".join(phrase)] = (cnt, cnt * math.log(cnt * n ** (len(phrase) - 1) / chance))
    got = {r.phrase: (r.cnt, r.score) for r in usage.key_phrases(spark, tables).collect()}
    assert len(want) > 10 and got.keys() == want.keys()
    assert all(got[p][0] == c and math.isclose(got[p][1], s, rel_tol=1e-9) for p, (c, s) in want.items())


def test_wait_report_by_hour_and_day(spark, scratch_dir):
    write_table(spark.createDataFrame([("a.txt", "x"), ("b.txt", None)], "path string, content string"), scratch_dir, "text_files")
    write_table(spark.createDataFrame([(1, at(3600.5), "a.txt")], "arrival_id bigint, arrived_at timestamp, path string"), scratch_dir, "file_arrivals")
    asked = [(1, at(3600.0), "a.txt"), (2, at(3700.0), "a.txt"), (3, at(3701.0), "b.txt"), (4, at(10.0), None), (5, at(3599.0), "a.txt")]
    write_table(spark.createDataFrame(asked, "request_id bigint, received_at timestamp, file_name string"), scratch_dir, "keyword_requests")
    got = {(r.period, r.period_start.timestamp()): tuple(r)[2:] for r in usage.request_wait_report(spark, scratch_dir).collect()}
    assert got == {("hour", 0): (2, 1, 1500, 1500, 1500), ("hour", 3600): (3, 1, 0, 500, 500), ("day", 0): (5, 2, 500, 1500, 1500)}
