"""Jobs that explain leaderboards, files and requests, on small made-up tables."""

import math
import os

import pytest

from tests.tables import at, feed_rows, topic_frame, write_table
from tests.test_jobs_small import feed_table, secs
from wordtide.config import KeywordSettings
from wordtide.plans import feed, insights, late


def test_movers_skip_intervals_without_a_leaderboard(spark, scratch_dir):
    tables = feed_table(spark, scratch_dir, [
        (0, 1, 3.0, "data " * 7 + "spark " * 5), (0, 2, 86_500.0, "spark " * 9 + "flow " * 4), (0, 3, 86_900.0, "flow flow flow"),
    ])
    boards = {}
    for r in feed.trending_keywords_per_interval(spark, tables).collect():
        boards.setdefault(r.interval_start, {})[r.word] = r.cnt
    want, before = set(), {}
    for start, board in sorted(boards.items()):
        want |= {(start, w, "entered", c) for w, c in board.items() if w not in before}
        want |= {(start, w, "left", c) for w, c in before.items() if w not in board}
        before = board
    assert {tuple(r) for r in insights.leaderboard_movers(spark, tables).collect()} == want
    assert {r[2] for r in want} == {"entered", "left"}


def test_surging_words_beat_their_earlier_share(spark, scratch_dir):
    tables = feed_table(spark, scratch_dir, [
        (0, 1, 0.0, "data " * 10 + "filler " * 90), (0, 2, 4.0, "data " * 5 + "filler " * 12 + "the the the"),
    ])
    rows = insights.surging_keywords(spark, tables).collect()
    assert [(secs(r.interval_start), r.rank, r.word, r.cnt, r.expected) for r in rows] == [(4.0, 1, "data", 5, 2.0)]


def test_sources_sum_to_the_leaderboard(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    sums = {}
    for r in insights.trending_keyword_sources(spark, tables).collect():
        sums[r.rank, r.word] = sums.get((r.rank, r.word), 0) + r.occurrences
    assert sums == {(r.rank, r.word): r.cnt for r in feed.trending_keywords(spark, tables).collect()}


def test_distinctive_words_and_request_waits(spark, scratch_dir):
    files = spark.createDataFrame(
        [("a", "zed zed zed bo bo bo"), ("b", "zed bo"), ("c", "bo"), ("d", "bo"), ("e", None)], "path string, content string"
    )
    tables = write_table(files, scratch_dir, "text_files")
    rows = insights.distinctive_file_keywords(spark, tables).orderBy("rank").collect()
    assert [(r.path, r.rank, r.word, r.cnt, r.files) for r in rows] == [("a", 1, "zed", 3, 2), ("a", 2, "bo", 3, 4)]
    assert math.isclose(rows[0].score, 3 * math.log(2)) and rows[1].score == 0

    arrivals = [(1, at(102.5), "a"), (2, at(400), "a"), (3, at(90), "e"), (4, at(90), None)]
    write_table(spark.createDataFrame(arrivals, "arrival_id bigint, arrived_at timestamp, path string"), scratch_dir, "file_arrivals")
    requests = [(1, at(100), "a"), (2, at(160), "a"), (3, at(100), "b"), (4, at(100), "e"), (5, at(100), None), (6, at(100), "A")]
    write_table(spark.createDataFrame(requests, "request_id bigint, received_at timestamp, file_name string"), scratch_dir, "keyword_requests")
    got = {r.request_id: (r.status, r.wait_ms) for r in insights.keyword_request_latency(spark, tables).collect()}
    assert got == {1: ("ok", 2500), 2: ("ok", 0), 3: ("ok", None), 4: ("unreadable", None), 5: ("missing", None), 6: ("missing", None)}


def test_corrections_complete_the_published_counts(spark, tmp_path):
    messages = [(0, 1, 100.5, "spark spark spark"), (0, 2, 103.0, "tick"), (0, 3, 100.6, "spark"), (0, 4, 120.0, "end")]
    tables = write_table(topic_frame(spark, feed_rows(messages)), str(tmp_path / "in"), "feed_messages")
    out = str(tmp_path / "out")
    fixes = {(r.window_start, r.word): r.cnt for r in insights.late_count_corrections(spark, tables, out=out).collect()}
    counts = {(r.window_start, r.word): r.cnt for r in late.emitted_pairs(spark, tables).collect()}
    full = {(r.window_start, r.word): r.cnt for r in feed.trending_window_counts(spark, tables).collect()}
    assert fixes and counts | fixes == full
    assert spark.read.parquet(os.path.join(out, "word-counts")).count() == len(fixes)


@pytest.mark.parametrize("hop", [1, 3])
def test_full_and_on_time_counts_come_from_one_pass(spark, tmp_path, hop):
    messages = [(0, 1, 100.5, "tide tide"), (0, 2, 106.2, "ebb"), (0, 3, 100.6, "tide ebb"), (0, 4, 103.9, "ebb"), (1, 1, 63.9, "tide"), (1, 2, 64.1, "tide")]
    tables = write_table(topic_frame(spark, feed_rows(messages)), str(tmp_path), "feed_messages")
    settings = KeywordSettings(window_hop=hop)
    both = late.late_data_grace(spark, tables, settings, with_late=True).collect()
    full = {(r.window_start, r.word): r.cnt for r in feed.hopping_word_count(spark, tables, settings).collect()}
    on_time = {(r.window_start, r.word): r.cnt for r in late.late_data_grace(spark, tables, settings).collect()}
    assert {(r.window_start, r.word): r.cnt for r in both} == full != on_time
    assert {(r.window_start, r.word): r.on_time_cnt for r in both if r.on_time_cnt} == on_time
