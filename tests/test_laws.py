"""Laws that tie the jobs together, checked on the smallest tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.tables import write_table
from wordtide.plans import counts, feed, late


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_window_counts_sum_to_four_per_token(spark, tables):
    tokens = feed.tokenize(spark, tables).count()
    total = feed.hopping_word_count(spark, tables).agg(F.sum("cnt")).first()[0]
    assert total == 4 * tokens
    assert feed.tumbling_word_count(spark, tables).agg(F.sum("cnt")).first()[0] == tokens


def test_changelog_ends_at_cumulative_counts(spark, tables):
    last = feed.word_count_changelog(spark, tables).groupBy("word").agg(F.max("cnt").alias("cnt"), F.count("*").alias("n"))
    assert last.filter(F.col("cnt") != F.col("n")).count() == 0
    got = Counter((r.word, r.cnt) for r in last.collect())
    assert got == Counter((r.word, r.cnt) for r in feed.cumulative_word_count(spark, tables).collect())
    kept = feed.cumulative_keywords_changelog(spark, tables).groupBy("word").agg(F.max("cnt").alias("cnt"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter(tuple(r) for r in feed.cumulative_keywords(spark, tables).collect())


def test_count_topic_round_trip(spark, tables, scratch_dir):
    records = feed.write_count_topic(spark, tables)
    landed = records.select(
        "key", "value", F.lit("word-counts").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    folder = write_table(landed, scratch_dir, "count_records")
    back = counts.read_count_topic(spark, folder).select("word", "cnt")
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        (r.word, r.cnt) for r in feed.trending_window_counts(spark, tables).collect())
    assert counts.quarantine_count_records(spark, folder).count() == 0


def test_peak_never_exceeds_cumulative(spark, tables):
    peaks = feed.peak_per_keyword(spark, tables).alias("p")
    totals = feed.cumulative_word_count(spark, tables).alias("t")
    assert peaks.join(totals, "word").filter(F.col("p.cnt") > F.col("t.cnt")).count() == 0


@pytest.mark.parametrize("job", [feed.trending_keywords, late.late_data_grace, counts.interval_quota,
                                 feed.word_count_changelog])
def test_results_do_not_depend_on_partitioning(spark, tables, job):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(Counter(tuple(r) for r in job(spark, tables).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


@pytest.mark.parametrize("chunk_seconds", [4, 5, 7, 3600])
def test_pane_peaks_equal_window_peaks(spark, data_dir, chunk_seconds):
    from wordtide.operators import ranking, tokens, windows

    occurrences = tokens.drop_stop_words(feed.feed_tokens(spark, os.path.join(data_dir, "sf0.01")))
    via_windows = ranking.peak_per_word(windows.min_count_filter(windows.window_counts(occurrences)))
    via_panes = windows.peak_window_counts(occurrences, chunk_seconds=chunk_seconds)
    assert Counter(tuple(r) for r in via_panes.collect()) == Counter(tuple(r) for r in via_windows.collect())


@pytest.mark.parametrize("size,hop,min_count", [(10, 5, 2), (4, 3, 3), (6, 2, 4)])
def test_other_window_settings(spark, data_dir, size, hop, min_count):
    from wordtide.config import KeywordSettings
    from wordtide.operators import ranking, tokens, windows

    settings = KeywordSettings(window_size=size, window_hop=hop, min_count=min_count, top_k=50)
    occurrences = tokens.drop_stop_words(feed.feed_tokens(spark, os.path.join(data_dir, "sf0.001")), settings)
    counted = windows.window_counts(occurrences, settings)
    # every occurrence lands in ceil(size / hop) windows, fewer only when the
    # size is not a multiple of the hop
    per_token = -(-size // hop)
    total = counted.agg(F.sum("cnt")).first()[0]
    n = occurrences.count()
    assert total == per_token * n if size % hop == 0 else n * (size // hop) <= total <= n * per_token
    via_windows = ranking.peak_per_word(windows.min_count_filter(counted, settings))
    board = feed.trending_keywords(spark, os.path.join(data_dir, "sf0.001"), settings)
    assert board.count() <= 50
    if size % hop == 0:
        via_panes = windows.peak_window_counts(occurrences, settings)
        assert Counter(tuple(r) for r in via_panes.collect()) == Counter(tuple(r) for r in via_windows.collect())
