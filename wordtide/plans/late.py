"""Replays of the streaming count: lateness, closed windows and their audit.

The live service counts words per hopping window over a stream, accepts a
record into a window until the stream time passes the window end plus the
grace period, and emits each window once, when it closes.  These jobs give
the exact result of that stream over a landed copy of the input topic, so
replays, audits and backfills can be computed in batch:

- ``late_data_grace``: window counts without the occurrences that were late
  for their window (all windows, open or closed);
- ``closed_window_counts``: only the windows closed by the newest record;
- ``late_record_audit``: which records were late for which of their windows;
- ``tap_metrics``: per-window metrics of the kept pairs the stream emits;
- ``trending_keywords_replay``: the trending leaderboard of closed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.operators import lateness, ranking, tokens, windows
from wordtide.session import read_table, text_partitions
from wordtide.sources import topics


def timed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct input records with the stream time each one saw.

    Stream times come from the raw key columns; the de-duplicated records
    (partitioned by record key) then take them in a join that moves only
    the small side.
    """
    raw = read_table(spark, tables_dir, "feed_messages")
    times = lateness.stream_times(raw.select(*topics.RECORD_KEY, F.col("timestamp").alias("ts")))
    feed = topics.decoded_messages(raw, with_key=False)
    return lateness.join_stream_times(feed, times)


def newest_timestamp(spark: SparkSession, tables_dir: str):
    """The largest record timestamp, as a scalar subquery column."""
    return read_table(spark, tables_dir, "feed_messages").select(F.max("timestamp")).scalar()


def late_data_grace(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, with_late: bool = False
) -> DataFrame:
    """Hopping-window counts without occurrences late for their window.

    With ``with_late``, ``cnt`` includes late occurrences and ``on_time_cnt`` doesn't; so in the jobs below.
    """
    partitions = text_partitions(read_table(spark, tables_dir, "feed_messages"))
    timed = timed_records(spark, tables_dir)
    return lateness.on_time_window_counts(timed, settings, partitions=partitions, with_late=with_late)


def closed_window_counts(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, with_late: bool = False
) -> DataFrame:
    """Final window counts: only windows the newest record has closed."""
    counts = late_data_grace(spark, tables_dir, settings, with_late)
    return lateness.closed_only(counts, newest_timestamp(spark, tables_dir), settings)


def late_record_audit(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Records (with a value) that were late for at least one of their windows."""
    timed = timed_records(spark, tables_dir).filter(F.col("value").isNotNull())
    audited = timed.select(
        *topics.RECORD_KEY,
        F.col("ts").alias("timestamp"),
        "stream_time",
        lateness.missed_windows(F.col("ts"), F.col("stream_time"), settings).alias("missed"),
    )
    return audited.filter(F.col("missed") > 0)


def emitted_pairs(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, with_late: bool = False
) -> DataFrame:
    """Closed window counts that pass the minimum count and the stop list."""
    closed = closed_window_counts(spark, tables_dir, settings, with_late)
    return tokens.drop_stop_words(windows.min_count_filter(closed, settings), settings)


def tap_metrics(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Per window that emitted pairs: how many, and their largest count."""
    pairs = emitted_pairs(spark, tables_dir, settings)
    return pairs.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("pairs"), F.max("cnt").alias("max_cnt")
    )


def trending_keywords_replay(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """The leaderboard the stream publishes: peaks of closed, on-time counts."""
    peaks = ranking.peak_per_word(emitted_pairs(spark, tables_dir, settings))
    return ranking.top_k(peaks, settings)
