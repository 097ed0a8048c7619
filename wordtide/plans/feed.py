"""Jobs over the input topic: from text messages to trending keywords.

Each job takes a Spark session and the folder holding the landed topic
tables (``feed_messages`` is the input topic as read: binary key and value
plus topic, partition, offset and timestamp) and returns a DataFrame.  The
flagship is :func:`trending_keywords`:

    decode -> normalise -> split into words -> count per word in 4-second
    windows hopping by 1 second -> keep counts of at least 3, drop stop
    words -> each word's peak count -> rank -> top 1000

Redelivered records count once; null values give no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import normalize, ordered_concat, report_line
from wordtide.operators import ranking, tokens, windows
from wordtide.operators.scan import running_aggregate
from wordtide.session import read_table, text_partitions
from wordtide.sources import topics

MESSAGE = topics.RECORD_KEY


# ----------------------------------------------------------------- building blocks
def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct input records with decoded key and value (``ts`` = record time)."""
    return topics.decoded_messages(read_table(spark, tables_dir, "feed_messages"))


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct input records without the producer key: topic, partition,
    offset, ts, value."""
    return topics.decoded_messages(read_table(spark, tables_dir, "feed_messages"), with_key=False)


def feed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences: topic, partition, offset, ts, pos, word."""
    return tokens.tokenize(texts(spark, tables_dir))


def _partitions(spark: SparkSession, tables_dir: str) -> int:
    return text_partitions(read_table(spark, tables_dir, "feed_messages"))


def feed_window_counts(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    return windows.window_counts(feed_tokens(spark, tables_dir), settings, partitions=_partitions(spark, tables_dir))


def kept_window_counts(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS
) -> DataFrame:
    """Window counts that pass the minimum count and the stop list.

    The stop list is applied to the occurrences, before the shuffle and the
    window expansion; the minimum count applies per window after counting.
    """
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    counts = windows.window_counts(occurrences, settings, partitions=_partitions(spark, tables_dir))
    return windows.min_count_filter(counts, settings)


def keyword_peaks(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Each kept word's peak window count and how many windows reach it."""
    return ranking.peak_per_word(kept_window_counts(spark, tables_dir, settings), with_windows=True)


# ----------------------------------------------------------------- per-step jobs
def read_text_topic(
    spark: SparkSession, tables_dir: str, start_offsets: dict[int, int] | None = None
) -> DataFrame:
    """The input topic decoded as text, one row per distinct record.

    ``start_offsets`` maps a partition to the first offset to read; other
    partitions are read from the earliest offset.  The filter sits on the
    scan, so Parquet statistics skip what lies before it.
    """
    feed_table = read_table(spark, tables_dir, "feed_messages")
    if start_offsets:
        wanted = ~F.col("partition").isin(list(start_offsets))
        for partition, offset in start_offsets.items():
            wanted |= (F.col("partition") == partition) & (F.col("offset") >= offset)
        feed_table = feed_table.filter(wanted)
    return topics.decoded_messages(feed_table).select(*MESSAGE, "ts", "key", "value")


def quarantine_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records with a null, empty or non-UTF-8 value, or delivered twice."""
    return topics.feed_problems(read_table(spark, tables_dir, "feed_messages"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's text reduced to lower-case ASCII letters and spaces."""
    return texts(spark, tables_dir).select(*MESSAGE, normalize(F.col("value")).alias("text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its 0-based position in the message."""
    return feed_tokens(spark, tables_dir).select(*MESSAGE, "ts", "pos", "word")


def tokenize_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of a regex split on non-word runs, empty tokens kept."""
    return tokens.tokenize_keep_empty(texts(spark, tables_dir), keep=MESSAGE).select(
        *MESSAGE, "pos", "word"
    )


def key_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences re-keyed by word: (word, ts)."""
    return tokens.key_by_word(feed_tokens(spark, tables_dir))


def stop_word_filter(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Occurrences without the stop words (exact, case-sensitive)."""
    return tokens.drop_stop_words(tokenize(spark, tables_dir), settings)


def cumulative_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all messages, stop words included."""
    return feed_tokens(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def cumulative_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Cumulative counts without stop words and without a threshold."""
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def hopping_word_count(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Occurrences per word in each epoch-aligned hopping window."""
    return feed_window_counts(spark, tables_dir, settings)


def tumbling_word_count(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Occurrences per word in non-overlapping windows of the window size."""
    return windows.tumbling_counts(feed_tokens(spark, tables_dir), settings, partitions=_partitions(spark, tables_dir))


def drop_window(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Hopping-window counts as plain (word, cnt) pairs, duplicates kept."""
    return windows.drop_window(feed_window_counts(spark, tables_dir, settings))


def min_count_filter(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Hopping-window counts of at least the minimum count."""
    return windows.min_count_filter(feed_window_counts(spark, tables_dir, settings), settings)


def trending_window_counts(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Window counts kept for publishing: minimum count met, no stop words."""
    return kept_window_counts(spark, tables_dir, settings)


def write_count_topic(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Kept window counts encoded as count-topic records (word key, 8-byte count)."""
    return topics.count_topic_records(kept_window_counts(spark, tables_dir, settings))


def peak_per_keyword(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Each kept word's largest window count (never a sum) and its windows."""
    return keyword_peaks(spark, tables_dir, settings).select("word", "cnt", "windows")


def rank_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Every kept word numbered by peak count, ties broken by the word."""
    return ranking.rank_all(keyword_peaks(spark, tables_dir, settings).select("word", "cnt"))


def trending_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Top trending keywords: each word's peak count in any hopping window.

    The peaks come from per-second pane counts (see
    :func:`~wordtide.operators.windows.peak_window_counts`), which count each
    occurrence once instead of once per overlapping window; when the window
    size is not a multiple of the hop, the window counts are used directly.
    """
    if settings.window_size % settings.window_hop:
        peaks = ranking.peak_per_word(kept_window_counts(spark, tables_dir, settings))
    else:
        occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
        peaks = windows.peak_window_counts(occurrences, settings)
    return ranking.top_k(peaks, settings)


def trending_report(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """The trending leaderboard as one ``word ==> count`` text report.

    A global aggregate always yields exactly one row ("" when no word
    qualifies); it concatenates at most ``top_k`` lines.
    """
    board = trending_keywords(spark, tables_dir, settings)
    return board.agg(ordered_concat(F.col("rank"), report_line(F.col("word"), F.col("cnt"))).alias("report"))


def trending_keywords_per_interval(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS
) -> DataFrame:
    """One leaderboard per report interval, from the windows closing in it.

    A window ``[s, e)`` closes in the interval holding ``e - 1 ms``.
    """
    kept = kept_window_counts(spark, tables_dir, settings)
    closing = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    per_interval = kept.withColumn(
        "interval_start", windows.interval_start(closing, settings.report_interval)
    )
    peaks = ranking.peak_per_word(per_interval, ["interval_start"])
    return ranking.top_k_per_group(peaks, ["interval_start"], settings)


def message_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Keywords of each message on its own: words seen at least min_count times.

    The records arrive clustered by record key, so the per-message count
    needs no further shuffle.
    """
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    per_message = occurrences.groupBy(*MESSAGE, "word").agg(F.count(F.lit(1)).alias("cnt"))
    kept = per_message.filter(F.col("cnt") >= settings.min_count)
    return ranking.top_k_per_group(kept, MESSAGE, settings)


# ----------------------------------------------------------------- count changelog
CHANGELOG_ORDER = ["ts", "topic", "partition", "offset", "pos"]


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per occurrence carrying its word's count so far (1, 2, 3...).

    Occurrences are ordered by (timestamp, topic, partition, offset, pos).
    The running count uses the balanced scan, so a hot word is counted by
    many tasks and stitched together with a carry per segment.
    """
    occurrences = feed_tokens(spark, tables_dir)
    counted = running_aggregate(occurrences, ["word"], CHANGELOG_ORDER, F.lit(1), "cnt", op="sum")
    return counted.select(*MESSAGE, "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))


def cumulative_keywords_changelog(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS
) -> DataFrame:
    """The changelog of the count-only topology: stop words removed.

    Counts are per word, so removing other words changes no count.
    """
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    counted = running_aggregate(occurrences, ["word"], CHANGELOG_ORDER, F.lit(1), "cnt", op="sum")
    return counted.select(*MESSAGE, "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))
