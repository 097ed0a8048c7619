"""Jobs over the count topic: the consumer side of the keyword service.

The count topic carries one record per (window, word) that passed the
filters: the word as UTF-8 key and the count as an 8-byte big-endian value.
These jobs decode it, validate it, and turn it into leaderboards per report
interval (4 seconds by default), as the consumer does when it ranks the
counts received since its last report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.codec import decode_count
from wordtide.functions.text import decode_utf8
from wordtide.operators import ranking, tokens, windows
from wordtide.operators.quota import admit_with_reserve
from wordtide.operators.scan import running_aggregate
from wordtide.session import read_table
from wordtide.sources import topics

RECORD = topics.RECORD_KEY
ARRIVAL = ["timestamp", "partition", "offset"]


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.decoded_counts(read_table(spark, tables_dir, "count_records"))


def with_interval(counts: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    return counts.withColumn(
        "interval_start", windows.interval_start(F.col("timestamp"), settings.report_interval)
    )


def read_count_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count records decoded as (word, cnt); undecodable ones left out."""
    return decoded(spark, tables_dir)


def quarantine_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count records that cannot be decoded, with the first reason."""
    return topics.rejected_counts(read_table(spark, tables_dir, "count_records"))


def drop_empty_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded count records without the empty word (blank words stay)."""
    return tokens.drop_empty_words(decoded(spark, tables_dir))


def top_k_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """All-time leaderboard of the count topic: each word's largest count."""
    peaks = ranking.peak_per_word(tokens.drop_empty_words(decoded(spark, tables_dir)))
    return ranking.top_k(peaks, settings)


def periodic_leaderboard(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """One leaderboard per report interval of the counts received in it.

    Each interval starts afresh: a word's score is its largest count within
    the interval.  Late records belong to the interval of their timestamp.
    """
    counts = with_interval(tokens.drop_empty_words(decoded(spark, tables_dir)), settings)
    peaks = ranking.peak_per_word(counts, ["interval_start"])
    return ranking.top_k_per_group(peaks, ["interval_start"], settings)


def render_report(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Each interval's leaderboard as ``word ==> count`` text, plain and ranked."""
    boards = periodic_leaderboard(spark, tables_dir, settings)
    return ranking.render_reports(boards, ["interval_start"], ranked=True)


def interval_quota(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Records the bounded consumer queue admits, per report interval."""
    counts = with_interval(decoded(spark, tables_dir), settings)
    admitted = admit_with_reserve(counts, "interval_start", ARRIVAL, settings)
    return admitted.select(*RECORD, "interval_start", "word", "cnt")


def count_topic_leaderboard(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Consumer chain: decode, admit under the quota, drop the empty word,
    then rank each word's peak count per interval."""
    admitted = interval_quota(spark, tables_dir, settings)
    peaks = ranking.peak_per_word(tokens.drop_empty_words(admitted), ["interval_start"])
    return ranking.top_k_per_group(peaks, ["interval_start"], settings)


def running_max_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the largest count of its word seen so far.

    Records are ordered by (timestamp, partition, offset); the running
    maximum is a balanced scan, so the hot word is split across tasks.
    """
    counts = decoded(spark, tables_dir)
    scanned = running_aggregate(counts, ["word"], [*ARRIVAL, "topic"], "cnt", "max_cnt", op="max")
    return scanned.select(*RECORD, "word", "cnt", "max_cnt")


def latest_count_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table view of the count topic: each word's most recent count.

    The latest record per word wins (by timestamp, partition, offset); a null
    value deletes the word and a value of the wrong length gives no row.
    Picking the latest is a "first row per group" selection, evaluated with a
    per-task limit before the shuffle, so a hot word moves one row per task.
    """
    records = topics.distinct_records(read_table(spark, tables_dir, "count_records"), ["timestamp", "key", "value"])
    keyed = records.filter(F.col("key").isNotNull()).select(
        decode_utf8(F.col("key")).alias("word"),
        "timestamp",
        "partition",
        "offset",
        F.col("value").isNull().alias("deleted"),
        decode_count(F.col("value")).alias("cnt"),
    )
    newest = Window.partitionBy("word").orderBy(*[F.col(c).desc() for c in ARRIVAL])
    latest = keyed.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
    return latest.filter(~F.col("deleted") & F.col("cnt").isNotNull()).select("word", "cnt", "timestamp")
