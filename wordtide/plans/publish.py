"""Publishing: write job results to tables and topics, idempotently.

Writing to an output that already exists fails unless the caller passes
``replace=True``; then the table is replaced as a whole, or, for
leaderboards kept per report interval, partition by partition (dynamic
partition overwrite), so rewriting an interval replaces its leaderboard and
never duplicates it.
Records for a topic go to the broker when one is named, else to a table of
``key``/``value`` records that a loader can ship later.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.operators import ranking
from wordtide.plans import counts, feed, files
from wordtide.sources import topics


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write a table; an existing one is replaced only with ``replace`` (with
    ``partition_by``, only the partitions written are replaced)."""
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def publish_records(
    records: DataFrame, out: str, topic: str, brokers: str | None = None, replace: bool = False
) -> None:
    """Send (key, value) records to ``topic``, or land them under ``out``."""
    if brokers:
        topics.write_topic(records, brokers, topic)
    else:
        write_table(records, os.path.join(out, topic), replace=replace)


def publish_trending(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    settings: KeywordSettings = DEFAULTS,
    brokers: str | None = None,
    count_topic: str = "word-counts",
    replace: bool = False,
) -> None:
    """The batch flagship with its outputs: every kept (window, word, cnt) to
    the count topic, then the ranked leaderboard table.

    The kept counts are written once and read back, so the leaderboard does
    not recompute the windowed count.
    """
    kept_path = os.path.join(out, "window_counts")
    write_table(feed.kept_window_counts(spark, tables_dir, settings), kept_path, replace=replace)
    kept = spark.read.parquet(kept_path)
    publish_records(topics.count_topic_records(kept), out, count_topic, brokers, replace)
    board = ranking.top_k(ranking.peak_per_word(kept), settings)
    write_table(board, os.path.join(out, "leaderboard"), replace=replace)


def publish_cumulative(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    settings: KeywordSettings = DEFAULTS,
    brokers: str | None = None,
    count_topic: str = "word-counts",
    replace: bool = False,
) -> None:
    """Cumulative keyword counts published as count-topic records."""
    publish_records(topics.count_topic_records(feed.cumulative_keywords(spark, tables_dir, settings)),
                    out, count_topic, brokers, replace)


def publish_changelog(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    settings: KeywordSettings = DEFAULTS,
    brokers: str | None = None,
    count_topic: str = "word-counts",
    replace: bool = False,
) -> None:
    """The count changelog as count-topic records: one (word, count so far)
    for every occurrence of a keyword."""
    publish_records(topics.count_topic_records(feed.cumulative_keywords_changelog(spark, tables_dir, settings)),
                    out, count_topic, brokers, replace)


def epoch_hour(time: Column) -> Column:
    """Hours since the epoch.

    Names the partitions of leaderboards: the text of a local hour would
    stand for two hours when clocks go back.
    """
    return F.floor(F.unix_seconds(time) / 3600)


def write_leaderboards(boards: DataFrame, path: str, replace: bool = False) -> None:
    """Per-interval leaderboards partitioned by hour: with ``replace``,
    rewriting an hour replaces its intervals' leaderboards, never duplicates
    them."""
    hourly = boards.withColumn("hour", epoch_hour(F.col("interval_start")))
    write_table(hourly, path, ["hour"], replace)


def publish_interval_leaderboards(
    spark: SparkSession, tables_dir: str, out: str, settings: KeywordSettings = DEFAULTS,
    replace: bool = False,
) -> None:
    """The trending chain's leaderboard per report interval."""
    write_leaderboards(feed.trending_keywords_per_interval(spark, tables_dir, settings),
                       os.path.join(out, "interval_leaderboards"), replace)


def publish_count_topic_leaderboards(
    spark: SparkSession, tables_dir: str, out: str, settings: KeywordSettings = DEFAULTS,
    replace: bool = False,
) -> None:
    """The consumer's leaderboards per interval, and the records it could
    not decode in a quarantine table."""
    write_leaderboards(counts.count_topic_leaderboard(spark, tables_dir, settings),
                       os.path.join(out, "count_topic_leaderboards"), replace)
    write_table(counts.quarantine_count_records(spark, tables_dir), os.path.join(out, "quarantine"), replace=replace)


def publish_documents(
    spark: SparkSession, tables_dir: str, out: str, brokers: str | None = None, input_topic: str = "docs-in",
    replace: bool = False,
) -> None:
    """Bulk load: every readable file as one keyless record on the input
    topic; unreadable files listed in a reject table."""
    publish_records(files.publish_documents(spark, tables_dir), out, input_topic, brokers, replace)
    write_table(files.unreadable_files(spark, tables_dir), os.path.join(out, "rejected_files"), replace=replace)
