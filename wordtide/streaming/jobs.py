"""Streaming jobs over a folder of landed tables.

Each job reads its table as a file stream, runs until it has caught up
(``availableNow``), keeps its progress and state in a run folder below the
session's checkpoint folder, and returns a batch read of what it published.
Passing the same ``run_id`` again resumes a stopped run: finished files are
not read again and published batches are not repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.codec import decode_count
from wordtide.functions.text import decode_utf8
from wordtide.operators import tokens
from wordtide.operators.scan import running_aggregate
from wordtide.plans import files as file_jobs
from wordtide.session import read_table, run_folder
from wordtide.sources import files as file_source
from wordtide.sources import topics
from wordtide.streaming import leaderboards, trending, upsert
from wordtide.streaming.sources import for_each_batch, run_until_caught_up, table_stream
from wordtide.streaming.outputs import BatchTables

RECORD = topics.RECORD_KEY
COUNT_RECORDS = trending.COUNT_RECORDS
CHANGELOG = "topic string, partition int, offset bigint, pos int, word string, cnt bigint"


# ----------------------------------------------------------- keyword stream
def keyword_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: KeywordSettings = DEFAULTS,
    run_id: str | None = None,
    pattern: str | None = None,
    processing_time: bool = False,
    first_offsets: dict[int, int] | None = None,
) -> trending.TrendingStream:
    """Run the trending-keyword stream over ``feed_messages`` of ``tables_dir``.

    The table's files may land in any order, also between two runs with the same
    ``run_id``.  Pass ``first_offsets`` (see :func:`first_landed_offsets`) if nothing
    below the landed offsets is still to come: windows are then emitted as they close.
    """
    root = run_folder(spark, "keyword_stream", run_id)
    feed = table_stream(spark, tables_dir, "feed_messages", pattern)
    return trending.run(
        spark, feed, root, settings, processing_time=processing_time, ordered=processing_time, first_offsets=first_offsets
    )


def first_landed_offsets(spark: SparkSession, tables_dir: str) -> dict[int, int]:
    """The lowest offset of each partition of a feed that has landed from its beginning."""
    feed = read_table(spark, tables_dir, "feed_messages")
    # one row for each topic partition
    return {r.partition: r.first for r in feed.groupBy("partition").agg(F.min("offset").alias("first")).collect()}


def _landed_feed(spark: SparkSession, tables_dir: str, settings: KeywordSettings) -> trending.TrendingStream:
    return keyword_stream(spark, tables_dir, settings, first_offsets=first_landed_offsets(spark, tables_dir))


def trending_keywords_stream(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Leaderboard of the stream: peaks of closed, on-time window counts."""
    return _landed_feed(spark, tables_dir, settings).leaderboard()


def closed_window_counts(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Every window count the stream emitted, once, at close."""
    return _landed_feed(spark, tables_dir, settings).closed_windows()


def tap_metrics(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Per-window metrics recorded by the tap on the emitted pairs."""
    return _landed_feed(spark, tables_dir, settings).metrics()


def late_record_audit(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """The stream's side output of records late for some of their windows."""
    return _landed_feed(spark, tables_dir, settings).late_records()


def trending_keywords_live(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """The live service: windows follow the time records are read at."""
    return keyword_stream(spark, tables_dir, settings, processing_time=True).leaderboard()


def periodic_leaderboard_stream(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, run_id: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Per-interval leaderboards of the count topic, kept current by a stream."""
    root = run_folder(spark, "periodic_leaderboard_stream", run_id)
    records = table_stream(spark, tables_dir, "count_records", pattern)
    return leaderboards.run(spark, records, root, settings).leaderboards()


def latest_count_per_word_stream(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, pattern: str | None = None
) -> DataFrame:
    """The count topic upserted into a table keyed by word, deletes applied."""
    root = run_folder(spark, "latest_count_per_word_stream", run_id)
    records = table_stream(spark, tables_dir, "count_records", pattern)
    return upsert.upsert_latest_counts(spark, records, root).current()


# ----------------------------------------------------------- record streams
def stamp_processing_time(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Distinct feed records stamped with the time their batch was read."""
    root = run_folder(spark, "stamp_processing_time", run_id)
    feed = table_stream(spark, tables_dir, "feed_messages")
    stamped = feed.dropDuplicates(RECORD).select(
        *RECORD, F.current_timestamp().alias("ts"), decode_utf8(F.col("value")).alias("value")
    )
    out = os.path.join(root, "stamped")
    run_until_caught_up(stamped.writeStream.format("parquet").option("path", out), os.path.join(root, "_checkpoint"))
    return spark.read.schema(stamped.schema).parquet(out)


def _changes_to_final(tables: BatchTables, name: str, schema: str, key: str, value: str) -> DataFrame:
    """Final state of an update stream: the largest published value per key
    (published values never fall)."""
    return tables.all_batches(name, schema).groupBy(key).agg(F.max(value).alias(value))


def cumulative_keywords_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: KeywordSettings = DEFAULTS,
    run_id: str | None = None,
    publish_changes: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Cumulative keyword counts kept in checkpointed state; each batch
    lands the counts that changed as records of the count topic.

    ``publish_changes`` receives the records as well (columns ``key`` and
    ``value``), for example to send them to a broker.
    """
    root = run_folder(spark, "cumulative_keywords_stream", run_id)
    tables = BatchTables(spark, root)
    feed = table_stream(spark, tables_dir, "feed_messages")
    records = feed.dropDuplicates(RECORD).select(*RECORD, decode_utf8(F.col("value")).alias("value"))
    counts = (
        tokens.drop_stop_words(tokens.tokenize(records, keep=[]), settings)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )

    def publish(changed: DataFrame, batch_id: int) -> None:
        tables.write("published", topics.count_topic_records(changed), batch_id)
        if publish_changes is not None:
            publish_changes(tables.version("published", batch_id, COUNT_RECORDS))

    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(publish), os.path.join(root, "_checkpoint")
    )
    sent = tables.all_batches("published", COUNT_RECORDS)
    # a word's count never falls, so its last record has the largest one
    return sent.groupBy(decode_utf8(F.col("key")).alias("word")).agg(F.max(decode_count(F.col("value"))).alias("cnt"))


def running_max_count_stream(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    publish_changes: Callable[[DataFrame], None] | None = None,
    pattern: str | None = None,
    **options: str | int,
) -> DataFrame:
    """Largest count per word of the count topic, published when it rises."""
    root = run_folder(spark, "running_max_count_stream", run_id)
    tables = BatchTables(spark, root)
    records = table_stream(spark, tables_dir, "count_records", pattern, **options)
    valid = records.filter(topics.count_record_problem().isNull()).select(
        decode_utf8(F.col("key")).alias("word"), decode_count(F.col("value")).alias("cnt")
    )
    maxima = valid.groupBy("word").agg(F.max("cnt").alias("max_cnt"))

    def publish(touched: DataFrame, batch_id: int) -> None:
        # the stream hands over every word of the batch, risen or not
        earlier = tables.before("changes", batch_id, "word string, max_cnt bigint")
        earlier = earlier.groupBy("word").agg(F.max("max_cnt").alias("earlier"))
        risen = F.col("earlier").isNull() | (F.col("max_cnt") > F.col("earlier"))
        tables.write("changes", touched.join(earlier, "word", "left").filter(risen).drop("earlier"), batch_id)
        if publish_changes is not None:
            publish_changes(tables.version("changes", batch_id, "word string, max_cnt bigint"))

    run_until_caught_up(
        maxima.writeStream.outputMode("update").foreachBatch(publish), os.path.join(root, "_checkpoint")
    )
    return _changes_to_final(tables, "changes", "word string, max_cnt bigint", "word", "max_cnt")


def word_count_changelog_stream(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, pattern: str | None = None, **options: str | int
) -> DataFrame:
    """One row per occurrence with its word's count so far, batch by batch.

    Redelivered copies are dropped by the streaming de-duplication.  Every batch
    publishes how often it saw each word; the next batch starts its running
    counts with one row for each word that carries the sum of these, so a hot word is
    neither joined nor counted by a single task.
    """
    root = run_folder(spark, "word_count_changelog_stream", run_id)
    tables = BatchTables(spark, root)
    feed = table_stream(spark, tables_dir, "feed_messages", pattern, **options)
    records = feed.dropDuplicates(RECORD).select(
        *RECORD, F.col("timestamp").alias("ts"), decode_utf8(F.col("value")).alias("value")
    )

    def body(batch: DataFrame, batch_id: int) -> None:
        before = tables.all_batches("totals", "word string, cnt bigint", F.col("batch") < batch_id)
        carried = before.groupBy("word").agg(F.sum("cnt").alias("n"))
        occurrences = tokens.tokenize(batch).withColumn("n", F.lit(1).cast("bigint"))
        order = ["ts", *RECORD, "pos"]
        # nulls sort first, and so do the carried rows
        both = occurrences.unionByName(carried, allowMissingColumns=True)
        counted = running_aggregate(both, ["word"], order, "n", "cnt", op="sum").filter(F.col("pos").isNotNull())
        tables.write("changelog", counted.select(*RECORD, "pos", "word", "cnt"), batch_id)
        written = tables.version("changelog", batch_id, CHANGELOG)
        tables.write("totals", written.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    for_each_batch(records, body, root)
    return tables.all_batches("changelog", CHANGELOG)


# ----------------------------------------------------------- file streams
def _file_stream(spark: SparkSession, tables_dir: str, pattern: str | None) -> DataFrame:
    return table_stream(spark, tables_dir, "text_files", pattern)


def scan_text_files_stream(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Each newly seen file read whole; unreadable ones to the reject table."""
    root = run_folder(spark, "scan_text_files_stream", run_id)
    tables = BatchTables(spark, root)

    def body(batch: DataFrame, batch_id: int) -> None:
        tables.write("documents", file_source.documents(batch), batch_id)
        tables.write("rejects", file_source.unreadable(batch), batch_id)

    for_each_batch(_file_stream(spark, tables_dir, pattern), body, root)
    return tables.all_batches("documents", "path string, value string")


def document_keywords_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: KeywordSettings = DEFAULTS,
    run_id: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Keywords of each file as it arrives, written once per file."""
    root = run_folder(spark, "document_keywords_stream", run_id)
    tables = BatchTables(spark, root)

    def body(batch: DataFrame, batch_id: int) -> None:
        tables.write("keywords", file_jobs.keywords_of_files(batch, settings), batch_id)
        tables.write("rejects", file_source.unreadable(batch), batch_id)

    for_each_batch(_file_stream(spark, tables_dir, pattern), body, root)
    return tables.all_batches("keywords", "path string, rank bigint, word string, cnt bigint")


def keyword_request_replies_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: KeywordSettings = DEFAULTS,
    run_id: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Requests answered as they arrive, each exactly once.

    The per-file answers are computed once, as a batch table, and each
    request batch is joined to them (a stream-static join); the file sink's
    log makes every reply appear exactly once across restarts.
    """
    root = run_folder(spark, "keyword_request_replies_stream", run_id)
    answers_path = os.path.join(root, "answers")
    file_jobs.file_answers(read_table(spark, tables_dir, "text_files"), settings).write.mode(
        "overwrite"
    ).parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    requests = table_stream(spark, tables_dir, "keyword_requests", pattern)
    replies = file_jobs.reply(requests, answers)
    out = os.path.join(root, "replies")
    run_until_caught_up(replies.writeStream.format("parquet").option("path", out), os.path.join(root, "_checkpoint"))
    return spark.read.schema(replies.schema).parquet(out)
