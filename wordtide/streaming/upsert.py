"""Tables keyed by word, kept current by streams.

The latest or cumulative value of each word lies in the state of the streaming
query; every batch writes the rows that it changed.  The table is the newest
row of each word.  Records already applied are remembered in the query's
state too, so an increment that arrives again, or a redelivered record in a
later one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.codec import decode_count
from wordtide.functions.text import decode_utf8
from wordtide.operators import tokens
from wordtide.sources import topics
from wordtide.streaming.sources import run_until_caught_up
from wordtide.streaming.outputs import BatchTables

TABLE = "word string, cnt bigint"
PLACE = "timestamp timestamp, partition int, offset bigint"
LATEST = f"word string, latest struct<{PLACE}, cnt bigint>"


def _keep(changes: DataFrame, tables: BatchTables, name: str) -> None:
    """Write the changed rows of every batch as output table ``name``."""
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: tables.write(name, rows, batch_id))
    run_until_caught_up(writer, tables.path("_checkpoint"))


class WordCountTable:
    """Occurrences of every word over all increments merged so far."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = BatchTables(spark, root)

    def merge(self, increments: DataFrame) -> None:
        """Merge the increments of a stream of topic records, each batch on top of the ones before."""
        messages = increments.dropDuplicates(topics.RECORD_KEY).select(
            *topics.RECORD_KEY, decode_utf8(F.col("value")).alias("value")
        )
        counts = tokens.tokenize(messages, keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        _keep(counts, self.tables, "table")

    def current(self) -> DataFrame:
        # a word's count never falls, so the newest row has the largest one
        return self.tables.all_batches("table", TABLE).groupBy("word").agg(F.max("cnt").alias("cnt"))


class LatestCountTable:
    """The count topic as a table: each word's most recent count.

    The newest record of a word is the one with the largest timestamp, partition and
    offset.  A null value is a delete; the word stays in the state, so an older
    record arriving later cannot bring it back, and readers skip it.  A
    value of the wrong length cannot be read: when it is the newest record
    the word shows no count, like a delete.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = BatchTables(spark, root)

    def merge(self, count_topic: DataFrame) -> None:
        """Apply a stream of count records."""
        newest = F.struct("timestamp", "partition", "offset", decode_count(F.col("value")).alias("cnt"))
        keyed = count_topic.filter(F.col("key").isNotNull()).select(decode_utf8(F.col("key")).alias("word"), newest.alias("latest"))
        _keep(keyed.groupBy("word").agg(F.max("latest").alias("latest")), self.tables, "latest")

    def current(self) -> DataFrame:
        latest = self.tables.all_batches("latest", LATEST).groupBy("word").agg(F.max("latest").alias("latest"))
        return latest.filter("latest.cnt is not null").select("word", "latest.cnt", "latest.timestamp")


def upsert_latest_counts(spark: SparkSession, count_topic: DataFrame, run_root: str) -> LatestCountTable:
    """Keep the latest-count table of a count-topic stream."""
    table = LatestCountTable(spark, run_root)
    table.merge(count_topic)
    return table


def merge_increments(spark: SparkSession, increments: DataFrame, run_root: str) -> WordCountTable:
    """Merge every increment of the ``increments`` stream."""
    table = WordCountTable(spark, run_root)
    table.merge(increments)
    return table
