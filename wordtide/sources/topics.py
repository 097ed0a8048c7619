"""Topic records: the input text topic and the word-count topic.

Records have the columns of a topic read (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  They come
either from a broker (``format("kafka")``, when the connector is on the class
path) or from a landed copy of a topic stored as a table.  A landed copy may
hold a record more than once (redelivery); ``(topic, partition, offset)``
identifies a record and its copies are identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.codec import decode_count, encode_count, encode_word
from wordtide.functions.text import decode_utf8
from wordtide.session import text_partitions

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: redelivered copies collapse into one.

    Copies are identical rows, so a ``distinct`` over the needed columns
    (which always include the record key) removes them.  The records are
    hash-partitioned on the record key first: that one shuffle serves the
    de-duplication, spreads a hot topic partition evenly before the heavy
    text work, and leaves the rows clustered by record for any later
    per-message aggregation, which then needs no shuffle of its own.  The
    number of partitions follows the size of the input
    (:func:`~wordtide.session.text_partitions`), so the memory of a task doesn't.
    """
    cols = list(dict.fromkeys(RECORD_KEY + (columns or [c for c in records.columns])))
    return records.select(*cols).repartition(text_partitions(records), *RECORD_KEY).distinct()


def decoded_messages(feed: DataFrame, with_key: bool = True) -> DataFrame:
    """Distinct input-topic records with key and value decoded as text.

    Columns: topic, partition, offset, ts, key (unless ``with_key`` is
    false: jobs that only read the text leave the key out of the scan and
    the shuffle), value.
    """
    columns = ["timestamp", "key", "value"] if with_key else ["timestamp", "value"]
    decoded = [decode_utf8(F.col("key")).alias("key")] if with_key else []
    return distinct_records(feed, columns).select(
        *RECORD_KEY,
        F.col("timestamp").alias("ts"),
        *decoded,
        decode_utf8(F.col("value")).alias("value"),
    )


def count_record_problem() -> Column:
    """Why a count record cannot be decoded as (word, count), or null."""
    return (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.octet_length("value") != 8, F.lit("bad_length"))
    )


def decoded_counts(count_topic: DataFrame) -> DataFrame:
    """Distinct, decodable count records as (word, cnt).

    Columns: topic, partition, offset, timestamp, word, cnt.  Records with a
    null key or a value that is not exactly 8 bytes are left out; see
    :func:`rejected_counts`.
    """
    records = distinct_records(count_topic, ["timestamp", "key", "value"])
    return records.filter(count_record_problem().isNull()).select(
        *RECORD_KEY,
        "timestamp",
        decode_utf8(F.col("key")).alias("word"),
        decode_count(F.col("value")).alias("cnt"),
    )


def rejected_counts(count_topic: DataFrame) -> DataFrame:
    """Distinct count records that cannot be decoded, with the reason.

    The reason is computed before de-duplication, so only the record key and
    a short string travel through the shuffle.
    """
    return (
        count_topic.select(*RECORD_KEY, count_record_problem().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def feed_problems(feed: DataFrame) -> DataFrame:
    """Input-topic records with no usable text or delivered more than once.

    One row per record with a problem; ``copies`` counts its identical rows.
    The value checks run before grouping, so the text never enters the
    shuffle: only the record key and three flags do.
    """
    flags = feed.select(
        *RECORD_KEY,
        F.col("value").isNull().alias("is_null"),
        (F.octet_length("value") == 0).alias("is_empty"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("is_valid"),
    )
    per_record = flags.groupBy(*RECORD_KEY, "is_null", "is_empty", "is_valid").agg(
        F.count(F.lit(1)).alias("copies")
    )
    reason = (
        F.when(F.col("is_null"), F.lit("null_value"))
        .when(F.col("is_empty"), F.lit("empty_value"))
        .when(~F.col("is_valid"), F.lit("invalid_utf8"))
        .when(F.col("copies") > 1, F.lit("redelivered"))
    )
    return (
        per_record.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "copies")
    )


def count_topic_records(counts: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Encode (word, cnt) rows as count-topic records: UTF-8 key, 8-byte value."""
    return counts.select(
        encode_word(F.col(word)).alias("key"),
        encode_count(F.col(cnt)).alias("value"),
    )


def text_topic_records(documents: DataFrame, value: str = "value") -> DataFrame:
    """Encode documents as keyless input-topic records (UTF-8 value)."""
    return documents.select(
        F.lit(None).cast("binary").alias("key"),
        encode_word(F.col(value)).alias("value"),
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read a topic from a broker with its fixed schema.

    Needs the Kafka connector on the class path.  ``starting_offsets`` is
    "earliest", "latest" or a JSON map of per-partition offsets.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to a topic in one batch (at-least-once)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
