"""Small hand-made tables in the layout of the landed topics and files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.topics import TOPIC_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def feed_rows(messages: list[tuple]) -> list[tuple]:
    """(partition, offset, seconds, text or bytes or None) -> topic rows."""
    rows = []
    for partition, offset, seconds, text in messages:
        value = text.encode("utf-8") if isinstance(text, str) else text
        rows.append((None, value, "docs-in", partition, offset, at(seconds), 0))
    return rows


def topic_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def count_rows(records: list[tuple]) -> list[tuple]:
    """(partition, offset, seconds, word or None, count or raw bytes) -> rows."""
    rows = []
    for partition, offset, seconds, word, cnt in records:
        key = None if word is None else word.encode("utf-8")
        value = cnt if cnt is None or isinstance(cnt, bytes) else int(cnt).to_bytes(8, "big", signed=True)
        rows.append((key, value, "word-counts", partition, offset, at(seconds), 0))
    return rows
