"""How records are dealt out to tasks."""

import os

from tests.tables import feed_rows, topic_frame
from wordtide import session
from wordtide.sources import topics


def test_records_are_dealt_out_by_size_of_input(spark, tmp_path):
    folder = str(tmp_path / "feed")
    topic_frame(spark, feed_rows([(0, i, i, "some words") for i in range(40)])).repartition(4).write.parquet(folder)
    feed = spark.read.parquet(folder)
    assert topics.distinct_records(feed).rdd.getNumPartitions() == 16 * feed.rdd.getNumPartitions()


def test_tasks_of_a_large_table_stay_small(spark, tmp_path, monkeypatch):
    """Spark reads more of a large table with each task; the tasks that count its words take no more."""
    folder = str(tmp_path / "feed")
    topic_frame(spark, feed_rows([(0, i, i, f"some words {i}") for i in range(400)])).repartition(1).write.parquet(folder)
    feed = spark.read.parquet(folder)
    size = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))
    monkeypatch.setattr(session, "TEXT_BYTES", size // 100)
    assert topics.distinct_records(feed).rdd.getNumPartitions() >= 100
