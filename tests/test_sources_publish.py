import os

import pytest

from pyspark.sql import functions as F

from tests.tables import feed_rows, topic_frame, write_table
from wordtide.functions.codec import decode_count
from wordtide.plans import feed, files, publish
from wordtide.sources import files as file_source


def test_read_folder_whole_files(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"one\r\ntwo\rthree")
    (folder / "b.md").write_bytes(b"x\n\n")
    (folder / "c.txt").write_bytes(b"")
    (folder / "d.log").write_bytes("﻿café café café".encode("utf-8"))
    docs = file_source.documents(file_source.read_folder(spark, str(folder)))
    got = {os.path.basename(r.path): r.value for r in docs.collect()}
    assert got == {"a.txt": "one\ntwo\nthree\n", "b.md": "x\n\n", "d.log": "﻿café café café\n"}


def test_publish_trending_is_idempotent(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    publish.publish_trending(spark, tables, out)
    with pytest.raises(Exception):
        publish.publish_trending(spark, tables, out)
    publish.publish_trending(spark, tables, out, replace=True)
    board = spark.read.parquet(os.path.join(out, "leaderboard"))
    records = spark.read.parquet(os.path.join(out, "word-counts"))
    assert sorted(tuple(r) for r in board.collect()) == sorted(tuple(r) for r in feed.trending_keywords(spark, tables).collect())
    assert records.count() == feed.trending_window_counts(spark, tables).count()


def test_interval_leaderboards_rewrite_in_place(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    publish.publish_interval_leaderboards(spark, tables, out)
    publish.publish_interval_leaderboards(spark, tables, out, replace=True)
    written = spark.read.parquet(os.path.join(out, "interval_leaderboards"))
    want = feed.trending_keywords_per_interval(spark, tables)
    assert written.count() == want.count()
    assert written.filter(F.col("hour") != F.floor(F.unix_seconds("interval_start") / 3600)).count() == 0


def published_counts(spark, out):
    records = spark.read.parquet(os.path.join(out, "word-counts"))
    return sorted(tuple(r) for r in records.select(F.col("key").cast("string"), decode_count(F.col("value"))).collect())


def test_publish_counts_and_changelog(spark, tmp_path):
    rows = feed_rows([(0, 1, 1.0, "tide the wave tide"), (0, 2, 2.0, "wave"), (1, 1, 3.0, "tide"), (1, 1, 3.0, "tide")])
    tables = write_table(topic_frame(spark, rows), str(tmp_path), "feed_messages")
    publish.publish_cumulative(spark, tables, str(tmp_path / "totals"))
    assert published_counts(spark, str(tmp_path / "totals")) == [("tide", 3), ("wave", 2)]
    publish.publish_changelog(spark, tables, str(tmp_path / "changes"))
    assert published_counts(spark, str(tmp_path / "changes")) == [("tide", 1), ("tide", 2), ("tide", 3), ("wave", 1), ("wave", 2)]


def test_publish_documents_with_rejects(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    publish.publish_documents(spark, tables, str(tmp_path))
    records = spark.read.parquet(str(tmp_path / "docs-in"))
    want = files.publish_documents(spark, tables)
    assert records.filter("key IS NULL").exceptAll(want).count() == 0 and records.count() == want.count()
    rejected = spark.read.parquet(str(tmp_path / "rejected_files"))
    assert rejected.count() == files.unreadable_files(spark, tables).count()
