"""Physical plan shapes that the jobs rely on to scale."""

import os

import pytest

from wordtide.plans import counts, feed, late


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_flagship_scan_reads_only_what_it_needs(spark, tables, plan):
    text = plan(feed.trending_keywords(spark, tables))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("timestampType" not in line and "key:" not in line for line in read)
    assert "partial_count" in text


def test_per_message_keywords_reuse_the_dedup_partitioning(spark, tables, plan):
    text = plan(feed.message_keywords(spark, tables))
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_stream_time_join_never_broadcasts_texts(spark, tables, plan):
    text = plan(late.late_data_grace(spark, tables))
    assert "ShuffledHashJoin" in text


def test_latest_count_limits_per_task(spark, tables, plan):
    text = plan(counts.latest_count_per_word(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text
