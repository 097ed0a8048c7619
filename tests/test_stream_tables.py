"""How the keyword stream sums and stores its window counts."""

import os

from pyspark.sql import functions as F

from tests.compare import plan_of
from tests.tables import at, feed_rows, topic_frame, write_table
from wordtide.streaming.jobs import keyword_stream
from wordtide.streaming.trending import COUNTS, TrendingStream


def test_counts_of_one_batch_are_not_summed_again(spark, tmp_path, capsys):
    job = TrendingStream(spark, str(tmp_path))
    counts = spark.createDataFrame([(at(0), at(4), "tide", 3)], COUNTS)
    job.tables.write("counts", counts, 0)
    one = job._window_counts(F.col("batch") <= 0, None)
    assert "Exchange" not in plan_of(one, capsys)
    job.tables.write("counts", counts, 1)
    assert [r.cnt for r in job._window_counts(F.col("batch") <= 1, None).collect()] == [6]
    assert [r.cnt for r in job._window_counts(F.col("batch") <= 0, None).collect()] == [3]


def test_stream_tables_are_packed_well(spark, tmp_path):
    job = TrendingStream(spark, str(tmp_path))
    job.tables.write("counts", spark.createDataFrame([(at(0), at(4), "tide", 3)], COUNTS), 0)
    assert any(f.endswith(".zstd.parquet") or ".zstd." in f for f in os.listdir(job.tables.path("counts", 0)))


def test_records_behind_a_gap_are_added_to_earlier_counts_at_once(spark, tmp_path):
    """The counts of all batches are not moved a second time to sum them."""
    rows = feed_rows([(0, 0, 10, "tide tide"), (0, 5, 10.5, "tide wave"), (0, 6, 30, "end")])
    folder = write_table(topic_frame(spark, rows), str(tmp_path), "feed_messages")
    job = keyword_stream(spark, folder, first_offsets={0: 0})
    found = {(r.s, r.word): r.cnt for r in job.closed_windows().select(F.unix_seconds("window_start").alias("s"), "word", "cnt").collect()}
    assert found == {(s, word): cnt for s in range(7, 11) for word, cnt in [("tide", 3), ("wave", 1)]}
    assert job.tables.last_batch("counts") == 0
