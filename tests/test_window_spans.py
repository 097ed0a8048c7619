"""Counts of words that lie in several windows."""

from pyspark.sql import functions as F

from tests.compare import plan_of
from tests.tables import at
from wordtide.operators.windows import window_counts


def test_words_are_shuffled_before_they_are_put_into_windows(spark, capsys):
    rows = [("docs-in", 0, 1, at(63.5), "tide"), ("docs-in", 0, 1, at(63.5), "tide"), ("docs-in", 0, 2, at(65), "tide")]
    tokens = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, word string")
    counts = window_counts(tokens)
    found = {(r.s, r.cnt) for r in counts.select(F.unix_seconds("window_start").alias("s"), "cnt").collect()}
    assert found == {(60, 2), (61, 2), (62, 3), (63, 3), (64, 1), (65, 1)}
    plan = plan_of(counts, capsys)
    assert plan.index("explode(sequence(first") < plan.index("hashpartitioning(stretch")
