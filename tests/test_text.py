import pytest
from pyspark.sql import functions as F

from wordtide.functions.text import normalize, tokens_keep_empty, words

NORMALIZED = [
    ("Hello, World!", "hello world"),
    ("end\nStart", "endstart"),
    ("end\n Start", "end start"),
    ("a\tb", "ab"),
    ("don't re-use", "dont reuse"),
    ("café 42 x9y", "caf  xy"),
    (" lead", " lead"),
    ("trail  ", "trail  "),
    ("", ""),
    ("123", ""),
    ("1 2", " "),
    (None, None),
]

KEEP_EMPTY = [
    ("Hello, World!", ["hello", "world"]),
    ("end\nStart", ["endstart"]),
    (" lead", ["", "lead"]),
    ("trail  ", ["trail"]),
    ("", [""]),
    ("123", [""]),
    ("1 2", []),
]


def test_normalize(spark):
    df = spark.createDataFrame(NORMALIZED, "value string, want string")
    got = df.select(normalize(F.col("value")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_normalize_is_idempotent_and_ascii(spark):
    df = spark.createDataFrame([(v,) for v, _ in NORMALIZED if v is not None], "value string")
    once = df.select(normalize(F.col("value")).alias("n"))
    twice = once.select("n", normalize(F.col("n")).alias("nn")).collect()
    assert all(r.n == r.nn for r in twice)
    assert all(set(r.n) <= set("abcdefghijklmnopqrstuvwxyz ") for r in twice)


def test_words_drop_empty_pieces(spark):
    df = spark.createDataFrame([(v,) for v, _ in KEEP_EMPTY], "value string")
    got = [r.w for r in df.select(words(normalize(F.col("value"))).alias("w")).collect()]
    assert got == [["hello", "world"], ["endstart"], ["lead"], ["trail"], [], [], []]


@pytest.mark.parametrize("value,want", KEEP_EMPTY)
def test_tokens_keep_empty(spark, value, want):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(tokens_keep_empty(normalize(F.col("value"))).alias("t")).first().t == want
