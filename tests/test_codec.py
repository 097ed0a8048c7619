from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtide.functions.codec import decode_count, encode_count


def test_known_values(spark):
    df = spark.createDataFrame([(0,), (3,), (258,), (2**63 - 1,)], "cnt bigint")
    rows = df.select(F.hex(encode_count(F.col("cnt"))).alias("h")).collect()
    assert [r.h for r in rows] == ["0000000000000000", "0000000000000003", "0000000000000102", "7FFFFFFFFFFFFFFF"]


def test_wrong_length_decodes_to_null(spark):
    df = spark.createDataFrame([(bytes(4),), (b"",), (None,)], "v binary")
    assert [r.c for r in df.select(decode_count(F.col("v")).alias("c")).collect()] == [None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=50))
def test_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "cnt bigint")
    back = df.select("cnt", decode_count(encode_count(F.col("cnt"))).alias("back")).collect()
    assert all(r.cnt == r.back for r in back)
    raw = df.select(encode_count(F.col("cnt")).alias("v")).collect()
    assert [int.from_bytes(r.v, "big", signed=True) for r in raw] == values
