"""Runs of words that may be key phrases."""

from pyspark.sql import functions as F

from wordtide.plans.usage import _phrases


def test_phrases_are_short_texts_without_outer_stop_words(spark):
    text = spark.createDataFrame([(["the", "tide", "of", "words"],), (["tide"],)], "text array<string>")
    found = text.select(_phrases(F.col("text"), 3, ["the", "of"]).alias("p")).collect()
    assert [r.p for r in found] == [["tide of words"], []]
