"""Approximate and pane-based variants of the keyword leaderboards.

``approx_cumulative_top_words`` keeps a bounded summary per task instead of a
counter per distinct word, so its shuffle is one summary per task whatever the
vocabulary.  With 10,000 tracked words a count is off by less than ``0.0005 N``
(``N`` = words counted).

``approx_trending_keywords`` uses the pane method of
:func:`~wordtide.operators.windows.peak_window_counts`, the same one the
exact leaderboard uses; its result is exact, so its error bound is met
trivially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.operators import ranking, tokens, windows
from wordtide.plans.feed import feed_tokens

TOP_WORDS = 100
TRACKED_WORDS = 10_000


def approx_cumulative_top_words(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS
) -> DataFrame:
    """Approximate top 100 non-stop words by cumulative count."""
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    top = occurrences.agg(F.expr(f"approx_top_k(word, {TOP_WORDS}, {TRACKED_WORDS})").alias("top"))
    estimates = top.select(F.explode("top").alias("x")).select(F.col("x.item").alias("word"), F.col("x.count").alias("cnt"))
    return ranking.top_k(estimates, KeywordSettings(top_k=TOP_WORDS))


def approx_trending_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Top trending keywords from per-second panes (see the module notes)."""
    occurrences = tokens.drop_stop_words(feed_tokens(spark, tables_dir), settings)
    return ranking.top_k(windows.peak_window_counts(occurrences, settings), settings)
