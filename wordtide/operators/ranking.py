"""Peaks, rankings, leaderboards and text reports.

Ranking order everywhere: count descending, then word ascending by code
point (Spark compares strings by their UTF-8 bytes, which is code-point
order), numbered 1, 2, 3 without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import ordered_concat, report_line
from wordtide.operators.scan import global_row_number

def rank_order() -> list:
    """Count descending, then word ascending."""
    return [F.col("cnt").desc(), F.col("word").asc()]


def peak_per_word(counts: DataFrame, groups: list[str] | None = None, with_windows: bool = False) -> DataFrame:
    """Collapse a word's counts to the largest one (never the sum).

    With ``with_windows`` also count the rows that reach the peak.  A partial
    ``max`` runs before the shuffle, so a hot word costs one row per task.
    """
    keys = [*(groups or []), "word"]
    if not with_windows:
        return counts.groupBy(*keys).agg(F.max("cnt").alias("cnt"))
    # rows per distinct count first (pre-aggregated before the shuffle), then
    # per word the largest count and the rows at that count; both buffers are
    # fixed-width longs, so this stays a hash aggregate
    per_count = counts.groupBy(*keys, "cnt").agg(F.count(F.lit(1)).alias("windows"))
    return per_count.groupBy(*keys).agg(
        F.max("cnt").alias("cnt"), F.max_by("windows", "cnt").alias("windows")
    )


def rank_all(peaks: DataFrame) -> DataFrame:
    """Number every word by count descending, then word; no limit.

    The numbering is a distributed scan over range-sorted segments, so no
    single task holds the whole vocabulary.
    """
    return global_row_number(peaks, rank_order(), "rank").select("rank", "word", "cnt")


def top_k(peaks: DataFrame, settings: KeywordSettings = DEFAULTS, extra: list[str] | None = None) -> DataFrame:
    """The ``top_k`` words by count, ranked.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task; numbering runs on those ``k`` rows only.
    """
    best = peaks.orderBy(*rank_order()).limit(settings.top_k)
    return best.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("bigint").alias("rank"),
        "word",
        "cnt",
        *(extra or []),
    )


def top_k_per_group(
    peaks: DataFrame, groups: list[str], settings: KeywordSettings = DEFAULTS, extra: list[str] | None = None
) -> DataFrame:
    """Rank words within each group and keep ranks 1..top_k.

    The ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the shuffle, so even a hot group moves at most ``k`` rows per task.
    """
    ranked = peaks.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*rank_order())).cast("bigint")
    ).filter(F.col("rank") <= settings.top_k)
    return ranked.select(*groups, "rank", "word", "cnt", *(extra or []))


def render_reports(leaderboards: DataFrame, groups: list[str], ranked: bool = False) -> DataFrame:
    """One ``word ==> count`` report per group, lines in rank order.

    With ``ranked`` also a ``ranked`` column whose lines carry the rank and a
    space in front.  Groups are leaderboards, so each holds at most top-k rows.
    """
    line = report_line(F.col("word"), F.col("cnt"))
    aggs = [ordered_concat(F.col("rank"), line).alias("report")]
    if ranked:
        aggs.append(
            ordered_concat(F.col("rank"), F.concat(F.col("rank").cast("string"), F.lit(" "), line)).alias("ranked")
        )
    return leaderboards.groupBy(*groups).agg(*aggs)
