"""Jobs that explain the leaderboards, files and requests.

- ``leaderboard_movers``: keywords that entered or left the leaderboard;
- ``surging_keywords``: words used more than their earlier share predicts;
- ``trending_keyword_sources``: the messages behind each trending keyword;
- ``distinctive_file_keywords``: what sets a file apart from the others;
- ``keyword_request_latency``: how long a request waited for its file;
- ``late_count_corrections``: published counts that late records made too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import normalize, words
from wordtide.operators import ranking, tokens, windows
from wordtide.operators.scan import running_aggregate
from wordtide.plans import feed, late, publish
from wordtide.session import ensure_checkpoint_dir, read_table, run_folder
from wordtide.sources import topics

DAY = 86_400


def _next_interval(intervals: DataFrame) -> DataFrame:
    """Each ``interval_start`` with that of the next row in time (``following``).

    Neighbours are found within days; only the first interval of each day,
    one row per day, is ordered globally.
    """
    dated = intervals.withColumn("day", F.floor(F.unix_seconds("interval_start") / DAY))
    days = dated.groupBy("day").agg(F.min("interval_start").alias("first"))
    days = days.select("day", F.lead("first").over(Window.orderBy("day")).alias("next_day"))
    within = F.lead("interval_start").over(Window.partitionBy("day").orderBy("interval_start"))
    return dated.withColumn("within", within).join(days, "day").select(
        "interval_start", F.coalesce("within", "next_day").alias("following")
    )


def leaderboard_movers(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Keywords that entered or left the interval leaderboard since the previous one.

    Every leaderboard row marks its word in its own interval and in the next
    one that has a leaderboard; a word marked once in an interval has moved.
    """
    ensure_checkpoint_dir(spark)
    boards = feed.trending_keywords_per_interval(spark, tables_dir, settings).checkpoint()
    linked = boards.join(_next_interval(boards.select("interval_start").distinct()), "interval_start")
    marks = F.array(
        F.struct("interval_start", F.lit("entered").alias("change")),
        F.struct(F.col("following").alias("interval_start"), F.lit("left").alias("change")),
    )
    marked = linked.select(F.explode(marks).alias("at"), "word", "cnt").select("at.*", "word", "cnt")
    return (
        marked.filter(F.col("interval_start").isNotNull())
        .groupBy("interval_start", "word")
        .agg(F.count(F.lit(1)).alias("marks"), F.min("change").alias("change"), F.min("cnt").alias("cnt"))
        .filter(F.col("marks") == 1)
        .select("interval_start", "word", "change", "cnt")
    )


def surging_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Words that an interval uses more often than all earlier text predicts.

    ``expected`` is the interval's number of words times the word's share of
    all earlier intervals.  Products of counts are compared as exact decimals.
    """
    ensure_checkpoint_dir(spark)
    counts = windows.tumbling_counts(feed.feed_tokens(spark, tables_dir), settings)
    counts = counts.select(F.col("window_start").alias("interval_start"), "word", "cnt").checkpoint()
    sizes = counts.groupBy("interval_start").agg(F.sum("cnt").alias("n"))
    sizes = running_aggregate(sizes, [], ["interval_start"], "n", "m", inclusive=False)
    seen = running_aggregate(counts, ["word"], ["interval_start"], "cnt", "earlier", inclusive=False)
    candidates = tokens.drop_stop_words(windows.min_count_filter(seen, settings), settings)
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("cnt", "m", "earlier", "n")}
    surplus = exact["cnt"] * exact["m"] - exact["earlier"] * exact["n"]
    surging = candidates.join(sizes.filter("m > 0"), "interval_start").withColumn("surplus", surplus).filter("surplus > 0")
    # all words of an interval share the divisor m, so the surplus orders them
    order = Window.partitionBy("interval_start").orderBy(F.desc("surplus"), "word")
    ranked = surging.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= settings.top_k)
    expected = (exact["earlier"] * exact["n"]).cast("double") / F.col("m")
    return ranked.select("interval_start", "rank", "word", "cnt", expected.alias("expected"))


def trending_keyword_sources(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """The messages in the earliest peak window of every trending keyword."""
    kept = feed.kept_window_counts(spark, tables_dir, settings)
    peaks = kept.groupBy("word").agg(
        F.max("cnt").alias("cnt"), F.min_by("window_start", F.struct(-F.col("cnt"), "window_start")).alias("window_start")
    )
    # at most top_k rows
    board = F.broadcast(ranking.top_k(peaks, settings, extra=["window_start"]).drop("cnt"))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(settings.window_size))
    traced = feed.feed_tokens(spark, tables_dir).join(board, "word")
    inside = traced.filter((F.col("ts") >= F.col("window_start")) & (F.col("ts") < end))
    return inside.groupBy("rank", "word", "window_start", *topics.RECORD_KEY).agg(F.count(F.lit(1)).alias("occurrences"))


def distinctive_file_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Every file's keywords, weighted by how few files use them.

    The score is the count in the file times ln(files / files with the word).
    """
    files = read_table(spark, tables_dir, "text_files").filter(F.col("content").isNotNull())
    occurrences = files.select("path", F.explode(words(normalize(F.col("content")))).alias("word"))
    counts = tokens.drop_stop_words(occurrences, settings).groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = files.select(F.count(F.lit(1))).scalar()
    scored = windows.min_count_filter(counts, settings).join(spread, "word").withColumn("score", F.col("cnt") * F.log(total / F.col("files")))
    order = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return scored.select("path", F.row_number().over(order).cast("bigint").alias("rank"), "word", "cnt", "files", "score")


def request_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every request and its wait for the file, with the time it was received."""
    files = read_table(spark, tables_dir, "text_files").select("path", F.col("content").isNull().alias("unreadable"))
    first = read_table(spark, tables_dir, "file_arrivals").groupBy("path").agg(F.min("arrived_at").alias("available_at"))
    known = files.join(first, "path", "left").withColumnRenamed("path", "file_name")
    asked = read_table(spark, tables_dir, "keyword_requests").join(known, "file_name", "left")
    status = F.when(F.col("unreadable").isNull(), "missing").when(F.col("unreadable"), "unreadable").otherwise("ok")
    wait = F.floor((F.unix_micros("available_at") - F.unix_micros("received_at")) / 1000)
    wait = F.when((status == "ok") & F.col("available_at").isNotNull(), F.greatest(wait, F.lit(0).cast("bigint")))
    return asked.select("request_id", "received_at", status.alias("status"), wait.alias("wait_ms"))


def keyword_request_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milliseconds from each request to the first arrival of its file; 0 if it was there.

    The wait is null where the request fails or no arrival of the file is logged.
    """
    return request_waits(spark, tables_dir).drop("received_at")


def late_count_corrections(
    spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, out: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Closed windows' counts that late records make higher than published.

    Full and published counts come from one pass over the texts.  The corrected counts go
    to the count topic of ``brokers``, or are landed as its records below ``out`` (by
    default a new run folder).
    """
    out = out or run_folder(spark, "late_count_corrections")
    # a count below the minimum was never published
    published = F.when(F.col("on_time_cnt") >= settings.min_count, F.col("on_time_cnt"))
    compared = late.emitted_pairs(spark, tables_dir, settings, with_late=True).withColumn("published_cnt", published)
    differing = compared.filter(~F.col("cnt").eqNullSafe(F.col("published_cnt")))
    publish.write_table(differing.select("window_start", "word", "published_cnt", "cnt", "window_end"), f"{out}/corrections")
    corrections = spark.read.parquet(f"{out}/corrections")
    publish.publish_records(topics.count_topic_records(corrections), out, "word-counts", brokers)
    return corrections.drop("window_end")
