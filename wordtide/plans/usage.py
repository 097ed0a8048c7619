"""Jobs about who uses which words, and how the service answers.

- ``keyword_reach``: how many different producers use a word;
- ``session_keywords``: keywords of what a producer sends in quick succession;
- ``key_phrases``: words that follow each other more often than chance predicts;
- ``request_wait_report``: number, failures and waits of keyword requests;
- ``missing_file_suggestions``: files with nearly the name that a request asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import decode_utf8, normalize, words
from wordtide.operators import lateness, tokens, windows
from wordtide.operators.near_names import nearest_names
from wordtide.operators.scan import running_aggregate
from wordtide.plans import feed as feed_jobs
from wordtide.plans import insights
from wordtide.session import read_table
from wordtide.sources import topics

# leaves room for the product of three counts in a 38-digit decimal
COUNT = "decimal(12,0)"
PRODUCT = "decimal(38,0)"


def keyword_reach(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Different producers of each word, per report interval and since the start.

    A producer counts as new in the interval in which it first uses a word, so
    the number so far is a running sum, exact without keeping sets of producers.
    """
    feed = read_table(spark, tables_dir, "feed_messages").filter(F.col("key").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / settings.report_interval) * settings.report_interval)
    texts = feed.select(F.col("key").alias("producer"), start.alias("interval_start"), decode_utf8(F.col("value")).alias("value"))
    used = tokens.drop_stop_words(tokens.tokenize(texts), settings).select("interval_start", "word", "producer").distinct()
    first = used.groupBy("word", "producer").agg(F.min("interval_start").alias("interval_start"))
    marks = used.select("interval_start", "word", F.lit(1).alias("here"), F.lit(0).alias("new")).unionByName(
        first.select("interval_start", "word", F.lit(0).alias("here"), F.lit(1).alias("new"))
    )
    counts = marks.groupBy("interval_start", "word").agg(F.sum("here").alias("producers"), F.sum("new").alias("new"))
    reached = running_aggregate(counts, ["word"], ["interval_start"], "new", "producers_so_far")
    return reached.select("interval_start", "word", "producers", "producers_so_far")


def _sessions(feed: DataFrame, gap: int) -> DataFrame:
    """Record keys of producers' messages with ``producer``, ``sent`` and ``session_start``, in microseconds.

    Only keys and times are scanned, and a producer with very many messages is cut into segments.
    """
    order = ["sent", *topics.RECORD_KEY]
    times = feed.select(F.col("key").alias("producer"), F.unix_micros("timestamp").alias("sent"), *topics.RECORD_KEY).distinct()
    timed = running_aggregate(times, ["producer"], order, "sent", "before", op="max", inclusive=False)
    opens = F.col("before").isNull() | (F.col("sent") - F.col("before") >= gap * lateness.MICROS)
    begun = timed.withColumn("begun", F.when(opens, F.col("sent")))
    return running_aggregate(begun, ["producer"], order, "begun", "session_start", op="max").drop("before", "begun")


def session_keywords(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS, gap: int | None = None) -> DataFrame:
    """Ranked keywords of each session: a producer's messages less than ``gap`` seconds apart.

    By default the gap is the window size.  Sessions follow the messages' own timestamps across all partitions.
    """
    feed = read_table(spark, tables_dir, "feed_messages").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    sessions = _sessions(feed, gap or settings.window_size)
    ends = sessions.groupBy("producer", "session_start").agg(F.max("sent").alias("session_end"))
    sent = lateness.join_stream_times(topics.decoded_messages(feed, with_key=False), sessions.drop("sent"))
    used = tokens.drop_stop_words(tokens.tokenize(sent, keep=["producer", "session_start"]), settings)
    counts = used.groupBy("producer", "session_start", "word").agg(F.count(F.lit(1)).alias("cnt"))
    order = Window.partitionBy("producer", "session_start").orderBy(F.desc("cnt"), "word")
    ranked = windows.min_count_filter(counts, settings).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.filter(F.col("rank") <= settings.top_k).join(ends, ["producer", "session_start"]).select(
        "producer", *(F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")), "rank", "word", "cnt"
    )


def _phrases(text: Column, length: int, stops: list[str]) -> Column:
    """All runs of ``length`` words that neither begin nor end with a stop word, joined by spaces."""
    word = lambda at, i: F.element_at(text, at + i)
    starts = F.sequence(F.lit(1), F.size(text) - length + 1)
    kept = F.filter(starts, lambda at: ~word(at, 0).isin(stops) & ~word(at, length - 1).isin(stops))
    runs = F.transform(kept, lambda at: F.concat_ws(" ", *(word(at, i) for i in range(length))))
    return F.when(F.size(text) >= length, runs).otherwise(F.array().cast("array<string>"))


def key_phrases(spark: SparkSession, tables_dir: str, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Two or three words in a row that occur together more often than their single counts predict.

    The score is count times ln(count / expected).  Counts are compared as exact decimals.
    """
    texts = feed_jobs.texts(spark, tables_dir).select(words(normalize(F.col("value"))).alias("text"))
    stops = settings.stop_list()
    runs = texts.select(F.explode(F.concat(*(_phrases(F.col("text"), n, stops) for n in (2, 3)))).alias("phrase"))
    phrases = runs.groupBy("phrase").agg(F.count(F.lit(1)).alias("cnt"))
    totals = feed_jobs.cumulative_word_count(spark, tables_dir).withColumnRenamed("cnt", "total")
    every = totals.select(F.sum("total").cast(COUNT)).scalar()

    # the counts of a phrase's words meet again under the phrase, at most three of them
    parts = windows.min_count_filter(phrases, settings).select("phrase", "cnt", F.explode(F.split("phrase", " ")).alias("word"))
    met = parts.join(totals, "word").groupBy("phrase", "cnt").agg(F.collect_list(F.col("total").cast(COUNT)).alias("totals"))
    chance = F.aggregate("totals", F.lit(1).cast(PRODUCT), lambda a, b: (a * b).cast(PRODUCT))
    seen = F.col("cnt").cast(COUNT) * every
    seen = F.when(F.size("totals") == 2, seen.cast(PRODUCT)).otherwise((seen * every).cast(PRODUCT))
    scored = met.select("phrase", "cnt", seen.alias("seen"), chance.alias("chance")).filter("seen > chance")
    score = F.col("cnt") * F.log(F.col("seen").cast("double") / F.col("chance").cast("double"))
    return scored.select("phrase", "cnt", score.alias("score"))


def request_wait_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and wait percentiles for each UTC hour and day.

    Percentiles come from mergeable quantile summaries, so no task holds all waits of
    a day; their rank is off by a hundredth of a percent at most.
    """
    asked = insights.request_waits(spark, tables_dir)
    second = F.unix_seconds("received_at")
    periods = [
        F.struct(F.lit(name).alias("period"), F.timestamp_seconds(F.floor(second / size) * size).alias("period_start"))
        for name, size in (("hour", 3600), ("day", 86_400))
    ]
    rows = asked.select(F.explode(F.array(*periods)).alias("at"), "status", "wait_ms").select("at.*", "status", "wait_ms")
    report = rows.groupBy("period", "period_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.percentile_approx("wait_ms", [0.5, 0.95, 0.99], 10_000).alias("waits"),
    )
    percentiles = [F.get("waits", i).alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))]
    return report.select("period", "period_start", "requests", "failed", *percentiles)


def missing_file_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable files with the nearest names, for requests that name no existing file.

    Each missing name is looked up once, however many requests ask for it.
    """
    files = read_table(spark, tables_dir, "text_files")
    requests = read_table(spark, tables_dir, "keyword_requests").select("request_id", F.col("file_name").alias("name"))
    missing = requests.filter(F.col("name").isNotNull()).join(files.select(F.col("path").alias("name")), "name", "left_anti")
    readable = files.filter(F.col("content").isNotNull()).select(F.col("path").alias("name")).distinct()
    nearest = nearest_names(missing.select("name").distinct(), readable)
    return missing.join(nearest, "name").select("request_id", F.col("nearest").alias("path"), "distance")
