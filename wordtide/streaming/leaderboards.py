"""Per-interval leaderboards of the count topic, maintained by a stream.

Every micro-batch decodes its count records, drops the empty word, and takes
each word's largest count per report interval.  The stored peaks and
leaderboards are partitioned by the hour of the interval (an interval-level
partition would make thousands of tiny folders per day).  Only the hours the
batch touches are recomputed: their stored peaks are merged with the batch's
(a maximum, so merging the same batch twice changes nothing) and their
leaderboards are rewritten in place (dynamic partition overwrite).  A late
record updates its own interval; a restarted batch rewrites the same
partitions with the same rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.codec import decode_count
from wordtide.functions.text import decode_utf8
from wordtide.operators import ranking, tokens, windows
from wordtide.plans.publish import epoch_hour, write_table
from wordtide.session import ensure_checkpoint_dir
from wordtide.sources import topics
from wordtide.streaming.sources import for_each_batch

PEAKS = "interval_start timestamp, word string, cnt bigint, hour bigint"
BOARDS = "interval_start timestamp, rank bigint, word string, cnt bigint"


class IntervalLeaderboards:
    def __init__(self, spark: SparkSession, root: str, settings: KeywordSettings = DEFAULTS) -> None:
        self.spark = spark
        self.settings = settings
        self.peaks_path = os.path.join(root, "peaks")
        self.boards_path = os.path.join(root, "leaderboards")
        ensure_checkpoint_dir(spark)

    def _stored(self, path: str, schema: str, touched: list) -> DataFrame:
        try:
            stored = self.spark.read.parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return stored.filter(F.col("hour").isin(touched)).select(
            *[c.split()[0] for c in schema.split(", ")]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        s = self.settings
        valid = batch.filter(topics.count_record_problem().isNull()).select(
            windows.interval_start(F.col("timestamp"), s.report_interval).alias("interval_start"),
            decode_utf8(F.col("key")).alias("word"),
            decode_count(F.col("value")).alias("cnt"),
        )
        hour = epoch_hour(F.col("interval_start")).alias("hour")
        step = (
            ranking.peak_per_word(tokens.drop_empty_words(valid), ["interval_start"])
            .select("interval_start", "word", "cnt", hour)
            .checkpoint(eager=True)
        )
        # the hours this batch touches: one or two, a few more with late records
        touched = [r.hour for r in step.select("hour").distinct().collect()]
        if not touched:
            return
        merged = (
            self._stored(self.peaks_path, PEAKS, touched)
            .unionByName(step)
            .groupBy("hour", "interval_start", "word")
            .agg(F.max("cnt").alias("cnt"))
            .checkpoint(eager=True)
        )
        # both tables live in this run's own folder; only the touched hours
        # are replaced
        write_table(merged, self.peaks_path, ["hour"], replace=True)
        boards = ranking.top_k_per_group(merged, ["interval_start"], s, extra=["hour"])
        write_table(boards, self.boards_path, ["hour"], replace=True)

    def leaderboards(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.boards_path).select("interval_start", "rank", "word", "cnt")
        except AnalysisException:
            return self.spark.createDataFrame([], BOARDS)


def run(
    spark: SparkSession,
    count_topic: DataFrame,
    run_root: str,
    settings: KeywordSettings = DEFAULTS,
    every: str | None = None,
) -> IntervalLeaderboards:
    """Maintain the leaderboards over a count-topic stream.

    With ``every`` (for example "4 seconds", the report period) the query
    keeps running as ``job.query``; without it, it stops once caught up.
    """
    job = IntervalLeaderboards(spark, run_root, settings)
    job.query = for_each_batch(count_topic, job.process, run_root, every)
    return job
