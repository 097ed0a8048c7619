"""The trending-keyword stream: hopping-window counts with a grace period,
final results only, and a peak leaderboard, restartable and exact.

A record's stream time is the largest timestamp of the lower-offset records
of its topic partition.  The record is late for a window once that time reaches
the window end plus the grace period, and then adds nothing to that window (but
still counts in its other windows).  Spark's watermark is one value for
all partitions, so with it the counts would depend on how records fall into
batches.  Here every partition has a clock of its own in the state of the
streaming query (:class:`~wordtide.streaming.order.PartitionOrder`).

Every micro-batch adds to output tables (see
:class:`~wordtide.streaming.outputs.BatchTables`):

``counts``    on-time occurrences of the batch's records per (window, word)
``windows``   every emitted (window, word, cnt), once: a window is emitted when
              all partitions have passed its end plus the grace period, and then
              takes its parts from the ``counts`` of all batches
``published`` emitted counts with count >= min_count and no stop word, encoded as
              records of the count topic; ``publish`` receives them too
``metrics``   per emitted window: number of kept pairs and largest count
``late``      the audit of records that were late for some of their windows
``closings``  up to which time windows have been emitted, and the newest record

``flush`` ends a replay: windows that the newest record of the whole input
has closed are emitted even if some partition never caught up, and records that
still wait for a missing offset count as well, exactly as a
table replay defines them.  A live stream never needs it.  When a flushed run
is resumed, it goes on from its last batch, and the results of the old flush
no longer count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.operators import lateness, ranking, tokens, windows
from wordtide.session import TEXT_BYTES, ensure_checkpoint_dir, parallelism
from wordtide.sources import topics
from wordtide.streaming.order import TIMES, PartitionOrder
from wordtide.streaming.sources import for_each_batch
from wordtide.streaming.outputs import BatchTables

COUNTS = "window_start timestamp, window_end timestamp, word string, cnt bigint"
WINDOWS = COUNTS + ", closed boolean"
BOARD = "rank bigint, word string, cnt bigint"
METRICS = "window_start timestamp, pairs bigint, max_cnt bigint"
LATE = "topic string, partition int, offset bigint, timestamp timestamp, stream_time timestamp, missed int"
RECORDS = "topic string, partition int, offset bigint, ts timestamp, value binary"
RELEASED = "topic string, partition int, offset bigint"
CLOSINGS = "until bigint, newest bigint"
COUNT_RECORDS = "key binary, value binary"
# the flush after batch k is written as batch FLUSH_BATCH + k
FLUSH_BATCH = 1 << 62
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # the timers only accompany records; batches without any would follow each other for ever
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class TrendingStream:
    """Outputs and batch logic of one run of the keyword stream."""

    def __init__(
        self,
        spark: SparkSession,
        run_root: str,
        settings: KeywordSettings = DEFAULTS,
        ordered: bool = True,
        idle_after: int | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.partitions = partitions
        self.ordered = ordered
        self.idle_after = idle_after
        self.settings = settings
        self.tables = BatchTables(spark, run_root)
        self.run_root = run_root
        self.publish: Callable[[DataFrame], None] | None = None
        self.query: StreamingQuery | None = None
        ensure_checkpoint_dir(spark)

    # ------------------------------------------------------------ one batch
    def _kept(self, rows: DataFrame) -> DataFrame:
        return tokens.drop_stop_words(windows.min_count_filter(rows, self.settings), self.settings)

    def _emit(self, flagged: DataFrame, batch_id: int) -> None:
        """Write the windows that a batch emits and what follows from them."""
        self.tables.write("windows", flagged, batch_id)
        closed = self.tables.version("windows", batch_id, WINDOWS).filter("closed").drop("closed")
        kept = self._kept(closed)
        self.tables.write("published", topics.count_topic_records(kept), batch_id)
        if self.publish is not None:
            self.publish(kept)
        metrics = kept.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("pairs"), F.max("cnt").alias("max_cnt")
        )
        self.tables.write("metrics", metrics, batch_id)

    def _timed_counts(self, records: DataFrame, times: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """On-time counts of those ``records`` that have a stream time in ``times``, added to ``earlier`` counts."""
        # one row for each topic partition; texts outside these offsets needn't be moved
        spans = F.broadcast(times.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))
        texts = records.join(spans, ["topic", "partition"]).filter(F.col("offset").between(F.col("lo"), F.col("hi")))
        texts = texts.select(*topics.RECORD_KEY, "ts", "value")
        size = texts.agg(F.sum(F.octet_length("value"))).first()[0] or 0
        partitions = max(parallelism(self.spark), size // TEXT_BYTES)
        # dealt out by record key, as the join with the stream times needs it
        timed = lateness.join_stream_times(texts.repartition(partitions, *topics.RECORD_KEY).distinct(), times)
        return lateness.on_time_window_counts(timed, self.settings, partitions=partitions, earlier=earlier)

    def _audit(self, records: DataFrame, times: DataFrame, batch_id: int) -> None:
        """Write the late ones of those ``records`` that have a stream time in ``times``."""
        keys = records.filter(F.col("value").isNotNull()).select(*topics.RECORD_KEY, "ts").distinct()
        audit = lateness.join_stream_times(keys, times).select(
            *topics.RECORD_KEY,
            F.col("ts").alias("timestamp"),
            "stream_time",
            lateness.missed_windows(F.col("ts"), F.col("stream_time"), self.settings).alias("missed"),
        )
        self.tables.write("late", audit.filter(F.col("missed") > 0), batch_id)

    def _settled(self, clocks: list[int], before: int | None) -> int | None:
        """The time that every partition has passed, less the grace period, in microseconds.

        With ``idle_after``, partitions that lag the newest record by more than that
        many seconds don't hold windows open; their later records may then miss
        windows already emitted.
        """
        if self.partitions is not None and len(clocks) < self.partitions:
            # a partition that has sent nothing yet may still add to any window
            return before
        if self.idle_after is not None and clocks:
            clocks = [c for c in clocks if c >= max(clocks) - self.idle_after * lateness.MICROS]
        found = [min(clocks) - self.settings.grace * lateness.MICROS] if clocks else []
        return max([*found, *([] if before is None else [before])], default=None)

    def _closing(self, before_batch: int) -> tuple[int | None, int | None]:
        """Up to which window end earlier batches have emitted, and their newest timestamp."""
        log = self.tables.all_batches("closings", CLOSINGS, F.col("batch") < before_batch)
        return tuple(log.agg(F.max("until"), F.max("newest")).first())

    def _batch_counts(self, batches: Column, after: int | None, until: int | None = None) -> DataFrame:
        """What each selected batch adds to windows that end after ``after``, up to ``until``."""
        if after is not None:
            batches &= F.col("window_end") > F.timestamp_micros(F.lit(after))
        if until is not None:
            batches &= F.col("window_end") <= F.timestamp_micros(F.lit(until))
        return self.tables.all_batches("counts", f"{COUNTS}, batch bigint", batches)

    def _window_counts(self, batches: Column, after: int | None, until: int | None = None) -> DataFrame:
        """Counts of the selected batches for windows that end after ``after``, up to ``until``."""
        counts = self._batch_counts(batches, after, until)
        # a batch has one row for each window and word: only those of several batches need a sum
        if len(counts.select("batch").distinct().take(2)) < 2:
            return counts.drop("batch")
        return counts.groupBy("window_start", "window_end", "word").agg(F.sum("cnt").alias("cnt"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Body of ``foreachBatch``: idempotent for a given ``batch_id``."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        records = batch.filter("is_record").select(*topics.RECORD_KEY, "ts", "value")
        times = batch.filter("not is_record and clock is null").select(*topics.RECORD_KEY, "stream_time")
        clocks = batch.filter("clock is not null").groupBy("topic", "partition").agg(F.max("clock").alias("clock"))
        # one row for each topic partition
        clocks = [row.clock for row in clocks.collect()]
        if not self.ordered:
            # records released now may have come with an earlier batch
            self.tables.write("records", records, batch_id)
            self.tables.write("released", times, batch_id)
            times = self.tables.version("released", batch_id, f"{RELEASED}, stream_time bigint")
            # what follows reads the tables, so counting has the memory to itself
            batch.unpersist()
            span = times.agg(F.min("offset"), F.max("offset")).first()
            landed = self.tables.all_batches("records", RECORDS, F.col("batch") <= batch_id)
            records = landed.filter(F.col("offset").between(*span))
        times = times.withColumn("stream_time", F.timestamp_micros("stream_time"))
        self.tables.write("counts", self._timed_counts(records, times), batch_id)
        self._audit(records, times, batch_id)

        before, newest = self._closing(batch_id)
        until = self._settled(clocks, before)
        newest = max([c for c in (*clocks, newest) if c is not None], default=None)
        # nothing closes before all partitions have sent something
        batches = F.lit(False) if until is None else F.col("batch") <= batch_id
        self._emit(self._window_counts(batches, before, until).withColumn("closed", F.lit(True)), batch_id)
        self.tables.write("closings", self.spark.createDataFrame([(until, newest)], CLOSINGS), batch_id)
        batch.unpersist()

    # ------------------------------------------------------------ end of replay
    def flush(self, drain: bool = False) -> None:
        """Emit the windows the newest record of the input has closed.

        With ``drain`` every pending window is emitted, as a live service
        does when it shuts down.
        """
        last = self.tables.last_batch("closings")
        if last is None:
            return
        flush_id = FLUSH_BATCH + last
        until, newest = self._closing(last + 1)
        batches = F.col("batch") <= last
        counts = None
        if not self.ordered:
            landed = self.tables.all_batches("records", RECORDS, batches)
            released = self.tables.all_batches("released", RELEASED, batches)
            # texts are only moved if some record still waits
            if landed.select(*topics.RECORD_KEY).join(released, topics.RECORD_KEY, "left_anti").take(1):
                waiting = lateness.stream_times(landed).join(released, topics.RECORD_KEY, "left_anti")
                self._audit(landed, waiting, flush_id)
                # counted together with what the batches have, so that no second sum has to move all counts
                counts = self._timed_counts(landed, waiting, self._batch_counts(batches, until))
                if until is not None:
                    counts = counts.filter(F.col("window_end") > F.timestamp_micros(F.lit(until)))
            latest = landed.agg(F.max(F.unix_micros("ts"))).first()[0]
            newest = max([t for t in (latest, newest) if t is not None], default=None)
        if counts is None:
            counts = self._window_counts(batches, until)
        end = F.unix_micros("window_end") + self.settings.grace * lateness.MICROS
        done = F.lit(True) if drain else F.coalesce(end <= F.lit(newest), F.lit(False))
        self._emit(counts.withColumn("closed", done), flush_id)
        self.tables.write("board", ranking.top_k(ranking.peak_per_word(self.emitted()), self.settings), flush_id)

    # ------------------------------------------------------------ results
    def _flush_id(self) -> int:
        """The id that a flush after the newest batch has."""
        last = self.tables.last_batch("closings")
        return FLUSH_BATCH + (-1 if last is None else last)

    def _valid(self) -> Column:
        """Selects all batches and the flush after the newest one."""
        return (F.col("batch") < FLUSH_BATCH) | (F.col("batch") == self._flush_id())

    def _output(self, name: str, schema: str) -> DataFrame:
        return self.tables.all_batches(name, schema, self._valid())

    def leaderboard(self) -> DataFrame:
        """The table written by the flush; while the stream runs, the peaks emitted so far."""
        if self.tables.last_batch("board") == self._flush_id():
            return self.tables.version("board", self._flush_id(), BOARD)
        return ranking.top_k(ranking.peak_per_word(self.emitted()), self.settings)

    def closed_windows(self) -> DataFrame:
        return self._output("windows", WINDOWS).filter("closed").drop("closed")

    def published(self) -> DataFrame:
        """The records sent to the count topic."""
        return self._output("published", COUNT_RECORDS)

    def emitted(self) -> DataFrame:
        return self._kept(self.closed_windows())

    def all_windows(self) -> DataFrame:
        """Closed windows plus the ones still open after the flush."""
        return self._output("windows", WINDOWS).drop("closed")

    def metrics(self) -> DataFrame:
        return self._output("metrics", METRICS)

    def late_records(self) -> DataFrame:
        return self._output("late", LATE)


def with_order(feed: DataFrame, ordered: bool, first_offsets: dict[int, int]) -> DataFrame:
    """The records of a streaming topic read, and beside them the stream times of those released."""
    records = feed.select(*topics.RECORD_KEY, F.col("timestamp").alias("ts"), "value", F.lit(True).alias("is_record"))
    times = (
        feed.select(*topics.RECORD_KEY, F.unix_micros("timestamp").alias("ts"))
        .groupBy("topic", "partition")
        .transformWithStateInPandas(PartitionOrder(ordered, first_offsets), TIMES, "append", "processingTime")
        .withColumn("is_record", F.lit(False))
    )
    return records.unionByName(times, allowMissingColumns=True)


def run(
    spark: SparkSession,
    feed: DataFrame,
    run_root: str,
    settings: KeywordSettings = DEFAULTS,
    flush: bool = True,
    processing_time: bool = False,
    publish: Callable[[DataFrame], None] | None = None,
    idle_after: int | None = None,
    every: str | None = None,
    partitions: int | None = None,
    ordered: bool = True,
    first_offsets: dict[int, int] | None = None,
) -> TrendingStream:
    """Run the keyword stream over ``feed`` (a streaming DataFrame of topic
    records) until it has caught up; with ``flush`` finish it as a replay.

    With ``processing_time`` records are stamped with the time their batch is
    read instead of their own timestamp (the live service), and the flush
    drains every pending window.  ``publish`` receives each batch's emitted
    counts (for example to send them to the count topic).  With ``every``
    (for example "4 seconds") the stream keeps running: the started query is
    ``job.query`` and no flush happens.  ``partitions`` is the number of
    partitions of the topic, where it is known: no window closes before each
    of them has sent a record.

    A broker's feed is ``ordered``: each batch continues the offsets of the one before.
    Files of a landed topic may appear in any order; without ``ordered`` the
    result is the same for each of them.  ``first_offsets`` then tells where each
    partition begins; records of a partition that it doesn't list count when the run ends.
    """
    job = TrendingStream(spark, run_root, settings, ordered, idle_after, partitions)
    job.publish = publish
    if processing_time:
        # the wall-clock time the batch is read, one value for all its rows
        feed = feed.withColumn("timestamp", F.current_timestamp())
    stream = with_order(feed, ordered, first_offsets or {})
    job.query = for_each_batch(stream, job.process, run_root, every, settings=SETTINGS)
    if every is not None:
        return job
    if flush:
        job.flush(drain=processing_time)
    return job
