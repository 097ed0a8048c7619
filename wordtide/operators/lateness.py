"""Stream time, grace periods and late records, evaluated over a table.

A stream processes each topic partition in offset order.  The stream time
seen by a record is the largest timestamp among the lower-offset records of
its partition.  A record is late for a window when that stream time has
reached the window end plus the grace period: it then adds nothing to that
window but still counts in its other windows (lateness is per window, not
per record).  A window is closed, and emitted once, when any record of the
stream carries a timestamp at or past its end plus the grace period.

These functions compute exactly that over a table of records, so a replay of
a topic gives the same windows as the stream would.  The stream time is a
running maximum per topic partition, computed with the balanced two-level
scan, so a hot partition is split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import normalize, words
from wordtide.operators.scan import running_aggregate
from wordtide.operators.windows import count_spans, hops, window_starts
from wordtide.sources.topics import RECORD_KEY

MICROS = 1_000_000


def stream_times(keys: DataFrame, ts: str = "ts", out: str = "stream_time") -> DataFrame:
    """Stream time per record from (topic, partition, offset, ts) rows.

    Redelivered copies share offset and timestamp, so the rows need not be
    de-duplicated first; only these four small columns go through the
    balanced scan.  Returns topic, partition, offset and ``out``.
    """
    distinct = keys.select(*RECORD_KEY, ts).distinct()
    timed = running_aggregate(distinct, ["topic", "partition"], ["offset"], ts, out, op="max", inclusive=False)
    return timed.select(*RECORD_KEY, out)


def join_stream_times(records: DataFrame, times: DataFrame) -> DataFrame:
    """Attach stream times to records partitioned by record key.

    A shuffle-hash join that builds on the times: the records (with their
    text) stay where the de-duplication put them, only the small rows move,
    and neither side is broadcast whatever its size.
    """
    return records.join(times.hint("shuffle_hash"), RECORD_KEY)


def with_stream_time(records: DataFrame, ts: str = "ts", out: str = "stream_time") -> DataFrame:
    """Add the stream time each record sees (null for a partition's first).

    ``records`` should be materialised or cheap to recompute: it is read once
    for the keys and once for the join.
    """
    return join_stream_times(records, stream_times(records, ts, out))


def _late_bound(start_micros: Column, settings: KeywordSettings) -> Column:
    """Stream time (micros) from which a record is late for the window."""
    return start_micros + (settings.window_size + settings.grace) * MICROS


def open_window_starts(
    ts: Column, stream_time: Column, settings: KeywordSettings = DEFAULTS
) -> Column:
    """Starts (epoch micros) of the record's windows it is not late for."""
    seen = F.unix_micros(stream_time)
    return F.filter(
        window_starts(ts, settings),
        lambda s: seen.isNull() | (seen < _late_bound(s, settings)),
    )


def missed_windows(ts: Column, stream_time: Column, settings: KeywordSettings = DEFAULTS) -> Column:
    """How many of the record's windows it is late for."""
    return (F.size(window_starts(ts, settings)) - F.size(open_window_starts(ts, stream_time, settings))).cast("int")


def on_time_window_counts(
    timed: DataFrame, settings: KeywordSettings = DEFAULTS, ts: str = "ts", value: str = "value",
    partitions: int | None = None, with_late: bool = False, earlier: DataFrame | None = None,
) -> DataFrame:
    """Per (window, word) counts of occurrences that were not late.

    ``timed`` holds one row per record with ``ts``, ``stream_time`` and the
    text ``value``.  A record is late for the oldest of its windows first, so it
    counts in windows in a row, as in :func:`~wordtide.operators.windows.window_counts`,
    which also explains ``partitions``.

    ``with_late`` counts all occurrences as ``cnt`` and those on time as ``on_time_cnt`` beside it, in one pass.
    Otherwise the occurrences can be added to ``earlier`` counts.
    """
    record = [c for c in RECORD_KEY if c in timed.columns]
    occurrences = timed.select(
        *record, ts, "stream_time", F.explode(words(normalize(F.col(value)))).alias("word")
    )
    size, hop = settings.window_size, settings.window_hop
    if size % hop == 0:
        last = hops(F.unix_micros(F.col(ts)), hop)
        # the first window that the stream time has not closed; null, and so ignored, without a stream time
        still_open = hops(F.unix_micros("stream_time") - (size + settings.grace) * MICROS, hop) + 1
        oldest = last - (size // hop - 1)
        first = F.greatest(oldest, still_open)
        spans = [oldest.alias("first"), first.alias("open")] if with_late else [first.alias("first")]
        return count_spans(occurrences.select(*record, "word", *spans, last.alias("last")), size, hop, partitions, earlier)
    win = F.window(F.col(ts), f"{size} seconds", f"{hop} seconds")
    expanded = occurrences.select(win.alias("w"), "word", "stream_time")
    grace = F.make_dt_interval(secs=F.lit(settings.grace))
    on_time = F.col("stream_time").isNull() | (F.col("stream_time") < F.col("w.end") + grace)
    counted = [F.count(F.lit(1)).alias("cnt"), *([F.count_if(on_time).alias("on_time_cnt")] if with_late else [])]
    counts = (expanded if with_late else expanded.filter(on_time)).groupBy("w", "word").agg(*counted)
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counts.columns[1:])
    if earlier is None:
        return counts
    both = counts.unionByName(earlier.select(*counts.columns))
    return both.groupBy("window_start", "window_end", "word").agg(F.sum("cnt").alias("cnt"))


def closed_only(window_rows: DataFrame, newest: Column, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Keep windows whose end plus grace is at or before ``newest``."""
    return window_rows.filter(
        F.col("window_end") + F.make_dt_interval(secs=F.lit(settings.grace)) <= newest
    )
