"""Time-window word counts.

Windows are epoch-aligned ``[start, end)`` intervals of whole seconds.  With
the defaults (4 s hopping by 1 s) an occurrence at time ``t`` counts in the
four windows whose start ``s`` satisfies ``t - 4 s < s <= t``.  When the
size is a multiple of the hop, these are the windows of ``size / hop`` hops in a
row.  A word's occurrences in a record are then counted first and shuffled
once, not once for every window, to the task that has the word's windows of that time
(:func:`count_spans`).  Otherwise Spark's ``window`` expression assigns the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.sources.topics import RECORD_KEY

# window starts of a word that one task counts together
STRETCH = 64


def _seconds(n: int) -> str:
    return f"{n} seconds"


def hops(micros: Column, hop: int) -> Column:
    """Whole hops since the epoch."""
    return F.floor(micros / (hop * 1_000_000))


def count_spans(
    occurrences: DataFrame, size: int, hop: int, partitions: int | None = None, earlier: DataFrame | None = None
) -> DataFrame:
    """Occurrences per (window, word), where each row counts in several windows in a row.

    ``first`` and ``last`` are the starts of a row's first and last window, in hops since
    the epoch.  Rows with the columns of a record key are counted per record
    first, which needs no shuffle if they are dealt out by that key.

    If there is a column ``open``, the start of the first window that a row isn't late for, ``on_time_cnt``
    counts the occurrences that are not late (0 if all are).

    ``earlier`` holds counts (``window_start``, ``word``, ``cnt``) to which the occurrences are added; not with ``open``.
    """
    record = [c for c in RECORD_KEY if c in occurrences.columns]
    late = [c for c in ["open"] if c in occurrences.columns]
    counted = occurrences.groupBy(*record, "first", *late, "last", "word").agg(F.count(F.lit(1)).alias("n"))
    stretches = F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH))
    placed = counted.filter("first <= last").select("first", *late, "last", "word", "n", F.explode(stretches).alias("stretch"))
    begin = F.col("stretch") * STRETCH
    placed = placed.select(
        "stretch",
        "word",
        # small numbers, so the shuffled rows pack well
        F.greatest(F.col("first") - begin, F.lit(0)).cast("int").alias("first"),
        F.least(F.col("last") - begin, F.lit(STRETCH - 1)).cast("int").alias("last"),
        "n",
        *[F.least(F.greatest(F.col(c) - begin, F.lit(0)), F.lit(STRETCH)).cast("int").alias(c) for c in late],
    )
    if earlier is not None:
        start = hops(F.unix_micros("window_start"), hop)
        at = (start - F.floor(start / STRETCH) * STRETCH).cast("int")
        known = earlier.select(F.floor(start / STRETCH).alias("stretch"), "word", at.alias("first"), at.alias("last"), F.col("cnt").alias("n"))
        placed = placed.unionByName(known)
    dealt = placed.repartition(*([partitions] if partitions else []), "stretch", "word")
    starts = dealt.select("stretch", "word", "n", *late, F.explode(F.sequence("first", "last")).alias("at"))
    on_time = [F.sum(F.when(F.col("at") >= F.col(c), F.col("n")).otherwise(0)).alias("on_time_cnt") for c in late]
    counts = starts.groupBy("stretch", "word", "at").agg(F.sum("n").alias("cnt"), *on_time)
    start = (begin + F.col("at")) * hop
    return counts.select(
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + size).alias("window_end"),
        "word",
        "cnt",
        *["on_time_cnt" for _ in late],
    )


def window_counts(
    tokens: DataFrame,
    settings: KeywordSettings = DEFAULTS,
    ts: str = "ts",
    hop: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Occurrences per (window, word): window_start, window_end, word, cnt.

    ``hop`` defaults to the settings' hop; ``hop == window_size`` gives
    tumbling windows.  ``partitions`` is the number of tasks that count, by default the session's.
    """
    hop = settings.window_hop if hop is None else hop
    size = settings.window_size
    if size % hop == 0:
        record = [c for c in RECORD_KEY if c in tokens.columns]
        last = hops(F.unix_micros(F.col(ts)), hop)
        spans = tokens.select(*record, "word", (last - (size // hop - 1)).alias("first"), last.alias("last"))
        return count_spans(spans, size, hop, partitions)
    win = F.window(F.col(ts), _seconds(size), _seconds(hop))
    return (
        tokens.groupBy(win.alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "word",
            "cnt",
        )
    )


def peak_window_counts(
    occurrences: DataFrame,
    settings: KeywordSettings = DEFAULTS,
    ts: str = "ts",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Each word's peak count over its windows, kept only if >= min_count.

    Counts each word once per hop-aligned pane (one second by default)
    instead of once per window: the hash aggregate sees every occurrence
    once, not ``size / hop`` times, and the shuffle carries pane counts.  A
    window's count is the sum of its ``size / hop`` panes, and a word's
    largest window count is reached by a window that starts on one of its
    non-empty panes (moving a window's start forward to its first non-empty
    pane loses nothing and may gain), so the peak is the largest sum over
    the word's panes starting at each of them.

    The sums are a range window over the word's panes ordered by time.  To
    bound each window partition whatever the time span, panes are cut into
    chunks of ``chunk_seconds``; the first ``size / hop - 1`` panes of each
    chunk are also copied into the previous chunk, so windows that start
    near a chunk's end still see all their panes.  Needs ``size % hop == 0``.
    """
    hop, size = settings.window_hop, settings.window_size
    if size % hop:
        raise ValueError("pane peaks need the window size to be a multiple of the hop")
    width = size // hop
    chunk = max(chunk_seconds // hop, width)
    panes = occurrences.groupBy(
        F.floor(F.unix_micros(F.col(ts)) / (hop * 1_000_000)).alias("pane"), "word"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    home = F.floor(F.col("pane") / chunk)
    copies = F.when(
        F.col("pane") - home * chunk < width - 1,
        F.array(F.struct(home.alias("chunk"), F.lit(True).alias("own")),
                F.struct((home - 1).alias("chunk"), F.lit(False).alias("own"))),
    ).otherwise(F.array(F.struct(home.alias("chunk"), F.lit(True).alias("own"))))
    placed = panes.select("pane", "word", "cnt", F.explode(copies).alias("at")).select(
        "pane", "word", "cnt", "at.chunk", "at.own"
    )
    ahead = Window.partitionBy("word", "chunk").orderBy("pane").rangeBetween(0, width - 1)
    sums = placed.select("word", "own", F.sum("cnt").over(ahead).alias("cnt"))
    kept = sums.filter(F.col("own") & (F.col("cnt") >= settings.min_count))
    return kept.groupBy("word").agg(F.max("cnt").alias("cnt"))


def tumbling_counts(
    tokens: DataFrame, settings: KeywordSettings = DEFAULTS, ts: str = "ts", partitions: int | None = None
) -> DataFrame:
    """Occurrences per non-overlapping window of the configured size."""
    return window_counts(tokens, settings, ts, hop=settings.window_size, partitions=partitions)


def drop_window(counts: DataFrame) -> DataFrame:
    """(window, word, cnt) -> (word, cnt); equal pairs stay separate rows."""
    return counts.select("word", "cnt")


def min_count_filter(counts: DataFrame, settings: KeywordSettings = DEFAULTS) -> DataFrame:
    """Keep per-window counts of at least ``min_count`` (per window, never summed)."""
    return counts.filter(F.col("cnt") >= settings.min_count)


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.window(ts, _seconds(seconds)).start


def window_starts(ts: Column, settings: KeywordSettings = DEFAULTS) -> Column:
    """Array of the starts (epoch seconds) of the hopping windows holding ``ts``.

    The newest window starts at the last hop boundary at or before ``ts``;
    the others step back by one hop while ``start > ts - size``.
    """
    micros = F.unix_micros(ts)
    hop = settings.window_hop * 1_000_000
    newest = F.floor(micros / hop) * hop
    offsets = F.sequence(F.lit(0), F.lit(settings.windows_per_record - 1))
    starts = F.transform(offsets, lambda k: newest - k * hop)
    size = settings.window_size * 1_000_000
    return F.filter(starts, lambda s: s > micros - size)
