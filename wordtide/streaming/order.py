"""Stream time of topic partitions, kept in the state of the streaming query.

The records of a partition are released in offset order, each with the stream
time it sees: the largest timestamp of the records before it.  Only offsets and
timestamps pass through this state, never texts.

A broker delivers a partition in order, so its records are released at once.
Files of a landed topic can appear in any order: there a record waits until
all offsets from the partition's first one up to it have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

TIMES = "topic string, partition int, offset bigint, stream_time bigint, clock bigint"


class PartitionOrder(StatefulProcessor):
    """Keyed by (topic, partition); times are microseconds since the epoch.

    Gives one row for each released record (``clock`` is null), and in every
    batch one row with the partition's ``clock``, the largest timestamp released
    so far: a timer wakes partitions that a batch has no records of.  ``first_offsets`` maps partitions to
    their first offset; without ``ordered``, a partition that isn't listed releases nothing.
    """

    def __init__(self, ordered: bool, first_offsets: dict[int, int]) -> None:
        self.ordered, self.first_offsets = ordered, first_offsets

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.place = handle.getValueState("place", "next_offset bigint, clock bigint")
        self.waiting = handle.getListState("waiting", "offset bigint, ts bigint")

    def _clock(self, key: tuple, clock: int | None, now: int) -> pd.DataFrame:
        self.handle.registerTimer(now + 1)
        # a partition without a clock lies behind all others
        row = {"topic": [key[0]], "partition": [key[1]], "offset": [None], "stream_time": [None], "clock": [clock or 0]}
        return pd.DataFrame(row).astype({"offset": "Int64", "stream_time": "Int64"})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[["offset", "ts"]] for part in rows])
        next_offset, clock = self.place.get() if self.place.exists() else (self.first_offsets.get(key[1]), None)
        if not self.ordered and self.waiting.exists():
            new = pd.concat([new, pd.DataFrame(list(self.waiting.get()), columns=["offset", "ts"])])
        new = new.drop_duplicates("offset").sort_values("offset")
        if next_offset is not None:
            new = new[new["offset"] >= next_offset]
        if self.ordered:
            released = new
        elif next_offset is None:
            released = new.iloc[:0]
        else:
            released = new[new["offset"] == next_offset + pd.RangeIndex(len(new))]
            if len(released) < len(new):
                self.waiting.put([(int(o), int(t)) for o, t in new.iloc[len(released) :].itertuples(index=False)])
            else:
                self.waiting.clear()
        if len(released):
            seen = released["ts"].cummax()
            if clock is not None:
                seen = seen.clip(lower=clock)
            before = seen.astype("Int64").shift()
            before.iloc[0] = pd.NA if clock is None else clock
            yield pd.DataFrame(
                {"topic": key[0], "partition": key[1], "offset": released["offset"], "stream_time": before, "clock": pd.NA}
            ).astype({"clock": "Int64"})
            clock = int(seen.iloc[-1])
            self.place.update((int(released["offset"].iloc[-1]) + 1, clock))
        yield self._clock(key, clock, timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        clock = self.place.get()[1] if self.place.exists() else None
        yield self._clock(key, clock, timerValues.getCurrentProcessingTimeInMs())
