"""Row quota with a priority reserve, per report interval.

The consumer admits records into a bounded queue: while fewer than the soft
limit (capacity minus the reserve, plus one) are admitted, every record gets
in; after that only records with a count above 1 get in, until the capacity
is reached; the rest are dropped.  Arrival order decides.

With ``soft = soft limit`` and ``extra = capacity - soft`` this means: the
first ``soft`` records of an interval are admitted, and of the later ones the
first ``extra`` records with ``cnt > 1``.  Both are positions along the
arrival order, computed with the balanced running count, so a flooded
interval is numbered by many tasks, never gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.operators.scan import running_aggregate


def admit_with_reserve(
    records: DataFrame,
    group: str,
    arrival: Sequence[Column | str],
    settings: KeywordSettings = DEFAULTS,
    cnt: str = "cnt",
) -> DataFrame:
    """Records admitted per ``group`` in ``arrival`` order (total order)."""
    soft = settings.queue_soft_limit
    extra = settings.queue_capacity - soft
    numbered = running_aggregate(records, [group], arrival, F.lit(1), "_n", op="sum")
    head = numbered.filter(F.col("_n") <= soft)
    eligible = numbered.filter((F.col("_n") > soft) & (F.col(cnt) > 1))
    reserve = running_aggregate(eligible, [group], arrival, F.lit(1), "_e", op="sum").filter(F.col("_e") <= extra)
    return head.drop("_n").unionByName(reserve.drop("_n", "_e"))
