"""Running aggregates that stay balanced when one key holds most rows.

A running count or maximum per key ("count so far", "largest so far") is a
prefix scan along an order.  The plain window function
``agg().over(partitionBy(key).orderBy(order))`` puts every row of a key into
one task, so a hot word or a hot topic partition would land on one executor.

Here the scan runs in two levels instead:

1. the rows are range-partitioned on ``(key, order)`` into segments of about
   equal size, so a hot key is cut into many contiguous segments;
2. each segment scans its own rows (a window over ``(key, segment)``);
3. per ``(key, segment)`` totals are combined along the segments, and each
   segment adds what earlier segments of its first key carried.

Because segments hold contiguous ranges sorted by key first, only the first
key of a segment can continue from earlier segments, so the carry table has
at most one row per segment and is broadcast with a proven size bound.

The segmented rows are read twice (scan and totals).  Range bounds come from
sampling, and two evaluations could sample differently, so the segmented
rows are written once with a reliable ``checkpoint()`` to the session's
checkpoint folder; both reads see the same segments, and the checkpoint also
cuts the lineage, so a lost executor does not recompute the range shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.session import ensure_checkpoint_dir, parallelism

_SEG = "_scan_segment"
_LOCAL = "_scan_local"
_TOTAL = "_scan_total"
_CARRY = "_scan_carry"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if op == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    out: str,
    op: str = "sum",
    inclusive: bool = True,
    segments: int | None = None,
) -> DataFrame:
    """Add ``out`` = running ``op`` of ``value`` per ``keys`` along ``order``.

    Needs a checkpoint folder (``spark.checkpoint.dir``).  ``order`` must be a
    total order within each key (ties make the result
    depend on tie-breaking, as with any window).  With ``inclusive=False`` the
    current row is left out (null before the first row of a key, or 0 for
    sums).  ``op`` is "sum", "max" or "min".
    """
    agg = _AGGS[op]
    value_col = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_cols = [F.col(k) for k in keys]
    n = segments or parallelism(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)

    ranged = (
        df.withColumn("_scan_value", value_col)
        .repartitionByRange(n, *key_cols, *order_cols)
        .withColumn(_SEG, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    frame = Window.partitionBy(*keys, _SEG).orderBy(*order_cols)
    frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = ranged.withColumn(_LOCAL, agg("_scan_value").over(frame))

    totals = ranged.groupBy(*keys, _SEG).agg(agg("_scan_value").alias(_TOTAL))
    along = Window.partitionBy(*keys).orderBy(_SEG) if keys else Window.orderBy(_SEG)
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        totals.withColumn(_CARRY, agg(_TOTAL).over(before))
        .filter(F.col(_CARRY).isNotNull())
        .select(*keys, _SEG, _CARRY)
    )
    # at most one key per segment continues from earlier segments: <= n rows
    joined = local.join(F.broadcast(carry), [*keys, _SEG], "left")
    result = _combine(op, F.col(_LOCAL), F.col(_CARRY))
    if op == "sum" and not inclusive:
        result = F.coalesce(result, F.lit(0))
    return joined.withColumn(out, result).drop(_SEG, _LOCAL, _CARRY, "_scan_value")


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3... along ``order`` without one global task."""
    return running_aggregate(df, [], order, F.lit(1), out, op="sum").withColumn(out, F.col(out).cast("bigint"))
