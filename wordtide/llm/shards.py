"""Balanced shards from global prefix sums of byte sizes.

The rows are put in one global order and cut where the running size passes
equal targets, so every shard is a contiguous range of that order.  The
running size is the sum inside a range partition plus the totals of the
partitions before it; no task sees more than its own range, whatever the keys
look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import written
from wordtide.session import parallelism, read_table

SHARDS = 24
ROW_OVERHEAD = 8
WHOLE_GROUP_SHARE = 1 / 16


def balanced_shards(df: DataFrame, size: str, group: str, tie: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` names a column of positive byte sizes.  Rows are ordered by
    ``group`` and then ``tie``; a row belongs to the shard in whose share of
    the total size its middle lies.  A group that a cut would divide stays in
    one shard if it is at most ``WHOLE_GROUP_SHARE`` of a shard; a larger one
    is cut, because shards of near equal size matter more.  Rows that are equal
    in all columns take neighbouring slots.  An empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced; names that start with
    ``_shard_`` are reserved.
    """
    df = df.drop("shard", "slot")
    ranged = written(
        df.repartitionByRange(parallelism(df.sparkSession), group, tie).withColumn("_shard_part", F.spark_partition_id()),
        "shards",
    )
    own = Window.partitionBy("_shard_part").orderBy(group, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({"_shard_end": F.sum(size).over(own), "_shard_row": F.count(F.lit(1)).over(own)})

    # one row for each range partition, however large the table is
    before = Window.orderBy("_shard_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_shard_part").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    carried = parts.select(
        "_shard_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_shard_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_shard_rows_before"),
    )
    share = parts.agg((F.sum("bytes") / shards).alias("_shard_share"))
    placed = (
        local.join(F.broadcast(carried), "_shard_part")
        .withColumn("_shard_end", F.col("_shard_end") + F.col("_shard_bytes_before"))
        .withColumn("_shard_row", F.col("_shard_row") + F.col("_shard_rows_before"))
        .join(F.broadcast(share))
    )

    def at(place: Column) -> Column:
        return F.least(F.floor(place / F.col("_shard_share")), F.lit(shards - 1)).cast("int")

    # a group is one range of the order, so at most shards - 1 groups are divided
    ends = placed.groupBy(group).agg(
        F.min(F.col("_shard_end") - F.col(size)).alias("start"),
        F.max("_shard_end").alias("end"),
        F.first("_shard_share").alias("_shard_share"),
    )
    divided = ends.filter(
        (at(F.col("start")) != at(F.col("end"))) & (F.col("end") - F.col("start") <= F.col("_shard_share") * WHOLE_GROUP_SHARE)
    ).select(F.col(group).alias("_shard_group"), at((F.col("start") + F.col("end")) / 2).alias("_shard_whole"))
    dealt = placed.join(F.broadcast(divided), F.col(group).eqNullSafe(F.col("_shard_group")), "left").withColumn(
        "shard", F.coalesce(F.col("_shard_whole"), at(F.col("_shard_end") - F.col(size) / 2))
    )
    first = dealt.groupBy("shard").agg(F.min("_shard_row").alias("_shard_first"))
    numbered = dealt.join(F.broadcast(first), "shard").withColumn("slot", F.col("_shard_row") - F.col("_shard_first"))
    return numbered.select(*df.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of near equal size.

    A document's size is its UTF-8 bytes (none for a null text) plus 8.
    Documents of equal text lie side by side.  Only sizes and checksums are
    moved, never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(sizes, "size", "text_hash", "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
