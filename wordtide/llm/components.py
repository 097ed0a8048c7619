"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node of its component: columns ``node`` and ``component``.

    Each round hangs the larger neighbours of every node, then its smaller
    ones, on the smallest node in reach.  The links turn into stars after a number of rounds that
    grows with the logarithm of the component's size.  A node with very many
    links is no special case, because minima are combined before the shuffle.
    """
    up, down = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = written(links.select(up, down).filter("high != low").distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        hung = larger.join(least, "high").select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x"))
        links = written(hung.select("x.high", F.col("x.least").alias("low")).filter("high != low").distinct(), "components")
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        state = new
