"""Names that differ by at most two single-character edits.

Comparing every name with every candidate is out of the question, so only
names that share a key are compared.

- Long names list their rarest runs of five characters.  Two edits touch at most ten
  such runs, so of the eleven rarest at least one stands among the other name's rarest too.
  Runs that many names share, like those of a common folder, are never among them.
- Short names list what is left of them after deleting up to two characters.

Names of 15 and 16 characters do both, so a pair with one name on each side of the border meets as well.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDITS = 2
RUN = 5
RAREST = EDITS * RUN + 1
# the shortest name with more runs than two edits can touch
LONG_NAME = RAREST + RUN - 1


def fold_case(name: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _without_one(name: Column) -> Column:
    """The name itself and every string left after deleting one character."""
    return F.transform(F.sequence(F.lit(0), F.length(name)), lambda at: F.concat(F.left(name, at - 1), F.substr(name, at + 1)))


def _leftovers(names: DataFrame) -> DataFrame:
    short = names.filter(F.length("folded") < LONG_NAME + EDITS)
    return short.select("name", F.explode(F.array_distinct(F.flatten(F.transform(_without_one(F.col("folded")), _without_one)))).alias("key"))


def _runs(names: DataFrame) -> DataFrame:
    long = names.filter(F.length("folded") >= LONG_NAME)
    starts = F.sequence(F.lit(1), F.greatest(F.length("folded") - RUN + 1, F.lit(1)))
    runs = F.transform(starts, lambda at: F.substr(F.col("folded"), at, F.lit(RUN)))
    return long.select("name", F.explode(F.array_distinct(runs)).alias("key"))


def nearest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each wanted name, the known names at its smallest distance, if that is at most two.

    Both tables have one column ``name`` without repeats or nulls.  The distance counts insertions, deletions and
    replacements of single characters; the case of A-Z is ignored.  Returns ``name``,
    ``nearest`` and ``distance``, with a row for each tie.
    """
    wanted, known = (side.select("name", fold_case(F.col("name")).alias("folded")) for side in (wanted, known))
    frequency = _runs(known).groupBy("key").agg(F.count(F.lit(1)).alias("names"))

    def rarest(names: DataFrame) -> DataFrame:
        # runs that no known name holds count as the rarest, though they can't match
        held = _runs(names).join(frequency, "key", "left").withColumn("names", F.coalesce("names", F.lit(0)))
        nth = F.row_number().over(Window.partitionBy("name").orderBy("names", "key"))
        return held.withColumn("nth", nth).filter((F.col("nth") <= RAREST) & (F.col("names") > 0)).select("name", "key")

    met = [
        keys(wanted).join(keys(known).withColumnRenamed("name", "nearest"), "key").select("name", "nearest") for keys in (_leftovers, rarest)
    ]
    pairs = met[0].union(met[1]).distinct()
    distance = F.levenshtein(fold_case(F.col("name")), fold_case(F.col("nearest")), EDITS)
    # minus one stands for a larger distance
    near = pairs.withColumn("distance", distance).filter("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("name"))
    return near.withColumn("least", least).filter("distance = least").select("name", "nearest", "distance")
