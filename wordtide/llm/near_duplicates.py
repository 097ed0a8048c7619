"""Near-duplicate documents by bottom-k sketches.

A document's set holds its distinct word shingles.  One hash function orders
all shingles, and a sketch keeps the smallest values of a set.

1. Documents with equal sets form one class; one of them stands for it.
2. Inverted lists of retained values name documents that may be similar.  Two
   sets with a similarity of 0.8 share most retained values, so it is enough
   to list each document under its rarest ones.
3. The sketch of the union estimates the similarity and drops clear misses.
4. The exact similarity of the full sets confirms a link.

A list that holds very many documents is not expanded into pairs.  Long lists with
the same most typical member hold much the same documents and form one crowd.
Its members are compared with the typical member first, then with the closest of some others.
Those that no chain of links joins to the largest component of the crowd are strays.
Members of their crowds are listed again under the rarest values of longer sketches, those of the typical
member last, so documents that share little more than a common template never meet.  Lists that are long even then
form crowds again, whose strays are compared with all members, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import Chunk, chunks, mix, run_hashes, schema_with, split_runs, written
from wordtide.llm.components import connected_components
from wordtide.session import read_table

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 4
SKETCH = 64
# the sketches of two sets with a similarity of 0.8 share 51 of 64 values on
# average, and fewer than 36 once in a million cases
SHARED_SHARE = 36 / 64
MIN_ESTIMATE = 0.6
LONG_LIST = 48
CROWD_BLOCK = 1024
MEETINGS = 16
# four standard deviations below 0.8 for a sketch of this size
FINE_SKETCH = 256
FINE_ESTIMATE = 0.7
# so many ids fit into the memory of every task
SENT_IDS = 1_000_000


def shingle_sets(chunk: Chunk, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row; a text of fewer words is one shingle."""
    found = split_runs(chunk, lower=True)
    runs = run_hashes(found.hashes, words)
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:
            yield mix(run_hashes(found.hashes[start:end], end - start) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def sketch_documents(df: DataFrame, key: str, text: str, words: int, size: int = SKETCH) -> DataFrame:
    """For each document: ``id``, ``n_shingles``, ``digest`` of the full set and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for chunk in chunks(batch.column(1)):
                for values in shingle_sets(chunk, words):
                    sizes.append(len(values))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    sketches.append(values[:size].view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_shingles", "digest", "sketch"])

    source = df.select(F.col(key).alias("id"), text)
    return source.mapInArrow(sketch, schema_with(source.select("id"), n_shingles="bigint", digest="binary", sketch="array<bigint>"))


def _rare_postings(sketches: DataFrame) -> DataFrame:
    """Rows (value, id, size of the list) for the rarest retained values of each document.

    Values that one document alone retains can't link anything and are left out after they have
    counted as its rarest.
    """
    # a set this small is retained whole, as is any set similar to it: then the bound is exact
    needed = F.when(F.col("n_shingles") * 100 <= SKETCH * SIMILAR_PERCENT, SIMILAR_PERCENT / 100).otherwise(SHARED_SHARE)
    prefix = (F.size("sketch") - F.ceil(F.size("sketch") * needed) + 1).alias("prefix")
    postings = sketches.select("id", F.explode("sketch").alias("value"), F.size("sketch").alias("retained"), prefix)
    counts = postings.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")
    shared = postings.join(counts, "value")
    rarest = Window.partitionBy("id").orderBy("documents", "value")
    alone = F.col("retained") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    return (
        shared.withColumns({"alone": alone, "nth": F.row_number().over(rarest)})
        .filter(F.col("nth") + F.col("alone") <= F.col("prefix"))
        .select("value", "id", "documents")
    )


def _candidates(lists: DataFrame) -> DataFrame:
    """Pairs within lists of at most ``LONG_LIST`` documents."""
    short = lists.filter(F.col("documents") <= LONG_LIST)
    members = short.groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids")).filter(F.size("ids") > 1)
    first = members.select(F.posexplode("ids").alias("at", "a"), "ids")
    return first.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b")).distinct()


def _connecting(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Enough of the similar pairs (a, b) to connect all documents that such pairs connect.

    Each document is compared with its most similar partner first; of the other pairs only
    those are left whose sides are not connected by then, so few texts are moved.
    """
    near = written(_likely(pairs, sketches), "near-duplicates")
    closest = written(near.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a")).select("a", "b"), "near-duplicates")
    links = _compared(closest, texts, words)
    groups = written(connected_components(links), "near-duplicates")
    apart = near.join(groups.toDF("a", "one"), "a", "left").join(groups.toDF("b", "other"), "b", "left")
    apart = apart.filter(F.coalesce("one", "a") != F.coalesce("other", "b")).select("a", "b")
    # the closest pairs that turned out not to be similar need no second look
    return links.union(_compared(written(apart.join(closest, ["a", "b"], "left_anti"), "near-duplicates"), texts, words))


def _confirm(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar."""
    return _compared(written(_likely(pairs, sketches).select("a", "b"), "near-duplicates"), texts, words)


def _texts_of(near: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of all documents in the pairs (a, b).

    The ids are written first, because their number decides: unless they are very many,
    they are sent to the texts, and the other texts aren't moved.
    """
    wanted = written(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-duplicates")
    return texts.join(F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted, "id")


def _compared(near: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar."""
    needed = written(_texts_of(near, texts), "near-duplicates")
    sides = near.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for start in range(0, batch.num_rows, 64):
                sets = [
                    [values for chunk in chunks(batch.column(side).slice(start, 64)) for values in shingle_sets(chunk, words)]
                    for side in (2, 3)
                ]
                for x, y in zip(*sets, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return written(sides.mapInArrow(compare, sides.select("a", "b").schema), "near-duplicates")


def _crowds(lists: DataFrame) -> DataFrame:
    """Rows (crowd, id, documents): the members of all long lists that share a most typical member.

    The typical member of a list is the one that stands in most long lists; it names the crowd.
    """
    long = lists.filter(F.col("documents") > LONG_LIST)
    standing = long.groupBy("id").agg(F.count(F.lit(1)).alias("lists"))
    typical = long.join(standing, "id").groupBy("value").agg(F.max_by("id", F.struct("lists", -F.col("id"))).alias("crowd"))
    members = written(long.join(typical, "value").select("crowd", "id").distinct(), "near-duplicates")
    return members.join(members.groupBy("crowd").agg(F.count(F.lit(1)).alias("documents")), "crowd")


def _placed(crowds: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of crowds with their component, and whether they are strays: not in the crowd's largest.

    Of two members in different components at least one is a stray, so no pair is lost when strays
    alone are held against their crowds.
    """
    placed = crowds.join(linked.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = written(placed, "near-duplicates")
    sizes = placed.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("crowd").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    placed = placed.join(largest, "crowd").withColumn("stray", F.col("component") != F.col("largest")).drop("largest")
    return written(placed, "near-duplicates")


def _closest_met(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each stray with the most similar of up to ``MEETINGS`` members of its crowds' largest components."""
    some = placed.filter("NOT stray").groupBy("crowd", F.pmod(F.xxhash64("id"), F.lit(MEETINGS))).agg(F.max("id").alias("a"))
    met = placed.filter("stray").join(some, "crowd").select("a", F.col("id").alias("b")).distinct()
    return _likely(met, sketches).groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a")).select("a", "b")


def _own_postings(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Rows (value, id, size of the list) for the values that tell the members of each crowd apart.

    Within a crowd, values of its typical member rank behind all others, so of a near copy
    only the few values of its own are listed, and as many common ones as its rarest values need.
    A ``value`` stands for one value in one crowd.
    """
    side = sketches.select("id", "sketch", "n_shingles")
    typical = side.select(F.col("id").alias("crowd"), F.col("sketch").alias("common"))
    needed = F.when(F.col("n_shingles") * 100 <= FINE_SKETCH * SIMILAR_PERCENT, SIMILAR_PERCENT / 100).otherwise(FINE_ESTIMATE)
    held = members.join(side, "id").join(typical, "crowd").select(
        "crowd",
        "id",
        F.array_except("sketch", "common").alias("own"),
        F.array_intersect("sketch", "common").alias("common"),
        (F.size("sketch") - F.ceil(F.size("sketch") * needed) + 1).cast("int").alias("prefix"),
    )
    # both parts keep the order of the sketches, so similar documents fill up with the same common values
    filling = F.slice("common", F.lit(1), F.greatest(F.col("prefix") - F.size("own"), F.lit(0)))
    held = written(held.withColumn("common", filling), "near-duplicates")

    def listed(values: str) -> DataFrame:
        rows = held.select("crowd", "id", "prefix", F.size("own").alias("retained"), F.explode(values).alias("value"))
        return rows.withColumn("value", F.xxhash64("crowd", "value"))

    def shared(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1"), "value")

    member = Window.partitionBy("crowd", "id")
    alone = F.col("retained") - F.count(F.lit(1)).over(member)
    own = shared(listed("own")).withColumns({"alone": alone, "nth": F.row_number().over(member.orderBy("documents", "value"))})
    own = own.filter(F.col("nth") + F.col("alone") <= F.col("prefix"))
    return own.select("value", "id", "documents").union(shared(listed("common")).select("value", "id", "documents"))


def _stray_pairs(placed: DataFrame, linked: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Possible pairs of documents in different components among the crowds that have strays."""
    places = placed.join(placed.filter("stray").select("crowd").distinct(), "crowd", "left_semi").select("crowd", "id", "component")
    places = written(places, "near-duplicates")
    members = written(places.select("id", "component").distinct(), "near-duplicates")
    needed = texts.join(members, "id", "left_semi")
    sketches = written(sketch_documents(needed, "id", "text", words, FINE_SKETCH).drop("digest"), "near-duplicates")
    lists = written(_own_postings(places.select("crowd", "id"), sketches), "near-duplicates")
    groups = lists.join(members, "id").groupBy("value").agg(F.min("component").alias("one"), F.max("component").alias("other"))
    lists = written(lists.join(groups.filter("one != other"), "value", "left_semi"), "near-duplicates")
    sides = members.toDF("a", "one"), members.toDF("b", "other")
    pairs = _candidates(lists).join(sides[0], "a").join(sides[1], "b").filter("one != other").select("a", "b")
    return pairs.union(_compared_blocks(_placed(_crowds(lists), linked), sketches)).distinct()


def _compared_blocks(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs of a stray and members of its crowds that stand in another component.

    Strays and members of a crowd are both cut into blocks, and each block of strays is held
    against each block of members, so a task never has more than two blocks.  It
    compares longer sketches, which hold most sets whole; these pairs are
    exact, and one for each component is enough.
    """
    strays = placed.filter("stray")
    blocks = F.ceil(F.col("documents") / CROWD_BLOCK)
    asking = strays.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / CROWD_BLOCK).alias("asking"))
    cut = placed.join(asking, "crowd").join(sketches.select("id", "sketch"), "id")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))

    def one(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n)

    asked = cut.filter("stray").select("crowd", one(F.col("asking")).alias("part"), every(blocks).alias("block"), "id", "component", "sketch")
    members = cut.select("crowd", every(F.col("asking")), one(blocks), "id", "component", "sketch").toDF(
        "other_crowd", "other_part", "other_block", "member", "group", "values"
    )

    def compare(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        if len(asked) and len(members):
            ids, groups = members["member"].to_numpy(), members["group"].to_numpy()
            sizes, values = members["values"].map(len).to_numpy(), np.concatenate(members["values"].to_list())
            rows = np.repeat(np.arange(len(ids)), sizes)
            for start in range(0, len(asked), 64):
                part = asked.iloc[start : start + 64]
                lengths = part["sketch"].map(len).to_numpy()
                known, place = np.unique(np.concatenate(part["sketch"].to_list()), return_inverse=True)
                ours = np.zeros((len(part), len(known)), np.float32)
                ours[np.repeat(np.arange(len(part)), lengths), place] = 1
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                hit = known[at] == values
                theirs = np.zeros((len(ids), len(known)), np.float32)
                theirs[rows[hit], at[hit]] = 1
                both = ours @ theirs.T
                union = lengths[:, None] + sizes - both
                whole = (lengths[:, None] < FINE_SKETCH) & (sizes < FINE_SKETCH)
                likely = np.where(whole, 100 * both >= SIMILAR_PERCENT * union, both >= FINE_ESTIMATE * np.minimum(FINE_SKETCH, union))
                x, y = np.nonzero(likely & (part["component"].to_numpy()[:, None] != groups))
                pairs = pd.DataFrame({"one": part["id"].to_numpy()[x], "other": ids[y], "group": np.where(whole[x, y], groups[y], ids[y]), "whole": whole[x, y]})
                pairs = pairs.sort_values("other").drop_duplicates(["one", "group", "whole"])
                found.append(pd.DataFrame({"a": pairs[["one", "other"]].min(axis=1), "b": pairs[["one", "other"]].max(axis=1)}))
        return pd.concat(found)

    grouped = asked.groupBy("crowd", "part", "block").cogroup(members.groupBy("other_crowd", "other_part", "other_block"))
    return grouped.applyInPandas(compare, "a bigint, b bigint")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose sketches estimate a similarity of at least ``MIN_ESTIMATE``, with the estimate.

    The smallest values of both sketches together are a sketch of the union;
    the share of them that both sets hold estimates the similarity.
    """
    side = sketches.select("id", "sketch", "n_shingles")
    joined = pairs.join(side.toDF("a", "sketch_a", "n_a"), "a").join(side.toDF("b", "sketch_b", "n_b"), "b")
    both = F.size(F.array_intersect("sketch_a", "sketch_b"))
    union = F.least(F.lit(SKETCH), F.size(F.array_union("sketch_a", "sketch_b")))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT
    return joined.filter(fits & (both >= union * MIN_ESTIMATE)).select("a", "b", (both / union).alias("estimate"))


def link_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Group similar documents: a row for each with ``key``, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``words``-word shingles (A-Z in lower case) have a
    Jaccard similarity of at least 0.8.  ``component_id`` is the smallest key reachable over links, and
    the document that carries it is kept.  A null or blank text has an empty
    set and is linked with nothing.  ``key`` must be an integer without
    repeats; other columns are ignored.
    """
    texts = df.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    sketched = written(sketch_documents(texts, "id", "text", words), "near-duplicates")
    classes = (
        sketched.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
    )
    classes = written(classes, "near-duplicates")
    lists = written(_rare_postings(classes), "near-duplicates")
    links = _connecting(_candidates(lists), classes, texts, words)

    crowds = written(_crowds(lists), "near-duplicates")
    typical = crowds.filter("crowd != id").select(F.col("crowd").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(_confirm(typical, classes, texts, words)))
    met = _closest_met(_placed(crowds, groups), classes)
    groups = connected_components(groups.union(_confirm(met, classes, texts, words)), *groups.columns)
    rest = _stray_pairs(_placed(crowds, groups), groups, texts, words)
    groups = connected_components(groups.union(_confirm(rest, classes, texts, words)), *groups.columns)

    named = classes.select("digest", F.col("id").alias("node")).join(groups, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"))
    return sketched.join(named, "digest", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over all documents."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))
