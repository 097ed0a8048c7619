"""A Merkle manifest of a dataset: every row gets a proof that leads from its digest to one root.

Rows are leaves of a tree for each group (for example a source), and the roots
of the groups are leaves of one tree above them.  Every 16 consecutive nodes
hash to the node above.

Leaves are cut into blocks of 16 ** 3.  A block hashes its own subtree; above
that the blocks work like processors in a butterfly network: in each round, up
to 16 blocks that sit at the same place in neighbouring subtrees swap the roots
of these subtrees, and each of them hashes the common parent for itself.  After
the last round every block knows all siblings on its way to the root, so no
second pass leads back down the tree.  No task holds more than one block or one
swap, however large a group is.

A proof is a list of strings, one for each level: the digests of the run that
holds the row's node, with ``*`` in place of that node.  ``fold_proof`` hashes
its way up from any digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import written
from wordtide.operators.scan import running_aggregate
from wordtide.session import read_table

FANOUT = 16
BLOCK_LEVELS = 3
DIGEST = 64


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, a null as ``-``."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that ``proof`` leads to from ``digest``."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level, from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("*"), F.lit("")), 256)


def _without(run: Column, place: Column) -> Column:
    """A run of digests with ``*`` in place of the one at ``place`` (from 0)."""
    return F.overlay(run, F.lit("*"), (place * DIGEST + 1).cast("int"), F.lit(DIGEST))


def _blocks(df: DataFrame, digest: str, order: list[str], fanout: int, levels: int) -> DataFrame:
    """One row for each block of ``fanout ** levels`` leaves of a ``_group``, with its subtree.

    ``_runs<level>`` holds the joined digests of every run of a level; it is null
    above the root of a group that fits into one block.
    """
    placed = running_aggregate(df, ["_group"], [*order, digest], F.lit(1), "_place")
    leaf = F.struct(F.col("_place").alias("_place"), *(F.col(f"`{c}`") for c in df.columns if c != "_group"))
    blocks = placed.groupBy("_group", F.floor((F.col("_place") - 1) / fanout**levels).alias("_block")).agg(
        F.array_sort(F.collect_list(leaf)).alias("_leaves")
    )
    blocks = blocks.withColumn("_nodes", F.col("_leaves").getField(digest))
    for level in range(levels):
        starts = F.sequence(F.lit(1), F.size("_nodes"), F.lit(fanout))
        runs = F.transform(starts, lambda start: F.array_join(F.slice("_nodes", start, fanout), ""))
        # a later block has neighbours, so its subtree has its full height even with a single leaf
        blocks = blocks.withColumn(f"_runs{level}", F.when((F.col("_block") > 0) | (F.size("_nodes") > 1), runs))
        above = F.transform(f"_runs{level}", lambda run: F.sha2(run, 256))
        blocks = blocks.withColumn("_nodes", F.coalesce(above, "_nodes"))
    return written(blocks.withColumn("_node", F.element_at("_nodes", 1)).drop("_nodes"), "manifest")


def _climb(blocks: DataFrame, fanout: int) -> DataFrame:
    """Swap subtree roots round by round: each block's ``_root`` and its ``_proof`` above the block."""
    roots = blocks.select("_group", "_block", "_node")
    sizes = roots.groupBy("_group").agg((F.max("_block") + 1).alias("_total"))
    most = sizes.agg(F.max("_total")).first()[0] or 0
    state = roots.join(sizes, "_group").withColumn("_proof", F.array().cast("array<string>"))
    width = 1
    while width < most:
        # the block's subtree, its place in the run of subtrees, and the lane: the block's own place in the subtree
        subtree, lane = F.floor(F.col("_block") / width), F.col("_block") % width
        run, place = F.floor(subtree / fanout), subtree % fanout
        there = F.least(F.lit(width), F.col("_total") - subtree * width)
        # the last subtree may lack blocks; those it has also speak in the lanes of the missing ones
        lanes = F.when(place > 0, F.sequence(lane, F.lit(width - 1).cast("bigint"), there)).otherwise(F.array(lane))
        speaking = state.withColumns({"_run": run, "_at": place, "_own": lane}).withColumn("_lane", F.explode(lanes))
        swap = Window.partitionBy("_group", "_run", "_lane").orderBy("_at").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        heard = speaking.withColumn("_heard", F.array_join(F.collect_list("_node").over(swap), "")).filter("_lane = _own")
        climbs = F.col("_total") > width
        state = heard.select(
            "_group",
            "_block",
            "_total",
            F.when(climbs, F.sha2("_heard", 256)).otherwise(F.col("_node")).alias("_node"),
            F.when(climbs, F.array_append("_proof", _without(F.col("_heard"), F.col("_at")))).otherwise(F.col("_proof")).alias("_proof"),
        )
        width *= fanout
    return state.select("_group", "_block", F.col("_node").alias("_root"), "_proof")


def _leaves(blocks: DataFrame, above: DataFrame, columns: list[str], fanout: int, levels: int) -> DataFrame:
    """Back to one row for each leaf, with the columns of ``above`` and the whole ``proof``."""

    def proven(leaf: Column, place: Column) -> Column:
        steps = [
            _without(F.element_at(f"_runs{level}", (F.floor(place / fanout ** (level + 1)) + 1).cast("int")), F.floor(place / fanout**level) % fanout)
            for level in range(levels)
        ]
        return F.struct(*(leaf.getField(c).alias(c) for c in columns), F.array_compact(F.array(*steps)).alias("_below"))

    rows = blocks.join(above, ["_group", "_block"]).withColumn("_leaf", F.explode(F.transform("_leaves", proven)))
    proof = F.concat("_leaf._below", "_proof").alias("proof")
    return rows.select("_group", *(F.col("_leaf").getField(c).alias(c) for c in columns), *above.drop("_group", "_block", "_proof").columns, proof)


def merkle_manifest(
    df: DataFrame, digest: str, order: str, group: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of the dataset) and the row's ``proof``.

    ``digest`` names a column of hexadecimal SHA-256 digests.  In a group the
    leaves follow ``order``, nulls first, and rows with equal values follow
    their digests; groups follow the bytes of their names, a null group first.
    Repeated rows are leaves of their own.  All columns of ``df`` travel through
    the tree and must be sortable, so pass digests and keys rather than texts.
    Columns with one of the three new names are replaced; names that start with
    ``_`` are reserved.  An empty table has an empty manifest.
    """
    rows = df.drop("subroot", "root", "proof")
    # a mark in front of every name keeps a null group apart from an empty name
    grouped = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    blocks = _blocks(grouped, digest, [order], fanout, block_levels)
    above = written(_climb(blocks, fanout), "manifest").withColumnRenamed("_root", "subroot")

    groups = above.filter("_block = 0").select(F.lit("").alias("_group"), F.col("_group").alias("name"), "subroot")
    top = _blocks(groups, "subroot", ["name"], fanout, block_levels)
    roots = _leaves(top, _climb(top, fanout), ["name"], fanout, block_levels)
    roots = roots.select(F.col("name").alias("_group"), F.col("_root").alias("root"), F.col("proof").alias("_top"))
    above = above.join(roots, "_group").withColumn("_proof", F.concat("_proof", "_top")).drop("_top")
    return _leaves(blocks, above, rows.columns, fanout, block_levels).drop("_group")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents by source, and a trial of it on rows that were tampered with.

    In a fifth of the documents, picked by a checksum of the id, the capital
    letters A-Z of the text are lower-cased.  ``folded_root`` is where the
    original proof leads from such a row, and ``verified`` whether that is the root.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = documents.select(
        "doc_id",
        "source",
        row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(picked, row_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("tampered"),
    )
    proven = merkle_manifest(leaves, "leaf", "doc_id", "source")
    folded = proven.withColumn("folded_root", fold_proof(F.coalesce("tampered", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
