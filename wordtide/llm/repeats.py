"""Passages that repeat across documents, found with a sparse suffix array.

A suffix (the rest of a text from some word on) is retained only where the
hash of its first 35 words is the smallest among 16 neighbours.  Texts that share
50 words share at least one such position, and nothing but the words themselves decides it.  The
retained suffixes of all documents are sorted, and those that begin like another
one show where texts may repeat.  Only there, every window of 50 words is sorted in the same
way and matched with the equal window before it, so a text that shares fewer words never
hides one that shares 50.  Neighbouring matches on the same pair of texts join into one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import chunks, run_hashes, sliding, split_runs, written
from wordtide.session import parallelism, read_table

PASSAGE_WORDS = 50
SUFFIX_WORDS = 35
NEIGHBOURHOOD = PASSAGE_WORDS - SUFFIX_WORDS + 1
_NONE = np.uint64(2**64 - 1)

_MATCH, _FIRST, _LAST = 0, 1, 2


def retained_suffixes(df: DataFrame) -> DataFrame:
    """Positions (``prefix`` hash, ``id``, ``at`` word) at which suffixes of the texts are retained."""

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                words = split_runs(chunk)
                prefixes = run_hashes(words.hashes, SUFFIX_WORDS)
                if not len(prefixes):
                    continue
                rows = words.row_of
                whole = rows[: len(prefixes)] == rows[SUFFIX_WORDS - 1 :]
                whole &= np.diff(words.first)[rows[: len(prefixes)]] >= PASSAGE_WORDS
                prefixes[~whole] = _NONE
                least = sliding(np.minimum, np.append(prefixes, np.full(NEIGHBOURHOOD - 1, _NONE)), NEIGHBOURHOOD)
                around = sliding(np.maximum, np.append(np.zeros(NEIGHBOURHOOD - 1, np.uint64), least), NEIGHBOURHOOD)
                at = np.flatnonzero(whole & (around == prefixes))
                row = rows[at]
                ids = batch.column(0).take(pa.array(row + chunk.first_row))
                columns = [pa.array(prefixes[at].view(np.int64)), ids, pa.array((at - words.first[row]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["prefix", "id", "at"])

    return df.mapInArrow(retain, "prefix bigint, id bigint, at int")


def neighbour_matches(suffixes: DataFrame) -> DataFrame:
    """Each suffix with the same ``prefix`` hash as the one sorted before it, with that one's place.

    The sort key ends with the place, so suffixes that begin alike may spread
    over many tasks.  Each task also reports its first and last suffix, which
    decides the comparisons across task borders.
    """
    names = ["kind", "task", "prefix", "id", "at", "earlier_id", "earlier_at"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last = TaskContext.get().partitionId(), None

        def rows(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
            n = len(columns[0])
            arrays = [pa.array(np.full(n, kind, np.int32)), pa.array(np.full(n, task, np.int32))]
            return pa.RecordBatch.from_arrays([*arrays, *map(pa.array, columns)], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            prefix, ids, at = (column.to_numpy() for column in batch.columns)
            if last is None:
                yield rows(_FIRST, prefix[:1], ids[:1], at[:1], ids[:1], at[:1])
            else:
                prefix, ids, at = (np.concatenate(pair) for pair in zip(last, (prefix, ids, at), strict=True))
            same = np.flatnonzero(prefix[1:] == prefix[:-1]) + 1
            yield rows(_MATCH, prefix[same], ids[same], at[same], ids[same - 1], at[same - 1])
            last = prefix[-1:], ids[-1:], at[-1:]
        if last is not None:
            yield rows(_LAST, *last, *last[1:])

    schema = "kind int, task int, prefix bigint, id bigint, at int, earlier_id bigint, earlier_at int"
    order = ["prefix", "id", "at"]
    ranged = suffixes.repartitionByRange(parallelism(suffixes.sparkSession), *order).sortWithinPartitions(*order)
    found = written(ranged.mapInArrow(compare, schema), "repeats")

    # two rows for each task
    border = Window.orderBy("task", "kind")
    place = F.struct("prefix", "id", "at")
    across = (
        found.filter(F.col("kind") != _MATCH)
        .withColumn("before", F.lag(place).over(border))
        .filter((F.col("kind") == _FIRST) & (F.col("before.prefix") == F.col("prefix")))
        .select("id", "at", F.col("before.id").alias("earlier_id"), F.col("before.at").alias("earlier_at"))
    )
    return found.filter(F.col("kind") == _MATCH).select("id", "at", "earlier_id", "earlier_at").union(across)


def shared_windows(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """All windows of 50 words around matched suffixes, as suffixes whose ``prefix`` is the hash of 50 words.

    Every window that two texts share is among them for both texts.
    """
    own, other = F.struct("id", "at"), F.struct(F.col("earlier_id").alias("id"), F.col("earlier_at").alias("at"))
    places = matches.select(F.explode(F.array(own, other)).alias("place")).select("place.*")
    by_text = places.groupBy("id").agg(F.collect_set("at").alias("places"))
    joined = texts.join(by_text, "id").select("id", "text", "places")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                words = split_runs(chunk)
                hashes = run_hashes(words.hashes, PASSAGE_WORDS)
                places = batch.column(2).slice(chunk.first_row, chunk.rows)
                row = np.repeat(np.arange(chunk.rows), places.value_lengths().to_numpy())
                at = words.first[row] + places.flatten().to_numpy()
                low = np.maximum(at - NEIGHBOURHOOD + 1, words.first[row])
                high = np.maximum(np.minimum(at, words.first[row + 1] - PASSAGE_WORDS) + 1, low)
                n = len(words.hashes) + 1
                found = np.flatnonzero(np.cumsum(np.bincount(low, minlength=n) - np.bincount(high, minlength=n)))
                row = words.row_of[found]
                ids = batch.column(0).take(pa.array(row + chunk.first_row))
                columns = [pa.array(hashes[found].view(np.int64)), ids, pa.array((found - words.first[row]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["prefix", "id", "at"])

    return joined.mapInArrow(windows, "prefix bigint, id bigint, at int")


def _joined(matches: DataFrame) -> DataFrame:
    """Matched windows of the same two texts at the same distance whose words touch, as one row (start, end)."""
    pair = ["id", "earlier_id", "shift"]
    along = Window.partitionBy(*pair).orderBy("at")
    fresh = F.coalesce(F.col("at") - F.lag("at").over(along) > PASSAGE_WORDS, F.lit(True))
    return (
        matches.withColumn("shift", F.col("at") - F.col("earlier_at"))
        .withColumn("fresh", fresh.cast("int"))
        .withColumn("stretch", F.sum("fresh").over(along))
        .groupBy(*pair, "stretch")
        .agg(F.min("at").alias("start"), (F.max("at") + PASSAGE_WORDS).alias("end"))
        .drop("stretch")
    )


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 50 words that also stand in an earlier place.

    Returns a row for each passage: ``key``, ``start`` (words before it), ``n_words``, and the
    place ``earlier_key`` and ``earlier_start`` of an equal passage.  Earlier
    means a smaller key or the same document further up, so the first copy of a
    passage is never the subject of a row.  Words are compared by 64-bit hashes of 50
    words, white space is ignored.  Passages of one document may overlap; together they hold every word of it that lies
    in 50 repeated ones.  Null, blank and short texts have none.
    ``key`` must be an integer without repeats; other columns are ignored.
    """
    texts = df.select(F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    stretches = _joined(neighbour_matches(shared_windows(neighbour_matches(retained_suffixes(texts)), texts)))
    return stretches.select(
        F.col("id").alias(key),
        "start",
        (F.col("end") - F.col("start")).alias("n_words"),
        F.col("earlier_id").alias(f"earlier_{key}"),
        (F.col("start") - F.col("shift")).alias("earlier_start"),
    )


def remove_passages(df: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the passages out of their documents; all rows and other columns stay as they are."""
    cuts = passages.groupBy(key).agg(F.collect_list(F.struct("start", "n_words")).alias("_cuts"))
    joined = df.join(cuts, key, "left").select(*df.columns, "_cuts")
    at, names = df.columns.index(text), df.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column(at), batch.column(len(names))
            rows = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            changed = {}
            for row in rows.tolist():
                for chunk in chunks(texts.slice(row, 1)):
                    changed[row] = _without(chunk.data, split_runs(chunk).starts, cuts[row].as_py())
            new = [changed[i] if i in changed else t.as_py() for i, t in enumerate(texts)] if changed else texts
            columns = [*batch.columns[:at], pa.array(new, texts.type), *batch.columns[at + 1 : len(names)]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(remove, df.schema)


def _without(data: np.ndarray, starts: np.ndarray, cuts: list[dict]) -> str:
    bounds = np.append(starts, len(data))
    keep = np.ones(len(data), bool)
    for cut in cuts:
        keep[bounds[cut["start"]] : bounds[cut["start"] + cut["n_words"]]] = False
    return data[keep].tobytes().decode()


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
