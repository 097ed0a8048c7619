"""Packing of tokenised documents into sequences of fixed length by best-fit decreasing.

A document that is longer than a sequence is first cut into full sequences.
The rest are placed from long to short, each into the open sequence with the
least room that still fits it.  That rule depends only on how many pieces have
each length, so it runs on a histogram with one entry for each length, however many
documents there are; the pieces then look up their place by length and rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import schema_with, written
from wordtide.session import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
CACHED_SEGMENTS = 500_000
ROWS_AT_ONCE = 500

# white space belongs to the word after it, so these segments are encoded independently
_SEGMENT = re.compile(r"\s*\S+|\s+")
_NOT_UNICODE_SPACE = re.compile("[\x1c-\x1f]")


class RoomTree:
    """Segment tree over remaining capacities; finds the smallest one in use that fits a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room in use of at least ``length``."""
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``counts[n]`` pieces of each length n; returns runs of equally placed pieces.

    Columns of a run: length, rank of its first piece among the pieces of that
    length, pieces in each sequence, first sequence, offset of the first piece.
    Rows are sorted by length and rank.
    """
    tree, open_groups = RoomTree(capacity), {}
    runs, sequences = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            open_groups.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                room, first, count = capacity, sequences, -(-left // each)
                sequences += count
            else:
                first, count = open_groups[room].pop()
                if not open_groups[room]:
                    tree.mark(room, False)
            # the next piece of this length fits best where the last one went
            each = room // length
            full = min(count, left // each)
            if full:
                runs.append((length, rank, each, first, capacity - room))
                rank, left = rank + full * each, left - full * each
                leave(room - each * length, first, full)
            if left and full < count:
                runs.append((length, rank, left, first + full, capacity - room))
                leave(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(room, first + full, count - full)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


class ByteEncoder:
    """Byte-level BPE with a bounded memory of recent segments."""

    _loaded: dict[str, ByteEncoder] = {}

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.plain = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")")
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, file: str) -> ByteEncoder:
        if file not in cls._loaded:
            cls._loaded = {file: cls(SparkFiles.get(file))}
        return cls._loaded[file]

    def _ids(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens written in the text count as such."""
        if "<|" in text and self.special.search(text):
            parts = self.special.split(text)
            return b"".join(
                np.array([SPECIAL_TOKENS[p]], dtype="<u4").tobytes() if p in SPECIAL_TOKENS else self._encode_plain(p)
                for p in parts
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if _NOT_UNICODE_SPACE.search(text):
            return self._ids(text)
        segments = _SEGMENT.findall(text)
        known = self.known
        if len(known) > CACHED_SEGMENTS:
            known.clear()
        for segment in set(segments).difference(known):
            known[segment] = self._ids(segment)
        return b"".join(map(known.__getitem__, segments))


def cut_documents(df: DataFrame, ranks: str, key: str, text: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Tokenise every document, add the end token and cut it into pieces of at most ``capacity`` tokens.

    Each piece also carries the task that made it and its rank among the
    task's pieces of equal length.
    """
    df.sparkSession.sparkContext.addFile(ranks)
    file = os.path.basename(ranks)
    new = {"start": "bigint", "length": "bigint", "ids_crc32": "bigint", "doc_tokens": "bigint"}
    new |= {"task": "int", "local_rank": "bigint"} | ({"ids": "binary"} if keep_ids else {})
    source = df.select(key, text)
    names = [key, *new]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = ByteEncoder.load(file), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                rows, pieces = [], []
                for row, content in enumerate(batch.column(1).to_pylist()):
                    ids = encoder.encode(content or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        part = ids[4 * start : 4 * (start + capacity)]
                        length = len(part) // 4
                        rows.append(row)
                        pieces.append((start, length, zlib.crc32(part), total, task, seen[length], part))
                        seen[length] += 1
                columns = list(zip(*pieces, strict=True))[: len(new)]
                arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.binary()], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *arrays], names=names)

    return source.mapInArrow(cut, schema_with(source.select(key), **new))


def pack_documents(
    df: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    ``ranks`` is the path of a byte-level BPE rank file.  Returns a row for each piece: ``key``,
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and, with ``keep_ids``, the
    ``ids`` as little-endian unsigned 32-bit integers.  A null text counts as
    empty and holds the end token alone.  Repeated rows are packed each on
    their own.  An empty table gives no sequences.
    """
    pieces = written(cut_documents(df, ranks, key, text, capacity, keep_ids), "packing")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    # one row for each length, so at most ``capacity`` rows reach the driver
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row.length] = row.pieces
    runs = df.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("local_rank"))
    kept = [key, "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]
    ranked = ranked.select(*kept, "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        order = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(n)).to_numpy() for n in ("length", "rank"))
            run = table[np.searchsorted(order, (length << 48) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            sequence, offset = run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * length
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in kept]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema_with(ranked.select(*kept), sequence_id="bigint", offset="bigint"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, tables_dir, "documents"), ranks)
