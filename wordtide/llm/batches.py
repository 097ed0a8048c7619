"""Word and n-gram hashes for whole Arrow batches, and intermediate tables.

The functions here work on the byte buffer of a string column, so that a task
handles millions of words with a few array operations and no Python loop over
words.  A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; these are single bytes in UTF-8, so no
character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from wordtide.session import run_folder

CHUNK_BYTES = 1 << 20
# Spark and the Python worker of a task each hold a batch several times over
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = np.arange(256) == 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = _series(256, 1)
_PLACE = _series(4096, 1000)
_RUN = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Chunk:
    """The texts of some neighbouring rows: their bytes one after another."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of about ``chunk_bytes``; a null counts as an empty text.

    A text is never cut: one that is longer than ``chunk_bytes`` is a chunk of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Runs:
    """Words or lines of a chunk in order: byte ranges, 64-bit hashes, and where those of each row begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_runs(chunk: Chunk, separators: np.ndarray = SPACE, lower: bool = False) -> Runs:
    """Find and hash the runs of bytes between separators: words, or lines with ``NEWLINE``.

    Empty runs are left out.  ``lower`` ignores the case of A-Z.
    """
    data = LOWER[chunk.data] if lower else chunk.data
    space = separators[data]
    before = np.concatenate(([True], space[:-1])) if len(data) else space.copy()
    bounds = chunk.offsets[:-1][chunk.offsets[:-1] < len(data)]
    before[bounds] = True
    after = np.concatenate((space[1:], [True])) if len(data) else space.copy()
    after[chunk.offsets[1:][chunk.offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(starts, chunk.offsets)
    if not len(starts):
        return Runs(starts, ends, np.zeros(0, np.uint64), first)
    used = data[starts[0] :]
    place = np.arange(len(used)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(data))))
    value = _BYTE[used] * _PLACE[place & 4095]
    if place.max() > 4095:
        value *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
    value[space[starts[0] :]] = 0
    sums = np.add.reduceat(value, starts - starts[0])
    return Runs(starts, ends, mix(sums + (ends - starts).astype(np.uint64)), first)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` neighbouring items that begin at each position (fewer positions than items)."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total, covered, block, size, factor = None, 0, hashes, 1, _RUN
    power = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                total = block if total is None else total[: len(block) - covered] + power * block[covered:]
                covered += size
                power = power * factor
            if covered == length:
                return mix(total[: len(hashes) - length + 1])
            block = block[:-size] + factor * block[size:]
            factor = factor * factor
            size *= 2


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def schema_with(df: DataFrame, **columns: str) -> StructType:
    """Schema of ``df`` followed by new columns, given as name=type."""
    return StructType([*df.schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in columns.items())])


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage with a copy that all executors can reach, so a lost
    executor costs only its own tasks, and later steps that read the table
    several times see the same rows in the same order.

    Python functions in ``df`` get Arrow batches of about ``BATCH_BYTES``, whatever the length of the texts.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(folder)
