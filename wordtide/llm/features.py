"""Hashed n-gram features of whole texts and bounded samples of them for training."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import LOWER, Chunk, chunks, mix

Featurizer = Callable[[Chunk], np.ndarray]
ROWS_AT_ONCE = 64


def row_counts(rows: np.ndarray, buckets: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """Dense counts: how often each bucket occurs in each row."""
    return np.bincount(rows * width + buckets, minlength=n_rows * width).reshape(n_rows, width).astype(np.float32)


def byte_ngrams(chunk: Chunk, length: int, width: int, fold: np.ndarray = LOWER) -> np.ndarray:
    """Counts of hashed byte n-grams, a matrix of (rows, ``width``); ``fold`` maps bytes first.

    No n-gram crosses from one text into the next.
    """
    data = fold[chunk.data].astype(np.uint64)
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros((chunk.rows, width), np.float32)
    code = data[:n].copy()
    for i in range(1, length):
        code = (code << np.uint64(8)) | data[i : i + n]
    rows = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
    whole = rows[:n] == rows[length - 1 :]
    buckets = (mix(code[whole]) % np.uint64(width)).astype(np.int64)
    return row_counts(rows[:n][whole], buckets, chunk.rows, width)


def small_chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Chunks of at most ``ROWS_AT_ONCE`` rows, which bounds the dense matrices."""
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for chunk in chunks(texts.slice(start, ROWS_AT_ONCE)):
            yield Chunk(start + chunk.first_row, chunk.data, chunk.offsets)


@dataclass
class SparseRows:
    """Rows of hashed counts that are mostly zero: the place and value of every other entry."""

    n_rows: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def block(self, start: int, end: int) -> np.ndarray:
        """The columns from ``start`` to ``end`` as a dense matrix."""
        own = (self.columns >= start) & (self.columns < end)
        matrix = np.zeros((self.n_rows, end - start), np.float32)
        matrix[self.rows[own], self.columns[own] - start] = self.values[own]
        return matrix

    def blocks(self, columns: int = 1024) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, self.width, columns):
            end = min(start + columns, self.width)
            yield slice(start, end), self.block(start, end)

    def take(self, wanted: np.ndarray) -> SparseRows:
        """The rows ``wanted``, in that order."""
        place = np.full(self.n_rows, -1, np.int32)
        place[wanted] = np.arange(len(wanted))
        own = place[self.rows] >= 0
        return SparseRows(len(wanted), self.width, place[self.rows[own]], self.columns[own], self.values[own])


def about(key: str, max_rows: int, total: int) -> Column:
    """Selects about ``max_rows`` of ``total`` rows by a hash of ``key``, the same ones each time."""
    bound = int(2**31 * min(1.0, max_rows / max(total, 1)))
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**31)) < bound


def text_features(df: DataFrame, text: str, labels: list[str], featurizer: Featurizer) -> tuple[SparseRows, pd.DataFrame]:
    """Features and labels of all rows of a small table, on the calling machine.

    Only bucket counts are moved, never texts, so the memory needed is bounded by the
    number of rows and buckets.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [], []
            for chunk in small_chunks(batch.column(batch.schema.get_field_index("_text"))):
                counts = featurizer(chunk)
                for i in range(chunk.rows):
                    found = np.flatnonzero(counts[i])
                    columns.append(found.astype(np.int32))
                    values.append(counts[i][found])
            rest = [batch.column(batch.schema.get_field_index(name)) for name in labels]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(columns, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                names=[*labels, "_columns", "_values"],
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in df.select(*labels).dtypes)
    found = (
        df.select(*labels, F.col(text).alias("_text"))
        .mapInArrow(featurize, f"{schema}, _columns array<int>, _values array<float>")
        .toArrow()
    )
    width = featurizer(Chunk(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]
    columns = found["_columns"].combine_chunks()
    lengths = columns.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(found.num_rows, dtype=np.int32), lengths)
    values = found["_values"].combine_chunks().flatten().to_numpy()
    return SparseRows(found.num_rows, width, rows, columns.flatten().to_numpy(), values), found.select(labels).to_pandas()


def sample_features(
    labelled: DataFrame, key: str, text: str, labels: list[str], featurizer: Featurizer, max_rows: int
) -> tuple[np.ndarray, pd.DataFrame]:
    """Features of about ``max_rows`` labelled rows as a dense matrix, and their labels."""
    picked = labelled.filter(about(key, max_rows, labelled.count()))
    counts, found = text_features(picked, text, labels, featurizer)
    return counts.block(0, counts.width), found
