"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves and each half is quantised with its own
codebook, so a pair of centroids names a cell.  A query visits cells in order
of the summed inner products of its halves with the two centroids, taken from a heap,
until the cells hold a fixed share of all vectors; the vectors of these cells
are then ranked by the exact inner product.  Neighbouring cells lie together on
pages, so that a task compares many queries with many vectors at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import schema_with, written
from wordtide.session import read_table

NEIGHBOURS = 20
CODEBOOK = 32
TRAINING_VECTORS = 10_000
PROBE_SHARE = 0.55
PAGE_VECTORS = 32_768
QUERIES_AT_ONCE = 16_384
QUERIES_AT_ONCE_IN_PAGE = 128


def usable(vector: str) -> F.Column:
    """True for a vector of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codebook(vectors: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """k-means; starts from rows spread evenly over the sample."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(size, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(vectors, centroids)
        for i in np.unique(nearest):
            centroids[i] = vectors[nearest == i].mean(axis=0)
    return centroids


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _matrix(column: pa.Array | pd.Series, dtype: type = np.float64) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), dtype=dtype)


class MultiIndex:
    """Two codebooks and, for each cell, how many vectors lie in it and in the cells before it."""

    def __init__(self, sample: np.ndarray):
        self.half = sample.shape[1] // 2
        self.first = _codebook(sample[:, : self.half], CODEBOOK)
        self.second = _codebook(sample[:, self.half :], CODEBOOK)
        self.sizes = np.zeros(len(self.first) * len(self.second), np.int64)
        self.before: list[int] = []

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest(vectors[:, : self.half], self.first) * len(self.second) + _nearest(vectors[:, self.half :], self.second)

    def visit(self, query: np.ndarray, wanted: int) -> dict[int, list[int]]:
        """The cells nearest to ``query`` that together hold at least ``wanted`` vectors, by page."""
        left, right = self.first @ query[: self.half], self.second @ query[self.half :]
        rows, columns = np.argsort(-left), np.argsort(-right)
        heap, seen = [(-left[rows[0]] - right[columns[0]], 0, 0)], 0
        pages: dict[int, list[int]] = {}
        before = self.before
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i] * len(columns) + columns[j])
            if size := int(self.sizes[cell]):
                seen += size
                for page in range(before[cell] // PAGE_VECTORS, (before[cell] + size - 1) // PAGE_VECTORS + 1):
                    pages.setdefault(page, []).append(cell)
            # every pair is pushed once: along the row, and down only from the first column
            if j + 1 < len(columns):
                heapq.heappush(heap, (-left[rows[i]] - right[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-left[rows[i + 1]] - right[columns[0]], i + 1, 0))
        return pages

    def count(self, sizes: dict[int, int]) -> None:
        for cell, size in sizes.items():
            self.sizes[cell] = size
        self.before = (np.cumsum(self.sizes) - self.sizes).tolist()


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, share: float = PROBE_SHARE
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, its own row left out.

    Returns query_id, rank (from 1), ``key`` and score (in double precision); equal
    scores are ordered by ``key``.  Vectors that are null, zero, or hold a null
    or non-finite component take no part, nor do those whose length is not the
    most common one.  Codebooks are fitted on about ``TRAINING_VECTORS`` vectors; every vector is indexed.
    """
    clean = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).filter(usable("v"))
    lengths = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    empty = "query_id bigint, rank int, " + key + " bigint, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], empty)
    total = lengths[0]["count"]
    clean = clean.filter(F.size("v") == lengths[0]["n"])
    bound = int(2**31 * min(1.0, TRAINING_VECTORS / total))
    sample = clean.filter(F.pmod(F.xxhash64(F.lit("codebook"), "id"), F.lit(2**31)) < max(bound, 1)).select("v").toArrow()
    if not sample.num_rows:
        sample = clean.select("v").limit(1).toArrow()
    index = MultiIndex(_matrix(sample["v"].combine_chunks()))

    # of equal vectors only the first k + 1 can be among anyone's k nearest
    equal = Window.partitionBy("v").orderBy("id")
    entries = clean.select("id", "v").withColumn("nth", F.row_number().over(equal)).filter(F.col("nth") <= k + 1).drop("nth")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["id", "v", "cell"])

    placed = written(entries.mapInArrow(assign, schema_with(entries, cell="bigint")), "neighbours")
    # at most one row for each pair of centroids
    index.count({row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()})
    wanted = max(int(index.sizes.sum() * share), 50 * k)
    n_queries = clean.filter("asks").count()
    parts = -(-n_queries // QUERIES_AT_ONCE)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pages = [list(index.visit(q, wanted).items()) for q in _matrix(batch.column(1))]
                kind = pa.map_(pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pages, kind)], names=["query_id", "q", "pages"])

    asked = clean.filter("asks").select(F.col("id").alias("query_id"), F.col("v").alias("q"))
    routed = (
        asked.repartition(vectors.sparkSession.sparkContext.defaultParallelism, "query_id")
        .mapInArrow(route, schema_with(asked, pages="map<bigint,array<int>>"))
        .select("query_id", "q", F.explode("pages").alias("page", "cells"), F.pmod(F.xxhash64("query_id"), F.lit(max(parts, 1))).alias("part"))
    )
    cells = vectors.sparkSession.createDataFrame(
        [(c, int(s), int(b)) for c, (s, b) in enumerate(zip(index.sizes, index.before, strict=True)) if s], "cell bigint, size bigint, before bigint"
    )
    # a large cell is spread over several pages by a hash of the key
    page = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), F.col("size"))) / PAGE_VECTORS)
    paged = placed.join(F.broadcast(cells), "cell").select(
        "id", "v", "cell", page.alias("page"), F.explode(F.array([F.lit(n).cast("bigint") for n in range(max(parts, 1))])).alias("part")
    )

    def rank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], key: [], "score": []}).astype({"query_id": "int64", key: "int64"})]
        if len(queries) and len(found):
            found = found.sort_values("cell", kind="stable")
            v, ids, cells = _matrix(found["v"]), found["id"].to_numpy(), found["cell"].to_numpy()
            for start in range(0, len(queries), QUERIES_AT_ONCE_IN_PAGE):
                part = queries.iloc[start : start + QUERIES_AT_ONCE_IN_PAGE]
                q = _matrix(part["q"])
                rough = _visited_products(q, part["cells"].tolist(), v, cells)
                parts.append(_best(q, part["query_id"].to_numpy(), v, ids, rough, k).rename(columns={"id": key}))
        return pd.concat(parts)

    ranked = (
        routed.groupBy("page", "part")
        .cogroup(paged.groupBy("page", "part"))
        .applyInPandas(rank, f"query_id bigint, {key} bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")


def _visited_products(q: np.ndarray, visits: list[np.ndarray], v: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Inner products of each query with the vectors of the cells it visits, minus infinity for all others.

    ``v`` is sorted by ``cells``.  Vectors of cells that a query doesn't visit are not compared with it.
    """
    asking = np.repeat(np.arange(len(q)), [len(found) for found in visits])
    visited = np.concatenate(visits)
    order = np.argsort(visited, kind="stable")
    asking, visited = asking[order], visited[order]
    products = np.full((len(q), len(v)), -np.inf)
    present, starts = np.unique(cells, return_index=True)
    for cell, start, end in zip(present, starts, [*starts[1:], len(v)], strict=True):
        rows = asking[np.searchsorted(visited, cell) : np.searchsorted(visited, cell, side="right")]
        products[rows, start:end] = q[rows] @ v[start:end].T
    return products


def _best(q: np.ndarray, query_ids: np.ndarray, v: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of one page for each query; sums run in one fixed order, so equal vectors score equally."""
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    cut = np.partition(rough, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -np.inf)
    row, column = np.nonzero((rough >= cut[:, None] - 1e-9 * (1 + np.abs(np.nan_to_num(cut, neginf=0)))[:, None]) & (rough > -np.inf))
    found = pd.DataFrame({"query_id": query_ids[row], "id": ids[column], "score": (q[row] * v[column]).sum(axis=1)})
    found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
