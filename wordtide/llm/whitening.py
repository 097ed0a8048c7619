"""Whitening of vectors with distributed block matrices.

The rows are numbered and cut into blocks of 1024.  Multiplying the centred
blocks by their own transpose gives the scatter matrix, whose eigenvectors are
found on the calling machine (it is as small as the vectors are long), and
multiplying the blocks by the whitening matrix projects every row.

A product of tall matrices has a single block, which would bring all rows to
one task.  So the blocks are laid out on a square grid first: the scatter
matrix comes in one part for each cell of the grid, and the parts are added up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import written
from wordtide.operators.scan import global_row_number
from wordtide.session import read_table

COMPONENTS = 32
BLOCK_ROWS = 1024
# directions with a smaller share of the variance are constant but for rounding
LEAST_SHARE = 1e-10


@dataclass
class Moments:
    """Number of rows, sums of each dimension, and the covariance (divisor: number of rows)."""

    n: int
    sums: list
    covariance: np.ndarray


@dataclass
class Whitening:
    """Moments of the rows, and the leading eigenvalues with their unit eigenvectors as columns."""

    moments: Moments
    values: np.ndarray
    directions: np.ndarray


def finite_vector(vector: str) -> Column:
    """True for a vector that is neither null nor empty and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def row_blocks(df: DataFrame, vector: str, order: str) -> DataFrame:
    """Cut the rows into blocks: ``_block``, the ``rows`` and their ``vectors``, all in one order."""
    numbered = global_row_number(df, [order], "_row")
    row = F.struct("_row", F.struct(*(F.col(f"`{c}`") for c in df.columns if c != vector)).alias("row"), F.col(vector).alias("vector"))
    blocks = numbered.groupBy(F.floor((F.col("_row") - 1) / BLOCK_ROWS).alias("_block")).agg(F.array_sort(F.collect_list(row)).alias("_all"))
    return written(blocks.select("_block", F.col("_all.row").alias("rows"), F.col("_all.vector").alias("vectors")), "whitening")


def _centred(blocks: DataFrame, vectors: str, moments: Moments) -> DataFrame:
    """Each block as a row-major matrix of deviations from the mean."""
    mean = F.array(*(F.lit(total / moments.n) for total in moments.sums))
    rows = F.transform(vectors, lambda row: F.zip_with(row, mean, lambda x, m: x - m))
    return blocks.select("_block", F.size(vectors).alias("height"), F.flatten(rows).alias("values"))


def covariance(blocks: DataFrame, vectors: str) -> Moments:
    """Moments of all vectors of a table of blocks; they must be of one length."""
    entries = blocks.select(F.explode(vectors).alias("row")).select(F.posexplode("row"))
    found = entries.groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    if not found:
        return Moments(0, [], np.zeros((0, 0)))
    if found[0].n != found[-1].n:
        raise ValueError("the vectors differ in length")
    moments, width = Moments(found[0].n, [r.total for r in found], np.zeros(0)), len(found)
    count = math.ceil(moments.n / BLOCK_ROWS)
    side = math.ceil(math.sqrt(count))
    centred = _centred(blocks, vectors, moments).rdd
    # block b of the rows meets its transpose only in cell (b % side, b // side)
    left = centred.map(lambda b: ((b[0] % side, b[0]), DenseMatrix(width, b.height, b["values"])))
    right = centred.map(lambda b: ((b[0], b[0] // side), DenseMatrix(b.height, width, b["values"], True)))
    transposed = BlockMatrix(left, width, BLOCK_ROWS, side * width, count * BLOCK_ROWS)
    parts = transposed.multiply(BlockMatrix(right, BLOCK_ROWS, width, count * BLOCK_ROWS, side * width)).blocks
    moments.covariance = parts.map(lambda part: part[1].toArray()).treeReduce(np.add) / moments.n
    return moments


def fit_whitening(blocks: DataFrame, vectors: str = "vectors", components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions of largest variance, fewer if the vectors vary in fewer."""
    moments = covariance(blocks, vectors)
    values, directions = np.linalg.eigh(moments.covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * values.sum()]
    return Whitening(moments, values[order], directions[:, order])


def project(blocks: DataFrame, model: Whitening, vectors: str = "vectors") -> DataFrame:
    """Add ``whitened`` to every block: one vector of uncorrelated entries of unit variance for each row."""
    width, kept = model.directions.shape
    if not kept:
        return blocks.withColumn("whitened", F.transform(vectors, lambda _: F.array().cast("array<double>")))
    count = math.ceil(model.moments.n / BLOCK_ROWS)
    side = math.ceil(math.sqrt(count))
    matrix = (model.directions / np.sqrt(model.values)).flatten("F")
    # row-major order of the grid; the whitening matrix stands once for each column of it
    cells = _centred(blocks, vectors, model.moments).rdd.map(
        lambda b: (divmod(b[0], side), DenseMatrix(b.height, width, b["values"], True))
    )
    diagonal = blocks.sparkSession.sparkContext.range(side).map(lambda i: ((i, i), DenseMatrix(width, kept, matrix)))
    rows = BlockMatrix(cells, BLOCK_ROWS, width, math.ceil(count / side) * BLOCK_ROWS, side * width)
    product = rows.multiply(BlockMatrix(diagonal, width, kept, side * width, side * kept)).blocks
    whitened = product.map(lambda cell: (cell[0][0] * side + cell[0][1], cell[1].toArray().tolist()))
    table = blocks.sparkSession.createDataFrame(whitened, "_block bigint, whitened array<array<double>>")
    return written(blocks.join(table, "_block"), "whitening")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of all embeddings, on a fixed grid of 64 steps for each unit.

    Vectors that are null or hold null, infinite or undefined entries are left
    out.  ``deviation`` is exact; it is null where it does not fit into 64 bits.
    ``identity_error`` says how far the covariance of the result is from the identity.
    """
    embeddings = read_table(spark, tables_dir, "embeddings").filter(finite_vector("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    blocks = row_blocks(embeddings.select("vec_id", steps.alias("x")), "x", "vec_id")
    model = fit_whitening(blocks)
    moments = model.moments
    result = project(blocks, model)
    spread = covariance(result, "whitened").covariance
    error = float(np.abs(spread - np.eye(len(spread))).max()) if len(spread) else 0.0

    sums = F.array(*(F.lit(total) for total in moments.sums)).cast("array<bigint>")
    away = F.zip_with("vector", sums, lambda x, total: (x * moments.n - total).cast("decimal(19,0)"))
    squares = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(v)) for v in model.values / np.trace(moments.covariance))).cast("array<double>")
    rows = result.select(F.inline(F.arrays_zip(F.col("rows.vec_id").alias("vec_id"), F.col("vectors").alias("vector"), "whitened")))
    rows = rows.toDF("vec_id", "vector", "whitened").withColumn("deviation", squares.try_cast("bigint"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "entry")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(moments.n).cast("bigint").alias("n"),
        "deviation",
        F.col("entry").alias("whitened"),
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
