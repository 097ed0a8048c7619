"""Output tables of a streaming job, written idempotently.

``foreachBatch`` bodies write what a batch adds under
``<run folder>/<table>/batch=<id>``.  Writing a batch again (a replay after
a restart: Spark re-runs the last uncommitted batch with the same id)
overwrites the same folder, so a replay changes nothing.  Reading a table
across all batches gives the published output.  What a query has to remember
lies in Spark's own state store.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchTables:
    """Outputs of one streaming run below ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, name)
        return base if batch_id is None else os.path.join(base, f"batch={batch_id}")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        # counts of many windows pack far better than with the default
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name, batch_id))

    def version(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        """What ``batch_id`` wrote; empty before the first batch.

        A batch that is missing after that is an error.
        """
        if batch_id < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, batch_id))

    def all_batches(self, name: str, schema: StructType | str, where: Column | None = None) -> DataFrame:
        """Every batch's rows of an output table (without the batch column).

        ``where`` selects batches by their id, the column ``batch``.
        """
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if where is not None:
            df = df.filter(where)
        return df.select(*[f.name for f in self.spark.createDataFrame([], schema).schema.fields])

    def before(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        """Rows of ``name`` written by batches before ``batch_id``."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if "batch" not in df.columns:
            return self.spark.createDataFrame([], schema)
        cols = [f.name for f in self.spark.createDataFrame([], schema).schema.fields]
        return df.filter(F.col("batch") < batch_id).select(*cols)

    def last_batch(self, name: str, where: Column | None = None) -> int | None:
        """Id of the newest batch, of those that ``where`` selects, that wrote rows of ``name``."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        if "batch" not in df.columns:
            return None
        return (df if where is None else df.filter(where)).select(F.max("batch")).first()[0]
