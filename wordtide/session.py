"""Session helpers: table loading and the shared folder for checkpoints.

Jobs that keep state (streaming queries, materialised intermediate tables)
write below the folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; the library never invents a local folder,
so a job fails clearly when the cluster has none configured.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# packed texts whose words one task counts
TEXT_BYTES = 3_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from the session settings."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir points at a per-application sub folder; keep its parent
        root = os.path.dirname(root.rstrip("/"))
    else:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stateful jobs need a shared folder "
            "for checkpoints and intermediate tables"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the cluster's checkpoint folder.

    Spark applies ``spark.checkpoint.dir`` when the context starts; a value
    set later in the session is applied here.  Returns the folder root.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the shared checkpoint folder.

    Passing the same ``run_id`` again resumes that run (its checkpoints and
    output tables are reused); leaving it out starts a fresh run.
    """
    return os.path.join(checkpoint_root(spark), "wordtide", job, run_id or uuid.uuid4().hex)


def text_partitions(table: DataFrame) -> int:
    """Number of partitions for work that turns every text of ``table`` into many rows.

    A task that counts the words of its texts needs up to a hundred times the memory of the packed
    texts.  So it takes a sixteenth of what a task reads from the table's files, and at most
    ``TEXT_BYTES``: on a larger table Spark reads more with each task, which must not make
    the counting tasks larger.
    """
    size = 0
    if table.inputFiles():
        files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = files.agg(F.sum("file_size")).first()[0] or 0
    return max(16 * table.rdd.getNumPartitions(), size // TEXT_BYTES)


def parallelism(spark: SparkSession) -> int:
    """Number of partitions to spread narrow inputs over."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
