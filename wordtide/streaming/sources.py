"""Streaming sources and the run loop of replayable streaming jobs.

A landed table (a folder of Parquet files of topic records, uploaded files
or requests) is read as a file stream: every file is read once, in order,
and Spark's checkpoint remembers which files were done, so a restarted job
never reads a finished file again.  With a broker, the same jobs read
``format("kafka")`` instead (see :mod:`wordtide.sources.topics`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table is ``<folder>/<name>.parquet``, either one file or a folder of
    part files; ``pattern`` instead selects files of ``folder`` by name (for
    example ``*.parquet`` with ``recursiveFileLookup``).  The schema is taken
    from the table, so the stream has a fixed schema.  A micro-batch takes all
    files that are there, so records of one topic partition may lie in any of
    them; ``files_per_batch`` bounds it where each file continues the one
    before.  ``options`` go to the reader.
    """
    if files_per_batch is not None:
        options = options | {"maxFilesPerTrigger": str(files_per_batch)}
    if pattern is None:
        table = os.path.join(folder, f"{name}.parquet")
        found = spark.read.options(**options).parquet(table)
        files = found.inputFiles()
        single = len(files) == 1 and files[0].rstrip("/").endswith(table.rstrip("/"))
        if not single:
            # a folder of part files: stream the folder itself
            return (
                spark.readStream.schema(found.schema)
                .options(**options)
                .parquet(table)
            )
        pattern = f"{name}.parquet"
    schema = spark.read.options(**options).option("pathGlobFilter", pattern).parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        query = query.queryName(name)
    started = query.start()
    started.awaitTermination()
    return started


def start_live(writer: DataStreamWriter, checkpoint: str, every: str = "4 seconds", name: str | None = None) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``every`` until stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=every)
    if name:
        query = query.queryName(name)
    return query.start()


def for_each_batch(
    stream: DataFrame,
    body: Callable[[DataFrame, int], None],
    run_root: str,
    every: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Run ``body(batch, batch_id)`` over every micro-batch.

    Without ``every`` the query processes what is available and stops; with
    ``every`` (for example "4 seconds") it keeps running and the caller stops
    it.  ``settings`` are session settings for this query alone.
    """
    writer = stream.writeStream.foreachBatch(body)
    checkpoint = os.path.join(run_root, "_checkpoint")
    conf, settings = stream.sparkSession.conf, settings or {}
    own = {name: conf.get(name) for name in settings}
    try:
        # a query keeps the settings it was started with
        for name, value in settings.items():
            conf.set(name, value)
        if every is None:
            return run_until_caught_up(writer, checkpoint)
        return start_live(writer, checkpoint, every)
    finally:
        for name, value in own.items():
            conf.set(name, value)
