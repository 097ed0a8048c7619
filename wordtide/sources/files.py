"""Text files read whole: one row per file.

A file is one document.  Line ends are made uniform the way a line-by-line
reader rebuilds a file: a line ends at LF, CR or CRLF and every line is
followed by exactly one LF, so CRLF and lone CR become LF and a missing final
line end is added.  Everything else (tabs, blanks, a byte-order mark,
Unicode) is kept as it is.  Empty files give no row; unreadable files go to a
reject output instead of failing the job.

Files come either from a folder (``wholetext`` reads, batch or streaming) or
from a table of already-loaded files with ``path`` and ``content`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.session import parallelism


def uniform_line_ends(content: Column) -> Column:
    """CRLF and CR become LF, and the text ends with an LF."""
    lf = F.regexp_replace(content, "\r\n?", "\n")
    return F.when(lf.endswith("\n"), lf).otherwise(F.concat(lf, F.lit("\n")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table of few, large rows over the cluster before text work.

    A table of whole files is often stored in few row groups; without this
    the tokenising of every file would run in a handful of tasks.
    """
    n = parallelism(df.sparkSession)
    return df.repartition(n, "path") if df.rdd.getNumPartitions() < n else df


def documents(files: DataFrame) -> DataFrame:
    """Readable, non-empty files as (path, value) with uniform line ends."""
    readable = files.filter(F.col("content").isNotNull() & (F.length("content") > 0))
    return readable.select("path", uniform_line_ends(F.col("content")).alias("value"))


def unreadable(files: DataFrame) -> DataFrame:
    """Files whose content could not be read (null content)."""
    return files.filter(F.col("content").isNull()).select(
        "path", *(c for c in ("size_bytes", "modified_at") if c in files.columns)
    )


def read_folder(spark: SparkSession, folder: str, streaming: bool = False, **options: str) -> DataFrame:
    """Files of a folder read whole: (path, content, size_bytes, modified_at).

    ``wholetext`` is passed as a reader argument: as an option string it would
    silently fall back to reading line by line.
    """
    reader = spark.readStream if streaming else spark.read
    for name, value in options.items():
        reader = reader.option(name, value)
    raw = reader.text(folder, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
