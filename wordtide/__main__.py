"""Command line: run a named job over a folder of tables.

    python -m wordtide list
    python -m wordtide run JOB TABLES_DIR OUT_DIR [--master local[8]] [--replace]

``run`` writes the job's result as Parquet to OUT_DIR; an existing OUT_DIR
is replaced only with ``--replace``.  Streaming jobs keep
their checkpoints below ``spark.checkpoint.dir``, which must be set (for
example with ``--conf spark.checkpoint.dir=...`` under spark-submit).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wordtide.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--replace", action="store_true")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    builder = SparkSession.builder.appName(f"wordtide-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    mode = "overwrite" if args.replace else "errorifexists"
    JOBS[args.job](spark, args.tables_dir).write.mode(mode).parquet(args.out_dir)


if __name__ == "__main__":
    main()
