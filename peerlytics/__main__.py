"""Command line: run one job over a folder of school tables and write its result as Parquet.

    spark-submit --py-files peerlytics.zip -m peerlytics <job> <tables folder> <output folder>
    python -m peerlytics points_change /data/school /data/reports/points_change

``<job>`` is a report, pipeline or stream runner of :mod:`peerlytics.plans` (``python -m
peerlytics --list`` prints them). The session comes from ``SparkSession.builder.getOrCreate()``,
so the cluster's settings given to ``spark-submit`` apply. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerlytics.plans import pipelines, reports, streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name: ``run_<name>`` functions of the plans modules."""
    found = {}
    for module in (reports, pipelines, streams):
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="peerlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for the ten tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        print("\n".join(known))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"peerlytics-{args.job}").getOrCreate()
    known[args.job](session, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
