"""Command line: list the jobs, or run one over a data folder.

    python -m wardflow list
    python -m wardflow run bed_status /data/hospital/raw --as-of 2025-06-30
    python -m wardflow run readmission_pairs /data/hospital/raw --out /data/reports/pairs

``run`` shows the first rows, or with ``--out`` writes the whole result as
Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from wardflow import jobs
from wardflow.session import configure, local_session


def describe(name: str) -> str:
    """First docstring line of the job, or of the query function of the same name."""
    from wardflow.plans import (
        alerts, care, clinical, contacts, exchange, finance, flow, gold, matching, medication, monitoring,
        pathways, patients, prepare, quality, readmissions, records, research, risk, safety, silver, warehouse, wards,
    )
    from wardflow.streaming import alarms
    from wardflow.streaming import queries as streams
    candidates = [getattr(jobs, name)] + [getattr(m, name) for m in (
        alerts, care, clinical, contacts, exchange, finance, flow, gold, matching, medication, monitoring,
        pathways, patients, prepare, quality, readmissions, records, research, risk, safety, silver, warehouse, wards, alarms, streams) if hasattr(m, name)]
    for fn in candidates:
        doc = inspect.getdoc(fn)
        if doc:
            return doc.splitlines()[0]
    return ""


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding one <feed>.parquet per raw feed")
    run.add_argument("--as-of", help="report date, YYYY-MM-DD (jobs that take one)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = describe(name)
            print(f"{name}: {doc}" if doc else name)
        return

    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession
        spark = configure(SparkSession.builder.getOrCreate())
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not take a report date")
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
