"""Run one job from the command line.

    python -m cabstar JOB DATA_DIR --checkpoint-dir hdfs:///shared/cabstar [--output PATH]

JOB is any function of ``cabstar.jobs`` taking (spark, data_dir), for example
``revenue_by_payment_type`` or ``data_quality_run``. Without ``--output`` the
first rows are shown; with it the whole result is written as Parquet (or as CSV
with a header when the path ends in ``.csv``). ``python -m cabstar --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cabstar import jobs
from cabstar.session import build_session
from cabstar.sources.files import csv_export, parquet_sink


def available_jobs() -> dict:
    """Public functions of ``cabstar.jobs`` taking (spark, data_dir) and
    returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        returns = str(signature.return_annotation)
        if list(signature.parameters) == ["spark", "data_dir"] and returns.endswith("DataFrame"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cabstar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--checkpoint-dir", help="shared working folder (spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, extra_conf=extra)
    result = table[args.job](spark, args.data_dir)
    if args.output:
        if args.output.endswith(".csv"):
            csv_export(result, args.output)
        else:
            parquet_sink(result, args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
