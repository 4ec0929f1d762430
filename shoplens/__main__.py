"""Run one shoplens job from the command line.

    python -m shoplens --list
    python -m shoplens monthly_revenue_growth /data/shop --out /data/results/monthly --format csv
    python -m shoplens period_review_export /data/shop --target /data/reviews --set n=50 --set end=2024-06-30

The job reads the shop tables from the folder, and its result is written to
``--out`` (Parquet by default, or CSV with the export options), replacing any
earlier copy; without ``--out`` the first rows are printed. ``--set`` gives further
arguments of the job. Jobs that write datasets put them under ``--target``: a rerun
replaces them there, and a stream goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens import jobs
from shoplens.session import build_session
from shoplens.sources.workspace import TARGET, job_dir
from shoplens.sources.writers import write_csv, write_observed


def available_jobs() -> dict:
    """Every ``(spark, folder)`` job of :mod:`shoplens.jobs`, by name."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the shop tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--target", help="folder for the datasets that the job itself writes")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name}{': ' + doc[0] if doc else ''}")
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    given = dict(pair.split("=", 1) for pair in args.set)
    known = inspect.signature(found[args.job]).parameters
    if unknown := set(given) - set(list(known)[2:]):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    options = {name: int(text) if isinstance(known[name].default, int) else text for name, text in given.items()}
    spark = build_session(args.master)
    if args.target:
        spark.conf.set(TARGET, args.target)
    result = found[args.job](spark, args.folder, **options)
    if args.target:
        print(f"{args.job}: datasets written by the job are in {job_dir(spark, args.job)}")
    if args.out:
        rows = write_csv(result, args.out) if args.format == "csv" else write_observed(result, args.out)["rows"]
        print(f"{args.job}: {rows} rows written to {args.out}")
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
