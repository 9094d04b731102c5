"""Publish reports from the command line.

    python -m salescope DATA_DIR OUT_DIR [REPORT ...] [--format parquet|csv|json]

Each named report (all of them when none is named) is built from the raw
tables in DATA_DIR and written to OUT_DIR/<report>. Run it with
``spark-submit`` on a cluster so the master and resources come from there.
"""

from __future__ import annotations

import argparse
import inspect
import os

from salescope import jobs
from salescope.session import build_session
from salescope.sources.sinks import publish


def report_names() -> list[str]:
    """Names of the functions in ``salescope.jobs`` that build a report from ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "curated":
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m salescope", description="Publish salescope reports.")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per raw table")
    parser.add_argument("out_dir", help="folder that receives one output folder per report")
    parser.add_argument("reports", nargs="*", help="report names (default: all)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    known = report_names()
    wanted = args.reports or known
    unknown = sorted(set(wanted) - set(known))
    if unknown:
        parser.error(f"unknown reports: {', '.join(unknown)}")
    # The reports of one call, and later calls on unchanged files, clean the raw tables once.
    spark = build_session("salescope-publish", **{jobs.SHARE_TABLES: "true"})
    for name in wanted:
        out = publish(getattr(jobs, name)(spark, args.data_dir), os.path.join(args.out_dir, name), args.format)
        print(f"{name}\t{out}")


if __name__ == "__main__":
    main()
