"""Run one named job from the command line.

    python -m payrecon active_services s3://bucket/recon/latest waves=202508050001,202508120001 \
        as_of=2025-10-10 --out s3://bucket/reports/active --format parquet

Parameters are given as ``name=value`` and passed to the job as text (jobs parse
their own days and wave lists). The result is written to ``--out`` or, without it,
its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from payrecon.config import build_session
from payrecon.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="payrecon", description="Run a reconciliation job.")
    parser.add_argument("job", choices=sorted(jobs), help="job name")
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    params = {}
    for item in args.params:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not name=value")
        params[key] = value
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder, **params)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
