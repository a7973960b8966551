"""Command line: ``python -m catalogscope <command> ...``.

Commands:

* ``report NAME --catalog DIR --out PATH`` -- write one report (any job in
  :mod:`catalogscope.jobs`) to PATH, replacing the previous output;
* ``ingest --catalog DIR --snapshot ROOT`` -- check and publish a snapshot;
* ``suite --snapshot ROOT --out ROOT [--as-of DATE]`` -- write all eleven
  reports over the newest snapshot, completing a stopped run.

The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt

from catalogscope import jobs
from catalogscope.plans.sinks import write_report
from catalogscope.plans.suite import run_report_suite
from catalogscope.session import build_session
from catalogscope.sources.snapshot import ingest_snapshot, read_snapshot


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="catalogscope")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--catalog", required=True)
    rep.add_argument("--out", required=True)
    ing = sub.add_parser("ingest")
    ing.add_argument("--catalog", required=True)
    ing.add_argument("--snapshot", required=True)
    suite = sub.add_parser("suite")
    suite.add_argument("--snapshot", required=True)
    suite.add_argument("--out", required=True)
    suite.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        write_report(job(spark, args.catalog), args.out)
    elif args.command == "ingest":
        ingest_snapshot(spark, args.catalog, args.snapshot).show(truncate=False)
    else:
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
        run_report_suite(spark, read_snapshot(spark, args.snapshot), args.out, as_of).show(truncate=False)


if __name__ == "__main__":
    main()
