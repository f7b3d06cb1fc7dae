"""Command line for the scheduled jobs: ``spark-submit -m lumenline <job> ...`` or ``python -m lumenline``.

Jobs:
  weekly-load  --tables DIR --facts PATH          append this week's POS rows once per vendor and period
  backfill     --tables DIR --facts PATH          fill every missing week the feeds can supply
  stream       --landing DIR --facts PATH --calendar PATH --target PATH --refused PATH --checkpoint PATH
               run the POS import over landed feed files until they are processed
  uploads      --tables DIR --out DIR --user ID   run every upload layout's load and write its tables
  report       --tables DIR --job NAME --out PATH write one report or check as Parquet
"""

from __future__ import annotations

import argparse
import datetime
import json
import sys

from lumenline.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lumenline", description="Back-office data jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("weekly-load", "backfill"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--facts", required=True)
    s = sub.add_parser("stream")
    for arg in ("--landing", "--facts", "--calendar", "--target", "--refused", "--checkpoint"):
        s.add_argument(arg, required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    s = sub.add_parser("uploads")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--user", type=int, required=True)
    s = sub.add_parser("report")
    s.add_argument("--tables", required=True)
    s.add_argument("--job", required=True)
    s.add_argument("--out", required=True)
    return p


def _report_jobs() -> dict:
    from lumenline.plans import inventory, pos, purchasing, reports, uploads
    
    jobs = {}
    for module in (pos, uploads, reports, inventory, purchasing):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "base_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; prints its report as JSON and returns the exit code."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"lumenline-{args.command}")
    if args.command == "weekly-load":
        from lumenline.plans.pos import run_weekly_load
        result = run_weekly_load(spark, args.tables, args.facts)
    elif args.command == "backfill":
        from lumenline.plans.pos import run_backfill
        result = run_backfill(spark, args.tables, args.facts)
    elif args.command == "stream":
        from lumenline.streaming.pos_stream import run_pos_stream
        query = run_pos_stream(spark, args.landing, args.facts, args.calendar, args.target, args.refused,
                               args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        result = {"stream": "stopped"}
    elif args.command == "uploads":
        from lumenline.plans.uploads import run_uploads
        outcomes = run_uploads(spark, args.tables, args.out, args.user, datetime.datetime.now())
        result = [r.asDict() for r in outcomes.collect()]
    else:
        jobs = _report_jobs()
        if args.job not in jobs:
            print(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
        result = {"written": args.out}
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
