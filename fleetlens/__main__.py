"""Command line: list the queries, or run one over a folder of tables.

    python -m fleetlens list
    python -m fleetlens run vehicle_speed /data/transit --output /data/out/vehicle_speed
    python -m fleetlens run avg_speed_per_route /data/transit --param start="2024-03-02 00:00:00"

Works the same under spark-submit; the session comes from the submitting
environment, with the settings results depend on applied.
"""

from __future__ import annotations

import argparse
import sys

from fleetlens.plans.catalog import QUERIES


def parse_params(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"parameter {pair!r} is not NAME=VALUE")
        out[name] = value
    return out


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("tables", help="folder holding one <table>.parquet per input table")
    run.add_argument("--output", help="write the result here as Parquet (default: show it)")
    run.add_argument("--param", action="append", default=[], help="NAME=VALUE query parameter")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if spark is None:
        from fleetlens.session import build_session
        spark = build_session()
    df = QUERIES[args.query](spark, args.tables, **parse_params(args.param))
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    try:
        sys.exit(main())
    except BrokenPipeError:
        sys.exit(0)
