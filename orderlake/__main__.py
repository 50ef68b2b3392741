"""Command line: run a report over a folder of tables, or one of the loads.

    python -m orderlake report top_products --tables /data/tables --out /data/out/top
    python -m orderlake load --tables /data/tables --fact /data/warehouse/sales_fact --work /data/runs
    python -m orderlake list

``report`` writes the result as Parquet (or JSON with ``--format json``) to a
new folder. ``load`` runs the batch load of ``raw_sales_rows`` into the fact
table folder and prints the number of rows appended.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
from collections.abc import Callable

from orderlake.jobs import analytics, arrivals, cleaning, constraints, enrich, landing, loading, profiling, runs, segments


def reports() -> dict[str, Callable]:
    """Report jobs by name; each takes (spark, tables folder)."""
    modules = [analytics, arrivals, cleaning, constraints, enrich, landing, loading, profiling, runs, segments]
    out: dict[str, Callable] = {}
    for m in modules:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__:
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                if params[:2] == ["spark", "tables"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a report and write its rows")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True, help="new folder for the result")
    rep.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    load = sub.add_parser("load", help="load raw_sales_rows into the fact table")
    load.add_argument("--tables", required=True)
    load.add_argument("--fact", required=True, help="fact table folder (appended to)")
    load.add_argument("--work", required=True, help="folder for snapshots, rejects, staging and ledger")
    load.add_argument("--batch-id", default="0")
    sub.add_parser("list", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0

    from orderlake.session import build_session

    spark = build_session()
    if args.command == "report":
        jobs = reports()
        if args.name not in jobs:
            parser.error(f"unknown report {args.name}; see 'list'")
        df = jobs[args.name](spark, args.tables)
        df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.out)
        return 0

    from orderlake.plans import etl
    from orderlake.sources.tables import read_raw_lines

    staged = etl.run_batch_load(
        spark,
        read_raw_lines(spark, args.tables),
        args.fact,
        args.work,
        at=_dt.datetime.now(_dt.timezone.utc),
        batch_id=args.batch_id,
    )
    print(staged.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
