"""Command line: rebuild the layers, merge a year, or write one report.

    spark-submit -m panelwise.cli refresh --input /data/raw --output /data/layers
    python -m panelwise.cli merge --input /data/raw --store /data/panel --years 2024
    python -m panelwise.cli report band_distribution --input /data/raw --output /data/reports/bands
"""

from __future__ import annotations

import argparse

from panelwise.plans import analysis, evaluation, ingest, modelling, operations, refresh, triage
from panelwise.session import build_session

REPORT_MODULES = (ingest, analysis, evaluation, modelling, operations, triage)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelwise")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild Silver, quarantine, Gold and the scored table")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    m = sub.add_parser("merge", help="merge sheet years into a stored panel")
    m.add_argument("--input", required=True)
    m.add_argument("--store", required=True)
    m.add_argument("--years", type=int, nargs="+", required=True)
    p = sub.add_parser("report", help="write one report as Parquet")
    p.add_argument("name")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        refresh.full_refresh(spark, args.input, args.output).show(100, truncate=False)
    elif args.command == "merge":
        refresh.upsert_panel_year(spark, args.input, store_dir=args.store, years=tuple(args.years))
    else:
        _report(args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
