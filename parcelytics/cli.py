"""Command line for the scheduled jobs, meant for ``spark-submit`` or ``python -m parcelytics.cli``.

Every command reads the current tables from ``--data`` (the dataset folder) and writes into
``--warehouse`` (default: a fresh folder under ``spark.checkpoint.dir``)::

    load --mode year --year 2024 [--prefecture 13] [--quarters 1,2]
    load --mode full [--start-year 2005] [--prefectures 13,27]
    load --mode files [--landing <folder>] [--prefecture 13] [--year 2024]
    load --mode incremental [--as-of 2026-01-09]
    load --mode rates [--start-year 2005] [--as-of 2026-01-09]
    cleanup --mode scan | report [--view script|dashboard]
    monthly [--landing <folder>]
    summaries
    compact
    stream --landing <folder> [--once]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from parcelytics.operators import quality
from parcelytics.operators.raw_feed import landed_texts
from parcelytics.plans import loading, maintenance
from parcelytics.plans.monthly import monthly_update
from parcelytics.session import build_session
from parcelytics.sources.store import TableStore, new_run_dir


def _csv(value: str | None) -> list[str] | None:
    return [v.strip() for v in value.split(",") if v.strip()] if value else None


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="parcelytics")
    p.add_argument("--data", required=True, help="dataset folder holding <table>.parquet")
    p.add_argument("--warehouse", help="folder jobs write into (default: new folder under spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load landed feed responses or refresh exchange rates")
    load.add_argument("--mode", choices=["year", "full", "files", "incremental", "rates"], required=True)
    load.add_argument("--prefecture", help="default: all")
    load.add_argument("--year", type=int, help="required by the year mode; default otherwise: all")
    load.add_argument("--landing", help="folder of raw response files (default: the landed_files table)")
    load.add_argument("--quarters")
    load.add_argument("--start-year", type=int, default=2005)
    load.add_argument("--prefectures")
    load.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())

    clean = sub.add_parser("cleanup", help="flag quality issues or report on them")
    clean.add_argument("--mode", choices=["scan", "report"], required=True)
    clean.add_argument("--view", choices=["script", "dashboard"], default="script")

    monthly = sub.add_parser("monthly", help="load landed files, flag bad sales, refresh rates and summaries")
    monthly.add_argument("--landing", help="folder of raw response files (default: the landed_files table)")

    sub.add_parser("summaries", help="recompute the stored summary tables")
    sub.add_parser("compact", help="fold the loaded sales' append folders into one")

    stream = sub.add_parser("stream", help="stream newly landed response files into the sales")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    spark = build_session()
    store = TableStore(spark, args.data, args.warehouse or new_run_dir(spark, args.command))
    if args.command == "load":
        if args.mode == "year":
            if args.year is None:
                parser.error("--mode year needs --year")
            quarters = [int(q) for q in _csv(args.quarters) or []] or None
            result = loading.load_partition(store, args.prefecture, args.year, quarters)
        elif args.mode == "full":
            result = loading.load_history(store, args.start_year, _csv(args.prefectures)).checkpoint()
            loading.refresh_fx_rates(store, args.start_year, args.as_of)
        elif args.mode == "files":
            files = landed_texts(spark.read, args.landing) if args.landing else None
            result = loading.load_landed_files(store, files, args.prefecture, args.year)
        elif args.mode == "incremental":
            result = loading.load_incremental(store, args.as_of)
        else:
            result = loading.refresh_fx_rates(store, args.start_year, args.as_of)
        result.show(200, truncate=False)
    elif args.command == "cleanup":
        sales, flags = store.read("transactions"), store.read("data_quality_flags")
        if args.mode == "scan":
            added = quality.new_flags(sales, flags, dt.datetime.now(dt.timezone.utc)).checkpoint()
            store.write_version("data_quality_flags", quality.flag_table_after_cleanup(flags, added))
            flags = store.read("data_quality_flags")
        quality.quality_report(sales, flags, args.view).show(truncate=False)
        quality.quality_by_issue(sales, flags, args.view).show(truncate=False)
    elif args.command == "monthly":
        monthly_update(store, landed_texts(spark.read, args.landing) if args.landing else None).show(2000, truncate=False)
    elif args.command == "summaries":
        for name, path in maintenance.write_summaries(store).items():
            print(f"{name}\t{path}")
    elif args.command == "compact":
        print(f"compacted into: {store.compact_appends('transactions')}")
    else:
        from parcelytics.streaming.ingest import start_stream_ingest

        start_stream_ingest(store, args.landing, available_now=args.once).awaitTermination()
    print(f"warehouse: {store.warehouse}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
