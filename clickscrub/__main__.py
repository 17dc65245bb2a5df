"""Command line: run the cleaning jobs, e.g. with ``spark-submit -m`` or ``python -m clickscrub``.

    python -m clickscrub daily    --landing DIR --out DIR [--date YYYY-MM-DD] [--audit DIR] [--quarantine DIR]
    python -m clickscrub daily    --csv-root DIR --out DIR [--date YYYY-MM-DD]
    python -m clickscrub backfill (--landing DIR | --csv-root DIR) --out DIR --first DATE --last DATE [--audit DIR]
    python -m clickscrub load     --csv-root DIR --landing DIR --quarantine DIR --counts DIR
    python -m clickscrub ingest   (--landing DIR | --csv-root DIR) --out DIR --checkpoint DIR

``daily`` and ``backfill`` also take ``--drop-mixed``, to leave out sessions with and
without a user id, and ``--pass-through``, to keep dates without anonymous sessions as read.
Without ``--date`` the daily run takes yesterday's delivery, like a scheduled run.
"""

from __future__ import annotations

import argparse
import datetime as dt

from clickscrub.plans.daily import run_backfill, run_daily
from clickscrub.plans.landing import load_deliveries
from clickscrub.session import build_session
from clickscrub.sources.csv_files import all_dates_glob, default_batch_date, read_daily_batch, read_deliveries
from clickscrub.sources.tables import events_batch
from clickscrub.streaming.ingest import start_csv_ingest, start_incremental_ingest
from clickscrub.streaming.sources import read_landing_batch


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickscrub", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="clean one delivery date and replace its output folder")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="Parquet landing folder (partitioned or not by delivery_date)")
    source.add_argument("--csv-root", help="folder of <YYYY-MM-DD>/events_*.csv deliveries")
    daily.add_argument("--out", required=True)
    daily.add_argument("--date", type=_date, default=None)
    daily.add_argument("--audit", default=None)
    daily.add_argument("--quarantine", default=None, help="also write removed rows with their reason here")

    backfill = sub.add_parser("backfill", help="rerun the cleaning for every date of a range")
    history = backfill.add_mutually_exclusive_group(required=True)
    history.add_argument("--landing")
    history.add_argument("--csv-root")
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--first", type=_date, required=True)
    backfill.add_argument("--last", type=_date, required=True)
    backfill.add_argument("--audit", default=None)

    for job in (daily, backfill):
        job.add_argument("--drop-mixed", dest="mixed", action="store_const", const="drop", default="keep")
        job.add_argument("--pass-through", dest="validate", action="store_const", const="if_anonymous", default="always")

    load = sub.add_parser("load", help="load CSV deliveries into the landing table, quarantining bad lines")
    load.add_argument("--csv-root", required=True)
    load.add_argument("--landing", required=True)
    load.add_argument("--quarantine", required=True)
    load.add_argument("--counts", required=True)

    ingest = sub.add_parser("ingest", help="clean every date that received new files, then stop")
    src = ingest.add_mutually_exclusive_group(required=True)
    src.add_argument("--landing")
    src.add_argument("--csv-root")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--audit", default=None)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session("clickscrub")
    if args.command == "daily":
        day = args.date or default_batch_date()
        if args.landing:
            batch = events_batch(read_landing_batch(spark, args.landing), day)
        else:
            batch = read_daily_batch(spark, args.csv_root, day)
        run = run_daily(
            spark,
            batch,
            args.out,
            day,
            audit_root=args.audit,
            quarantine_root=args.quarantine,
            mixed=args.mixed,
            validate=args.validate,
        )
        print(f"wrote {run.output_path}")
    elif args.command == "backfill":
        events = read_landing_batch(spark, args.landing) if args.landing else read_deliveries(spark, args.csv_root)
        run = run_backfill(
            spark,
            events,
            args.out,
            args.first,
            args.last,
            audit_root=args.audit,
            mixed=args.mixed,
            validate=args.validate,
        )
        print(f"rebuilt {len(run.dates)} dates; no input for {[str(d) for d in run.missing_dates]}")
    elif args.command == "load":
        load_deliveries(spark, all_dates_glob(args.csv_root), args.landing, args.quarantine, args.counts)
        print(f"loaded into {args.landing}")
    elif args.command == "ingest":
        if args.landing:
            query = start_incremental_ingest(spark, args.landing, args.out, args.checkpoint, audit_root=args.audit)
        else:
            query = start_csv_ingest(spark, args.csv_root, args.out, args.checkpoint, audit_root=args.audit)
        query.awaitTermination()


if __name__ == "__main__":
    main()
