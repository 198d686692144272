"""Command-line entry points: each pipeline stage on its own, and the whole refresh chain.

    python -m candlekit.cli fetch   --feed F --url U --work W [--series SYMBOL INTERVAL ...]
    python -m candlekit.cli ingest  --feed F --store S --work W
    python -m candlekit.cli load    --store S --offsets O --landing L --work W [--lookback-minutes N]
    python -m candlekit.cli metrics --landing L --metrics M [--slice-buckets N]
    python -m candlekit.cli report  --metrics M --reports R --markdown D --work W [--as-of T]
    python -m candlekit.cli backfill --store S --url U --work W
    python -m candlekit.cli correct --feed F --store S --landing L --metrics M --work W
    python -m candlekit.cli repair  --store S --offsets O --landing L --metrics M --work W
    python -m candlekit.cli refresh --feed F --store S --offsets O --landing L --metrics M \\
                                    --reports R --markdown D --work W [--as-of T]

``--work`` is a folder in shared storage for the run's intermediate tables; each run uses
a new subfolder. ``--url`` is the exchange's candle address with {symbol} and {granularity} in
it, and {start} and {end} to fill gaps; without ``--series`` the series already in the feed are fetched. A failing stage raises, so the chain never starts a later stage after it.
"""

import argparse
import uuid
from datetime import timedelta

from candlekit.session import build_session


def _run_dir(work):
    return f"{work.rstrip('/')}/run-{uuid.uuid4().hex}"


def main(argv=None, transport=None):
    """Run one stage. ``transport`` may replace the HTTP connection of the fetch stage."""
    parser = argparse.ArgumentParser(prog="candlekit")
    sub = parser.add_subparsers(dest="stage", required=True)
    specs = {
        "fetch": ["feed", "url", "work"],
        "ingest": ["feed", "store", "work"],
        "load": ["store", "offsets", "landing", "work"],
        "metrics": ["landing", "metrics"],
        "report": ["metrics", "reports", "markdown", "work"],
        "backfill": ["store", "url", "work"],
        "correct": ["feed", "store", "landing", "metrics", "work"],
        "repair": ["store", "offsets", "landing", "metrics", "work"],
        "refresh": ["feed", "store", "offsets", "landing", "metrics", "reports", "markdown", "work"],
    }
    for stage, options in specs.items():
        p = sub.add_parser(stage)
        for opt in options:
            p.add_argument(f"--{opt}", required=True)
        if stage in ("report", "refresh"):
            p.add_argument("--as-of", default=None)
        if stage == "fetch":
            p.add_argument("--series", nargs=2, action="append", metavar=("SYMBOL", "INTERVAL"))
        if stage == "load":
            p.add_argument("--lookback-minutes", type=int, default=0)
        if stage == "metrics":
            p.add_argument("--slice-buckets", type=int, default=None,
                           help="compute each series in time slices of this many bars")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session("local[*]")
    from candlekit.plans import corrections, ingest, load, metrics_jobs, reporting
    from candlekit.sources.feed_source import http_transport, request_ranges

    if args.stage == "fetch":
        series = spark.createDataFrame(args.series, "symbol string, interval string") if args.series else None
        ingest.land_responses(spark, args.feed, _run_dir(args.work), transport or http_transport(args.url), series)
    elif args.stage == "ingest":
        run = _run_dir(args.work)
        ingest.ingest_candles(spark, args.feed, args.store, run, f"{args.work}/quarantine", f"{args.work}/ingest_counts")
    elif args.stage == "load":
        load.process_candles(spark, args.store, args.offsets, args.landing, _run_dir(args.work),
                             lookback=timedelta(minutes=args.lookback_minutes))
    elif args.stage == "metrics":
        metrics_jobs.compute_metrics(spark, args.landing, args.metrics, args.slice_buckets)
    elif args.stage == "backfill":
        connection = transport or http_transport(args.url)
        corrections.backfill_gaps(spark, args.store, _run_dir(args.work), lambda requests: request_ranges(requests, connection))
    elif args.stage == "correct":
        corrections.correct_frozen_bars(spark, args.feed, args.store, args.landing, args.metrics, _run_dir(args.work))
    elif args.stage == "repair":
        corrections.repair_landing(spark, args.store, args.offsets, args.landing, args.metrics, _run_dir(args.work))
    elif args.stage == "report":
        reporting.generate_report(spark, args.metrics, args.reports, args.markdown,
                                  _run_dir(args.work), args.as_of)
    else:
        paths = {"feed": args.feed, "store": args.store, "offsets": args.offsets, "landing": args.landing,
                 "metrics": args.metrics, "reports": args.reports, "markdown": args.markdown,
                 "quarantine": f"{args.work}/quarantine", "ingest_counts": f"{args.work}/ingest_counts"}
        reporting.hourly_refresh(spark, paths, _run_dir(args.work), args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
