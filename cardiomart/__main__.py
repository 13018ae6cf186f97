"""Command line for the warehouse jobs, for use with ``spark-submit``.

    spark-submit --py-files cardiomart.zip cardiomart/__main__.py daily \
        --data-dir s3://clinic/source --root s3://warehouse/cardio \
        --run-ts "2024-03-01 08:30:00"

(or ``python -m cardiomart ...`` against a local or already configured session).

Commands: ``daily`` (land, detail tables, marts; prints rows per partition),
``export`` (append the run's marts to the serving store), ``report`` (cohort
size and distributions from the serving store), ``train`` (fit the
classifier on the stored marts and score a requests table), ``score`` (score a
requests table with the model saved by ``train``), ``merge-feed`` (apply a
change-feed folder to the current-state table) and ``stream-feed`` (keep the
current-state table up to date from a feed folder as a stream).
The session, cluster and resources come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardiomart.functions import schemas as S
from cardiomart.plans import jobs
from cardiomart.plans.context import DEFAULT_USER, RunContext
from cardiomart.sources import readers
from cardiomart.streaming import feed
from cardiomart.streaming import jobs as stream_jobs
from cardiomart.streaming.current import CurrentStateTable


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardiomart", description=__doc__.split("\n\n")[0])
    p.add_argument("command", choices=["daily", "export", "report", "train", "score", "merge-feed", "stream-feed"])
    p.add_argument("--data-dir", required=True, help="folder of source tables (or of feed files)")
    p.add_argument("--root", required=True, help="shared folder holding the warehouse layers")
    p.add_argument("--run-ts", default=None, help="run timestamp 'yyyy-MM-dd HH:mm:ss' (default: now)")
    p.add_argument("--user", default=DEFAULT_USER, help="audit user")
    p.add_argument("--catalog", default=None, help="keep layers as catalog databases <catalog>_<layer>")
    p.add_argument("--corrected", action="store_true", help="use the corrected rules")
    p.add_argument("--requests", default=None, help="table of rows to score (train, score)")
    p.add_argument("--pattern", default="*.parquet", help="names of the feed files in --data-dir (merge/stream)")
    p.add_argument("--show", type=int, default=100, help="rows of the result to print")
    return p


def run(spark: SparkSession, argv: list[str]):
    """Run one command; returns its result DataFrame (None for a stream)."""
    args = _parser().parse_args(argv)
    ctx = RunContext(spark, args.data_dir, args.root, run_ts=args.run_ts, user=args.user, catalog=args.catalog)
    table = CurrentStateTable(spark, f"{args.root}/dwd/current_records")
    if args.command == "daily":
        return jobs.daily_warehouse_run(ctx, corrected=args.corrected)
    if args.command == "export":
        jobs.export_marts(ctx)
        return jobs.serving_marts(ctx)["ads_bmi_analysis"].groupBy("bmi_category").count()
    if args.command == "report":
        return jobs.cohort_report(ctx)
    if args.command in ("train", "score"):
        if not args.requests:
            raise SystemExit(f"{args.command} needs --requests")
        requests = readers.read_parquet(spark, args.requests, S.SCORE_REQUEST_SCHEMA)
        if args.command == "score":
            return jobs.score_with_saved_model(ctx, requests)
        return jobs.train_and_score(ctx, requests, corrected=args.corrected)
    if args.command == "merge-feed":
        events = (spark.read.schema(S.FEED_SCHEMA).option("pathGlobFilter", args.pattern)
                  .parquet(args.data_dir))
        table.merge(events)
        return table.current()
    stream = feed.read_feed_stream(spark, args.data_dir, args.pattern)
    stream_jobs.upsert_current_records(
        stream, table, f"{args.root}/checkpoints/current_records", available_now=False
    ).awaitTermination()
    return None


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("cardiomart").getOrCreate()
    args = argv if argv is not None else sys.argv[1:]
    result = run(spark, args)
    if result is not None:
        result.show(_parser().parse_args(args).show, truncate=False)


if __name__ == "__main__":
    main()
