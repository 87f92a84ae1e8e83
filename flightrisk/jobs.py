"""End-to-end jobs that read inputs and maintain stored tables.

Run from the command line, for example::

    python -m flightrisk.jobs ingest --input hdfs:///landing/ontime/ \\
        --table hdfs:///tables/history --quarantine hdfs:///tables/quarantine
    python -m flightrisk.jobs predict --tables hdfs:///tables --store hdfs:///results
    python -m flightrisk.jobs stream-ingest --landing hdfs:///landing/ontime \\
        --output hdfs:///tables/stream --checkpoint hdfs:///checkpoints/ingest

(on a cluster, submit a launcher script that calls ``flightrisk.jobs.main``
with the package shipped through ``--py-files``).

Table updates are partition-scoped: a merge reads and rewrites only the
flight months (or outcome and month) its new rows touch, using dynamic
partition overwrite. It reads the table of all delivered rows, which only
grows, so the rewrite never reads the files it replaces.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cleaning, model
from .plans import training
from .session import build_session
from .sources import raw as raw_source
from .sources import results as store
from .sources import stored
from .sources.stored import merge_into_history, merge_run_into_serving
from .spec import OUTCOMES


def ingest(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> None:
    """Validate, de-duplicate and type raw history rows; write the cleaned
    table and the rejected rows, each partitioned by delivered file."""
    stored.ingest(raw, table, quarantine)


def predict(spark: SparkSession, history_raw: DataFrame, target_raw: DataFrame, result_root: str,
            outcomes: Sequence[str] = OUTCOMES, grid=None) -> None:
    """Clean the history once, train, tune and choose a model per outcome,
    score the cleaned schedule and write each outcome's serving rows to the
    result store, replacing that outcome's previous rows. A rerun after a
    stop replaces partial results instead of adding to them."""
    fitted = training.chosen_models(cleaning.clean_records(history_raw), outcomes, grid)
    target = cleaning.clean_records(target_raw).persist()
    try:
        for outcome in outcomes:
            rows = model.serving_rows(fitted[outcome].transform(target))
            store.write_results(rows.withColumn("outcome", F.lit(outcome)), result_root)
    finally:
        target.unpersist()


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start one streaming job on files landing in ``args.landing``. The schema
    of Parquet files is taken from the files already there; CSV exports are
    read as raw text with their header checked."""
    from .streaming import alerts, daily_rates, ingest, lookups, merge_runs

    fmt = args.format
    schema = (None if fmt == "csv"
              else spark.read.option("recursiveFileLookup", "true").parquet(args.landing).schema)
    out, ckpt, once = args.output.rstrip("/"), args.checkpoint, not args.continuous
    if args.job == "stream-ingest":
        query = ingest.start(spark, args.landing, schema, f"{out}/history", f"{out}/quarantine", ckpt,
                             fmt=fmt, available_now=once)
    elif args.job == "stream-rates":
        query = daily_rates.start(spark, args.landing, schema, f"{out}/delivered", f"{out}/rates", ckpt,
                                  fmt=fmt, available_now=once)
    elif args.job == "stream-merge-runs":
        query = merge_runs.start(spark, args.landing, schema, f"{out}/delivered", f"{out}/serving", ckpt,
                                 available_now=once)
    elif args.job == "stream-alerts":
        query = alerts.start(spark, args.landing, schema, f"{out}/alerts", ckpt, available_now=once)
    else:
        if not args.results:
            raise SystemExit("stream-lookups needs --results")
        query = lookups.start(spark, args.landing, schema, store.read_results(spark, args.results),
                              f"{out}/answers", ckpt, available_now=once)
    query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightrisk.jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest", help="clean raw CSV history files into the history table")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("merge-history", help="merge a cleaned history table into the merged history")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--table", required=True)
    p = sub.add_parser("predict", help="train, score the schedule and write the result store")
    p.add_argument("--tables", required=True, help="folder with ontime_history and target_flights tables")
    p.add_argument("--store", required=True)
    p.add_argument("--outcome", action="append", choices=OUTCOMES)
    for name, help_text in (("stream-ingest", "ingest history files as they land"),
                            ("stream-rates", "keep daily delay rates current as history files land"),
                            ("stream-merge-runs", "merge scoring runs into the serving table as they land"),
                            ("stream-alerts", "raise alerts for risen risk as scoring runs land"),
                            ("stream-lookups", "answer lookup requests as they land")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--landing", required=True, help="folder that receives Parquet files")
        p.add_argument("--output", required=True, help="folder of the job's tables")
        p.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
        p.add_argument("--results", help="result store answered by stream-lookups")
        p.add_argument("--format", choices=("parquet", "csv"), default="parquet",
                       help="landing file format; csv is read as raw export text (history streams)")
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")
    args = parser.parse_args(argv)
    spark = build_session("flightrisk-" + args.job)
    if args.job.startswith("stream-"):
        run_stream(spark, args)
        return
    if args.job == "ingest":
        ingest(spark, raw_source.scan_history_csv(spark, args.input), args.table, args.quarantine)
    elif args.job == "merge-history":
        merge_into_history(spark, stored.read_history(spark, args.cleaned), args.table)
    elif args.job == "predict":
        tables = args.tables.rstrip("/")
        predict(spark, raw_source.read_table(spark, tables, "ontime_history"),
                raw_source.read_table(spark, tables, "target_flights"), args.store,
                args.outcome or OUTCOMES)


if __name__ == "__main__":
    main(sys.argv[1:])
