"""Command line: ``python -m carelake <command> ...``.

Commands
--------
silver   --source DIR            clean raw patients, claims and encounters into the silver layer
gold     --source DIR            publish the four gold tables
checks   --source DIR [--as-of]  print bronze rule metrics and the source column tests (fails on a failed test)
refresh  --landing DIR --streams DIR
                                 one incremental refresh: ingest new CSV files from DIR/<entity>/
                                 into bronze, then rebuild silver and gold

Written tables, checkpoints and stream state go under ``spark.checkpoint.dir``
(``--checkpoint-dir`` sets it when the session has none).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from carelake.functions.scalar import Clock
from carelake.plans import checks, gold, silver
from carelake.plans.bronze import BRONZE
from carelake.plans.jobs import incremental_refresh
from carelake.session import CHECKPOINT_CONF, build_session
from carelake.sources.catalog import Lakehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder when spark.checkpoint.dir is unset")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("silver", "gold", "checks"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder of raw <table>.parquet extracts")
        if name == "checks":
            p.add_argument("--as-of", default=None, help="ISO timestamp used as 'now' by the rules (default: now, UTC)")
    p = sub.add_parser("refresh")
    p.add_argument("--landing", required=True, help="folder with one sub-folder of arriving CSV files per entity")
    p.add_argument("--streams", required=True, help="folder for stream checkpoints, pinned schemas and bronze files")
    p.add_argument("--max-files-per-batch", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
        spark.conf.set(CHECKPOINT_CONF, args.checkpoint_dir)

    if args.command == "silver":
        for job in (silver.build_silver_patients, silver.build_silver_claims, silver.build_silver_encounters):
            print(job.__name__, job(spark, args.source).count())
    elif args.command == "gold":
        for job in (gold.build_patient_summary, gold.build_clinical_view, gold.build_financial_view, gold.build_kpi_summary):
            print(job.__name__, job(spark, args.source).count())
    elif args.command == "checks":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
        tables = {n: spark.read.parquet(f"{args.source.rstrip('/')}/{n}.parquet") for n in BRONZE}
        checks.rule_metrics(tables, Clock.at(as_of)).orderBy("table_name", "rule").show(100, truncate=False)
        results = checks.check_source_tables(spark, args.source)
        results.orderBy("table_name", "column_name", "test").show(100, truncate=False)
        try:
            checks.assert_source_tests(results)
        except checks.SourceTestFailure as failure:
            print(failure, file=sys.stderr)
            return 1
    elif args.command == "refresh":
        lake = Lakehouse.for_session(spark)
        sources = {e: f"{args.landing.rstrip('/')}/{e}" for e in BRONZE}
        report = incremental_refresh(lake, sources, args.streams, max_files_per_batch=args.max_files_per_batch)
        report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
