"""Command-line entry point, for ``spark-submit`` or ``python -m ridelake``.

Examples::

    spark-submit run_ridelake.py load --landed s3://landing/trip_history/ --mode replace
    python -m ridelake load --landed /data/trips_data_user*.csv --csv
    python -m ridelake stream --landing /data/landing --checkpoints /shared/ck --once
    python -m ridelake report monthly_spend --output reports.monthly_spend
    python -m ridelake check --bronze bronze --silver silver --gold gold
    python -m ridelake undo 2024-06-source-4
    python -m ridelake erase --riders /data/erasure_requests --profiles bronze.riders
    python -m ridelake rider-records --riders /data/access_requests --output /data/answers
    python -m ridelake clean-up
    python -m ridelake products --bronze bronze --silver silver
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ridelake.plans import layers, products, reports
from ridelake.plans.trips import landed_csv_trips, read_landed_trips
from ridelake.sinks.tables import read_table, replace_table
from ridelake.sources.files import read_parquet
from ridelake.streaming import trips as streams

REPORTS = {
    "monthly_trips_by_product": reports.monthly_trips_by_product,
    "monthly_spend": reports.monthly_spend,
    "wait_by_city": reports.wait_by_city,
    "weekday_trip_counts": reports.weekday_trip_counts,
    "status_share_by_product": reports.status_share_by_product,
    "distance_by_year": reports.distance_by_year,
    "request_hour_profile": reports.request_hour_profile,
    "busiest_days_top10": reports.busiest_days_top10,
    "top_products_by_spend": reports.top_products_by_spend,
    "fare_per_km_by_product": reports.fare_per_km_by_product,
    "approx_wait_quantiles_by_product": reports.approx_wait_quantiles_by_product,
    "approx_fare_quantiles_by_city": reports.approx_fare_quantiles_by_city,
}


def _lake(args) -> layers.Lakehouse:
    return layers.Lakehouse(bronze=args.bronze, silver=args.silver, gold=args.gold, table_format=args.format)


def _add_lake_options(p: argparse.ArgumentParser) -> None:
    p.add_argument("--bronze", default="bronze", help="bronze namespace")
    p.add_argument("--silver", default="silver", help="silver namespace")
    p.add_argument("--gold", default="gold", help="gold namespace")
    p.add_argument("--format", default="parquet", choices=layers.FILE_FORMATS, help="file format of the tables")


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="ridelake", description="Trip-history lakehouse jobs")
    sub = root.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="run bronze, silver and gold over landed exports")
    load.add_argument("--landed", required=True, nargs="+", help="landed Parquet folder(s) or CSV file glob(s)")
    load.add_argument("--csv", action="store_true", help="landed exports are per-source CSV files")
    load.add_argument("--any-layout", action="store_true", help="CSV columns may be in any order, among others")
    load.add_argument("--mode", default="error", choices=layers.WRITE_MODES)
    load.add_argument("--load-id", default=None, help="identifier of this landing, for resume and undo")
    _add_lake_options(load)

    stream = sub.add_parser("stream", help="keep bronze, silver and gold up to date from a landing folder")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoints", required=True, help="shared folder for stream progress")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    _add_lake_options(stream)

    report = sub.add_parser("report", help="compute a gold report and store it as a table")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--output", required=True, help="namespace.table to replace with the report")
    _add_lake_options(report)

    check = sub.add_parser("check", help="reconcile bronze, silver and gold row counts; exit 1 on a mismatch")
    _add_lake_options(check)

    undo = sub.add_parser("undo", help="take back one load in every layer")
    undo.add_argument("load_id")
    _add_lake_options(undo)

    erase = sub.add_parser("erase", help="remove all rows of riders who asked for it")
    erase.add_argument("--riders", required=True, help="Parquet folder whose rider_id column names them")
    erase.add_argument("--profiles", default=None, help="table of rider profiles to remove them from as well")
    _add_lake_options(erase)

    records = sub.add_parser("rider-records", help="write all that is held about riders who asked for it")
    records.add_argument("--riders", required=True, help="Parquet folder whose rider_id column names them")
    records.add_argument("--profiles", default=None, help="table of rider profiles to search as well")
    records.add_argument("--output", required=True, help="new folder that gets JSON lines in a subfolder per rider")
    _add_lake_options(records)

    clean = sub.add_parser("clean-up", help="delete files that no layer shows any more")
    _add_lake_options(clean)

    prod = sub.add_parser("products", help="promote products_test and store products_transform")
    prod.add_argument("--stamp-column", default="modified_date")
    _add_lake_options(prod)
    return root


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ridelake-{args.command}").getOrCreate()
    lake = _lake(args)
    if args.command == "load":
        if args.csv:
            landed = landed_csv_trips(spark, args.landed, any_layout=args.any_layout)
        else:
            landed = read_landed_trips(spark, args.landed)
        gold = layers.run_trip_load(landed, lake, mode=args.mode, load_id=args.load_id)
        print(f"gold table {lake.gold_table}: {gold.count()} rows")
    elif args.command == "stream":
        queries = streams.start_trip_streams(spark, args.landing, lake, args.checkpoints, available_now=args.once)
        for query in queries:
            query.awaitTermination()
    elif args.command == "report":
        gold = read_table(spark, lake.gold_table)
        replace_table(REPORTS[args.name](gold), args.output, lake.table_format)
        print(f"report {args.name} stored as {args.output}")
    elif args.command == "check":
        problems = layers.check_load(lake, spark)
        for problem in problems:
            print(problem)
        if problems:
            return 1
        print("load is consistent")
    elif args.command == "undo":
        layers.undo_load(lake, spark, args.load_id)
        print(f"load {args.load_id} is undone")
    elif args.command == "erase":
        layers.erase_riders(lake, spark, read_parquet(spark, args.riders), args.profiles)
        print("riders are erased")
    elif args.command == "rider-records":
        found = layers.rider_records(lake, spark, read_parquet(spark, args.riders), args.profiles)
        found.write.partitionBy("rider_id").json(args.output)
        print(f"records are in {args.output}")
    elif args.command == "clean-up":
        layers.clean_up(lake, spark)
        print("unused files are deleted")
    elif args.command == "products":
        kept = products.silver_products(spark, lake.bronze, lake.silver, args.stamp_column, table_format=lake.table_format)
        print(f"{lake.silver}.products_transform: {kept.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
