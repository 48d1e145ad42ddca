"""Command-line runner of the ingest jobs.

    python -m cabflow.cli green-csv-to-db --input green_tripdata_2021-01.csv.gz \\
        --url jdbc:postgresql://host/db --table green_taxi_data

Inputs are monthly files (CSV, gzip CSV or Parquet, by suffix) on any file
system Spark can read. Database credentials go in the URL or the driver's own
configuration, never in the code.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.sets import concat_months
from cabflow.plans import deliveries, ingest, models
from cabflow.sinks.lake import write_monthly_parquet
from cabflow.sources import files, tables


def _read(spark: SparkSession, paths: list[str], color: str) -> DataFrame:
    return concat_months([files.scan_auto(spark, p, color) for p in paths])


def _connection_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="setting of the database driver")
    p.add_argument("--max-connections", type=int, help="connections that write at once")


def _jdbc_args(p: argparse.ArgumentParser, table: str | None) -> None:
    p.add_argument("--input", nargs="+", required=True, help="monthly trip files")
    p.add_argument("--url", required=True, help="JDBC URL of the target database")
    p.add_argument("--table", default=table, required=table is None)
    _connection_args(p)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__.split("\n", 1)[0])
    sub = parser.add_subparsers(dest="job", required=True)
    _jdbc_args(sub.add_parser("green-csv-to-db", help="green files into a table, shared layout"), None)
    _jdbc_args(sub.add_parser("yellow-csv-to-db", help="yellow files, all columns"), "yellow_taxi_data")
    _jdbc_args(sub.add_parser("clean-csv-to-db", help="yellow files without zero-passenger rows"), "yellow_taxi_trips")
    p = sub.add_parser("months-to-db", help="cleaned green months into schema.table")
    _jdbc_args(p, "green_taxi")
    p.add_argument("--schema", default="prefect")
    p = sub.add_parser("csv-to-lake", help="each monthly file as one Parquet dataset")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--color", default="yellow")
    p = sub.add_parser("months-to-daily-lake", help="cleaned green months into the daily lake")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--strays", help="load each file bounded to its month, and put rows of other days below this folder")
    p = sub.add_parser("unify-months", help="monthly Parquet files of both services into one table of Parquet files")
    p.add_argument("--base", required=True, help="folder of the monthly files")
    p.add_argument("--services", nargs="+", default=list(tables.SERVICES), choices=tables.SERVICES)
    p.add_argument("--year", type=int, default=2021)
    p.add_argument("--months", type=int, nargs="+", help="by default all that exist")
    p.add_argument("--out", required=True)
    p = sub.add_parser("lake-to-warehouse", help="one lake month into table rides")
    p.add_argument("--root", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--color", default="yellow")
    p.add_argument("--year", type=int, default=2021)
    p.add_argument("--month", type=int, default=1)
    p.add_argument("--max-rows", type=int, default=ingest.WAREHOUSE_MAX_ROWS)
    p.add_argument("--all-rows", action="store_true", help="load the whole month")
    _connection_args(p)
    p = sub.add_parser("build-models", help="seed, staging views, dimension and trip fact from the raw tables")
    p.add_argument("--tables", required=True, help="folder of the raw tables")
    p.add_argument("--test-run", action="store_true", help="stage only the first 100 rows of each service")
    return parser


def run(spark: SparkSession, argv: list[str] | None = None) -> ingest.LoadResult:
    args = build_parser().parse_args(argv)
    job = args.job
    if job == "build-models":
        return ingest.LoadResult(models.build_trip_models(spark, args.tables, args.test_run))
    if "url" in args:
        connection = {
            "properties": dict(p.split("=", 1) for p in args.property), "max_connections": args.max_connections
        }
    if job == "lake-to-warehouse":
        rows = None if args.all_rows else args.max_rows
        return ingest.lake_to_warehouse(
            spark, args.root, args.url, args.color, args.year, args.month, rows, **connection
        )
    if job == "csv-to-lake":
        return ingest.csv_to_lake(_read(spark, args.input, args.color), args.root, args.color)
    if job == "unify-months":
        rows = ingest.unify_monthly_files(spark, args.base, tuple(args.services), args.year, args.months)
        return ingest.LoadResult(spark.read.parquet(write_monthly_parquet(rows, args.out)), paths=[args.out])
    if job == "months-to-daily-lake" and args.strays:
        for path in args.input:
            deliveries.load_bounded(files.scan_auto(spark, path, "green"), files.file_name(path), args.root, args.strays)
        return ingest.LoadResult(files.read_daily_lake(spark, args.root), paths=[args.root, args.strays])
    if job == "months-to-daily-lake":
        return ingest.months_to_daily_lake(_read(spark, args.input, "green"), args.root)
    color = "yellow" if job in ("yellow-csv-to-db", "clean-csv-to-db") else "green"
    raw = _read(spark, args.input, color)
    if job == "green-csv-to-db":
        return ingest.green_csv_to_db(raw, args.url, args.table, **connection)
    if job == "yellow-csv-to-db":
        return ingest.yellow_csv_to_db(raw, args.url, args.table, **connection)
    if job == "clean-csv-to-db":
        return ingest.clean_csv_to_db(raw, args.url, args.table, **connection)
    return ingest.months_to_db(raw, args.url, args.schema, args.table, **connection)


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(name)s %(message)s")
    spark = SparkSession.builder.appName("cabflow").getOrCreate()
    result = run(spark, argv)
    if result.counts:
        print(result.counts)
    for path in result.paths:
        print(path)


if __name__ == "__main__":
    main()
