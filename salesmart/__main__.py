"""Command line: run the warehouse jobs with spark-submit or python -m salesmart.

    spark-submit --py-files salesmart.zip salesmart/__main__.py load --input /data/sales --target /warehouse/current
    python -m salesmart load-csv --input /data/sales --target /warehouse/from-files
    python -m salesmart load-csv-folder --input /data/exports --target /warehouse/from-files
    python -m salesmart marts --target /warehouse/current
    python -m salesmart append --input /data/new_sales --target /warehouse/current
    python -m salesmart audit-deliveries --input /data/sales --output /reports/deliveries

``--input`` is a folder holding the input tables (pet_sales, sales_csv_files, delivery_log as
Parquet), for load-csv-folder one of CSV files. ``append`` also rebuilds the marts beside the star. Each command prints the row counts of what it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart.plans import jobs, stored_jobs
from salesmart.sources import storage
from salesmart.sources.tables import read_csv_files, read_delivery_log, read_pet_sales


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description="Retail sales warehouse jobs on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="build the star and the marts from typed sale records")
    load.add_argument("--input", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--mode", choices=["errorifexists", "overwrite"], default="errorifexists")
    csv = commands.add_parser("load-csv", help="build the star from delivered CSV files, quarantining bad records")
    csv.add_argument("--input", required=True)
    csv.add_argument("--target", required=True)
    csv.add_argument("--mode", choices=["errorifexists", "overwrite"], default="errorifexists")
    files = commands.add_parser("load-csv-folder", help="build star and marts from a folder of CSV files")
    files.add_argument("--input", required=True)
    files.add_argument("--target", required=True)
    files.add_argument("--mode", choices=["errorifexists", "overwrite"], default="errorifexists")
    files.add_argument("--database", help="also open the tables to SQL users under this database")
    marts = commands.add_parser("marts", help="rebuild the six marts from a stored star")
    marts.add_argument("--target", required=True)
    append = commands.add_parser("append", help="append typed sale records to a stored star, keeping its keys")
    append.add_argument("--input", required=True)
    append.add_argument("--target", required=True)
    audit = commands.add_parser("audit-deliveries", help="reconcile the delivery log with what arrived")
    audit.add_argument("--input", required=True)
    audit.add_argument("--output", required=True)
    return parser


def run(spark: SparkSession, argv: list[str]):
    """Run one command and return the DataFrame of counts (or audit rows) it reports."""
    args = _parser().parse_args(argv)
    if args.command == "load":
        return jobs.run_warehouse_job(spark, read_pet_sales(spark, args.input), args.target, args.mode)
    if args.command == "load-csv":
        return jobs.load_star_from_csv_job(spark, read_csv_files(spark, args.input), args.target, args.mode)
    if args.command == "append":
        counts = jobs.write_star_job(spark, read_pet_sales(spark, args.input), args.target, mode="append")
        stored_jobs.rebuild_marts(spark, args.target)
        return counts
    if args.command == "marts":
        return stored_jobs.rebuild_marts(spark, args.target)
    if args.command == "load-csv-folder":
        counts = stored_jobs.load_csv_folder_job(spark, args.input, args.target, args.mode)
        if args.database:
            storage.create_tables(spark, args.database, args.target)
        return counts
    report = jobs.delivery_audit(
        read_pet_sales(spark, args.input), read_csv_files(spark, args.input), read_delivery_log(spark, args.input)
    )
    report.write.mode("errorifexists").parquet(args.output)
    return spark.read.parquet(args.output).groupBy("status").count()


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    for row in run(spark, sys.argv[1:] if argv is None else argv).collect():
        print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()
