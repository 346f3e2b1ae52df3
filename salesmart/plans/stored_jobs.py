"""Jobs that start from stored tables: marts from a stored star, reports from stored marts, named tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.operators.keys import UNKNOWN_SIZE, Keyed
from salesmart.operators.marts import build_marts
from salesmart.operators.star import Star
from salesmart.plans.context import warehouse
from salesmart.plans.incremental_jobs import appended_star
from salesmart.plans.jobs import (
    load_star_from_csv_job,
    mart_totals,
    publish_star,
    run_warehouse_job,
    stored,
    stored_row_counts,
)
from salesmart.schemas import MART_TABLE_TYPES, STAR_TABLE_TYPES, STAR_WRITE_ORDER
from salesmart.session import scratch_folder
from salesmart.sources import storage
from salesmart.sources.csv_records import read_delivered_files

#: Each report and the mart it reads.
REPORTS = {
    "top_products": "mart_products",
    "revenue_by_category": "mart_products",
    "product_ratings": "mart_products",
    "top_customers": "mart_clients",
    "customers_by_country": "mart_clients",
    "customer_avg_check": "mart_clients",
    "sales_trends": "mart_date",
    "revenue_period_comparison": "mart_date",
    "monthly_avg_order": "mart_date",
    "top_stores": "mart_stores",
    "sales_by_store_location": "mart_stores",
    "store_avg_check": "mart_stores",
    "top_suppliers": "mart_suppliers",
    "supplier_avg_price": "mart_suppliers",
    "sales_by_supplier_country": "mart_suppliers",
    "rating_extremes": "mart_quality_products",
    "rating_sales_correlation": "mart_quality_products",
    "most_reviewed_products": "mart_quality_products",
}


def rebuild_marts(spark: SparkSession, target: str) -> DataFrame:
    """Replace the six marts under ``target`` by those of the star stored there; rows and revenue of each."""
    tables = storage.read_tables(spark, target, STAR_WRITE_ORDER)
    star = Star({name: Keyed(table, 0, UNKNOWN_SIZE) for name, table in tables.items()})
    storage.write_mart_tables(spark, build_marts(star), target)
    return mart_totals(storage.read_tables(spark, target, list(MART_TABLE_TYPES)))


def marts_from_stored_star(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star of history and raw deliveries, then rebuild all marts from the stored tables alone."""
    target = scratch_folder(spark, "stored-star")
    publish_star(spark, appended_star(spark, folder).star, target)
    return rebuild_marts(spark, target)


def write_reports(spark: SparkSession, marts: dict[str, DataFrame], target: str) -> DataFrame:
    """Store each of the eighteen reports as a table, replacing earlier ones; rows and columns of each."""
    found = {name: getattr(reports, name)(marts[mart]) for name, mart in REPORTS.items()}
    storage.write_table_set(spark, found, target, "overwrite")
    counted = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count", F.lit(len(table.columns)).cast("int").alias("column_count")
        )
        for name, table in storage.read_tables(spark, target, list(REPORTS)).items()
    ]
    return reduce(DataFrame.unionByName, counted)


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the eighteen report questions from the stored marts and store the answers."""
    return write_reports(spark, stored(spark, folder).mart_tables(), scratch_folder(spark, "reports"))


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Columns of the fourteen tables as a SQL user sees them, with the number of values that are not NULL."""
    described = []
    for name in [*STAR_TABLE_TYPES, *MART_TABLE_TYPES]:
        table = spark.table(f"`{database}`.{name}")
        filled = table.agg(*(F.count(column).alias(column) for column in table.columns))
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(kind).alias("data_type"),
                F.col(column).alias("filled_rows"),
            )
            for position, (column, kind) in enumerate(table.dtypes, 1)
        ]
        described.append(filled.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, described)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse, open its fourteen tables under their names in a new database, and describe them."""
    wh = warehouse(spark, folder)
    target = scratch_folder(spark, "named-tables")
    run_warehouse_job(spark, wh.raw, target, star=wh.star)
    database = f"salesmart_{uuid.uuid4().hex[:12]}"
    storage.create_tables(spark, database, target)
    return describe_tables(spark, database)


def load_csv_folder_job(spark: SparkSession, source: str, target: str, mode: str = "errorifexists") -> DataFrame:
    """Load every ``.csv`` file of a folder: quarantine, star and marts under ``target``; rows of each table."""
    loaded = load_star_from_csv_job(spark, read_delivered_files(spark, source), target, mode)
    rebuild_marts(spark, target)
    return loaded.unionByName(stored_row_counts(spark, target, list(MART_TABLE_TYPES)))
