"""Readers for the input tables of the warehouse.

``pet_sales`` holds typed sale records as delivered, with ``source_file`` and ``ingested_at`` of their
delivery; ``sales_csv_files`` holds raw CSV deliveries as whole file texts; ``delivery_log`` records
every logged file delivery. All are Parquet, so only the columns a query uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def read_pet_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sale records: the 50 record columns plus ``source_file`` and ``ingested_at``."""
    return read_table(spark, folder, "pet_sales")


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV deliveries: ``file_name``, ``delivered_at`` and the whole file text ``content``."""
    return read_table(spark, folder, "sales_csv_files")


def read_delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_log")
