"""Reading and writing star and mart tables through a relational database over JDBC.

Reads are split into ranges of the surrogate key, so each task fetches its own slice instead of one
task pulling the whole table. Writes use one connection per task with batched inserts. Connection
details always come from the caller; the database's JDBC driver must be on the cluster classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest key of a table, read with one small query; None for an empty table."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties)
    row = bounds.select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str],
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` key ranges (a single read when the table is empty)."""
    options = {**properties, "fetchsize": str(fetch_size), "pushDownPredicate": "false"}
    bounds = key_bounds(spark, url, table, key, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=options)
    low, high = bounds
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=low,
        upperBound=high + 1,
        numPartitions=max(1, min(num_partitions, high - low + 1)),
        properties=options,
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "errorifexists",
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write a table with batched inserts; ``num_partitions`` caps concurrent connections."""
    options = {**properties, "batchsize": str(batch_size)}
    if num_partitions is not None:
        options["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=options)


def copy_tables_to_database(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str], order: list[str], mode: str = "errorifexists"
) -> None:
    """Write several tables in ``order`` (parents before children) to a database."""
    for name in order:
        write_jdbc_table(tables[name], url, name, properties, mode=mode)
