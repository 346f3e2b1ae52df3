"""Streaming monthly mart and per-delivery record counts.

Running totals live in Spark's state store and are checkpointed with the stream, so a restart
continues from the last committed micro-batch. No watermark is set: a late record updates the month
of its own sale date however late it arrives. The month table is small (one row per calendar
month), so each micro-batch rewrites it whole; delivery counts grow with the data, so only the
deliveries a micro-batch changed are written, one folder per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.cleaning import amount, parse_us_date
from salesmart.functions.money import MONEY_TYPE, exact_mean

EPOCH = "epoch"
#: Most state partitions of a stream. Every micro-batch opens and commits each of them, however few totals it holds.
STATE_PARTITIONS = 12


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their totals in few partitions, not in as many as a large shuffle needs.

    A stream takes over the session's settings when it starts, and its checkpoint holds their number from then on.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def monthly_totals(records: DataFrame) -> DataFrame:
    """Running revenue sum, amount count and order count per (year, month) of the parsed sale date."""
    day = parse_us_date(F.col("sale_date"))
    dated = records.select(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        amount(F.col("sale_quantity"), F.col("sale_total_price")).alias("amount"),
    )
    return dated.groupBy("year", "month").agg(
        F.sum("amount").alias("revenue_sum"),
        F.count("amount").alias("amount_count"),
        F.count(F.lit(1)).alias("orders_count"),
    )


def mart_from_totals(totals: DataFrame) -> DataFrame:
    """The monthly mart's columns from running totals."""
    return totals.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("revenue_sum").cast(MONEY_TYPE).alias("monthly_revenue"),
        F.col("orders_count").cast("long"),
        exact_mean(F.col("revenue_sum"), F.col("amount_count")).alias("avg_order_value"),
    )


def start_mart_date_stream(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the monthly mart at ``target`` from streaming typed sale records."""

    def publish(totals: DataFrame, epoch: int) -> None:
        mart_from_totals(totals).write.mode("overwrite").parquet(target)

    writer = (
        monthly_totals(records)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with few_state_partitions(records.sparkSession):
        return writer.start()


def delivery_counts(records: DataFrame) -> DataFrame:
    """Running record count per delivery (source_file, ingested_at)."""
    return records.groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("actual_rows"))


def start_delivery_counts_stream(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the deliveries each micro-batch changed, partitioned by epoch; replays overwrite their epoch."""

    def publish(changed: DataFrame, epoch: int) -> None:
        (
            changed.withColumn(EPOCH, F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(target)
        )

    writer = (
        delivery_counts(records)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with few_state_partitions(records.sparkSession):
        return writer.start()


def read_delivery_counts(spark: SparkSession, target: str, delivery_log: DataFrame) -> DataFrame:
    """Latest count of every streamed delivery against the count declared in the delivery log.

    Counts only grow, so the latest is the largest. A pair logged twice uses its smallest
    delivery_id; ``matches`` is NULL when nothing was declared.
    """
    latest = spark.read.parquet(target).groupBy("source_file", "ingested_at").agg(
        F.max("actual_rows").cast("long").alias("actual_rows")
    )
    declared = delivery_log.groupBy(
        F.col("file_name").alias("source_file"), F.col("delivered_at").alias("ingested_at")
    ).agg(F.min_by("declared_rows", "delivery_id").cast("int").alias("declared_rows"))
    joined = latest.join(declared, ["source_file", "ingested_at"], "left")
    return joined.select(
        "source_file",
        "ingested_at",
        "actual_rows",
        "declared_rows",
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == F.col("actual_rows")).alias("matches"),
    )
