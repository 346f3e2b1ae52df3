"""Streaming jobs over delivery files landed by the test, including a restart from the checkpoint."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators.marts import mart_date
from salesmart.operators.star import build_star
from salesmart.streaming.mart_stream import read_delivery_counts, start_delivery_counts_stream, start_mart_date_stream
from tests.records import sales_frame


def _deliveries(spark):
    """Three made-up deliveries; the last carries a late record for January."""
    at = [dt.datetime(2021, m, 15) for m in (2, 3, 4)]
    first = [{"source_file": "f1", "ingested_at": at[0], "sale_date": "1/10/2021", "store_name": "N"}] * 2
    second = [{"source_file": "f2", "ingested_at": at[1], "sale_date": "2/10/2021", "customer_first_name": "Bo"}]
    third = [
        {"source_file": "f3", "ingested_at": at[2], "sale_date": "3/3/2021", "sale_total_price": Decimal("4.00")},
        {"source_file": "f3", "ingested_at": at[2], "sale_date": "1/20/2021", "product_name": "Late"},
    ]
    return [sales_frame(spark, rows) for rows in (first, second, third)]


def _run(spark, workdir, start):
    deliveries = _deliveries(spark)
    schema = deliveries[0].schema
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    for part in (deliveries[:2], deliveries[2:]):
        for frame in part:
            name = frame.select("source_file").first()[0]
            frame.coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
        query = start(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    union = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])
    return union


def test_monthly_stream_takes_late_records_into_their_month(spark, workdir):
    union = _run(spark, workdir, lambda s, c: start_mart_date_stream(s, f"{workdir}/mart", c))
    streamed = sorted(map(tuple, spark.read.parquet(f"{workdir}/mart").collect()), key=str)
    expected = sorted(map(tuple, mart_date(build_star(clean_sales(union))).collect()), key=str)
    assert streamed == expected
    january = [r for r in streamed if r[:2] == (2021, 1)][0]
    assert january[3] == 3


def test_delivery_count_stream(spark, workdir):
    _run(spark, workdir, lambda s, c: start_delivery_counts_stream(s, f"{workdir}/counts", c))
    log = spark.createDataFrame(
        [(1, "f1", dt.datetime(2021, 2, 15), 2), (2, "f2", dt.datetime(2021, 3, 15), 5)],
        "delivery_id long, file_name string, delivered_at timestamp, declared_rows int",
    )
    rows = {r.source_file: (r.actual_rows, r.declared_rows, r.matches) for r in read_delivery_counts(spark, f"{workdir}/counts", log).collect()}
    assert rows == {"f1": (2, 2, True), "f2": (1, 5, False), "f3": (2, None, None)}
    assert spark.read.parquet(f"{workdir}/counts").select(F.max("epoch")).first()[0] >= 2


@pytest.mark.parametrize("start", [start_delivery_counts_stream, start_mart_date_stream])
def test_few_state_partitions_hold_the_totals(spark, workdir, start):
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        _run(spark, workdir, lambda s, c: start(s, f"{workdir}/out", c))
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, usual)
    assert len([n for n in os.listdir(f"{workdir}/checkpoint/state/0") if n.isdigit()]) == 12
