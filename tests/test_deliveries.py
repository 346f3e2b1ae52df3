"""The delivery audit against a plain count of what arrived and what the log says."""

import csv
import datetime as dt
import io
from collections import Counter

import duckdb

from salesmart.plans.jobs import audit_deliveries


def _utc(value):
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_delivery_audit_matches_brute_force(spark, sf001):
    got = {(r.file_name, r.delivered_at): (r.declared_rows, r.actual_rows, r.status) for r in audit_deliveries(spark, sf001).collect()}
    arrived = Counter()
    for name, at in duckdb.sql(f"SELECT source_file, ingested_at FROM '{sf001}/pet_sales.parquet'").fetchall():
        arrived[(name, _utc(at))] += 1
    for name, at, content in duckdb.sql(f"SELECT file_name, delivered_at, content FROM '{sf001}/sales_csv_files.parquet'").fetchall():
        records = [r for r in csv.reader(io.StringIO(content, newline=""))][1:]
        arrived[(name, _utc(at))] += len([r for r in records if r])
    log = {}
    for delivery_id, name, at, declared in duckdb.sql(
        f"SELECT delivery_id, file_name, delivered_at, declared_rows FROM '{sf001}/delivery_log.parquet' ORDER BY delivery_id DESC"
    ).fetchall():
        log[(name, _utc(at))] = declared
    expected = {}
    for key in set(arrived) | set(log):
        declared, actual = log.get(key), arrived.get(key, 0)
        if key not in arrived:
            status = "missing"
        elif key not in log:
            status = "unlogged"
        elif declared is None:
            status = "unknown"
        elif declared != actual:
            status = "mismatch"
        else:
            status = "ok"
        expected[key] = (declared, actual, status)
    assert got == expected
