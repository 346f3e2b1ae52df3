"""The command-line jobs, run in-process against the small input folder."""

import pytest

from salesmart.__main__ import run


def test_load_then_refuse_then_audit(spark, sf0001, workdir):
    counts = {r.table_name: r.row_count for r in run(spark, ["load", "--input", sf0001, "--target", f"{workdir}/wh"]).collect()}
    assert len(counts) == 14 and counts["fact_sales"] == spark.read.parquet(f"{sf0001}/pet_sales.parquet").count()
    with pytest.raises(FileExistsError):
        run(spark, ["load", "--input", sf0001, "--target", f"{workdir}/wh"])
    statuses = {r.status for r in run(spark, ["audit-deliveries", "--input", sf0001, "--output", f"{workdir}/audit"]).collect()}
    assert statuses <= {"ok", "missing", "unlogged", "unknown", "mismatch"} and statuses


def test_append_keeps_counts_of_unchanged_members(spark, sf0001, workdir):
    run(spark, ["load", "--input", sf0001, "--target", f"{workdir}/wh"])
    before = {t: spark.read.parquet(f"{workdir}/wh/{t}").count() for t in ["dim_store", "fact_sales"]}
    after = {r.table_name: r.row_count for r in run(spark, ["append", "--input", sf0001, "--target", f"{workdir}/wh"]).collect()}
    assert after["dim_store"] == before["dim_store"]
    assert after["fact_sales"] == 2 * before["fact_sales"]
