"""Writing the star and marts: write modes, all-or-nothing publishing, sorted marts, year partitions."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators.marts import build_marts
from salesmart.operators.star import build_star
from salesmart.plans.jobs import KeyAuditError, publish_star, run_warehouse_job, write_star_job
from salesmart.schemas import MART_GRAIN
from salesmart.sources import storage
from tests.records import sales_frame


def _rows():
    return [{}, {"store_name": "South", "sale_date": "2/3/2022"}, {"product_name": "Ball", "sale_date": "bad"}]


def test_run_warehouse_writes_fourteen_tables_and_refuses_to_rerun(spark, workdir):
    raw = sales_frame(spark, _rows())
    counts = {r.table_name: r.row_count for r in run_warehouse_job(spark, raw, workdir).collect()}
    assert len(counts) == 14 and counts["fact_sales"] == 3 and counts["mart_date"] == 3
    with pytest.raises(FileExistsError):
        run_warehouse_job(spark, raw, workdir)
    first = {t: sorted(map(tuple, spark.read.parquet(f"{workdir}/{t}").collect()), key=str) for t in counts}
    run_warehouse_job(spark, raw, workdir, mode="overwrite")
    second = {t: sorted(map(tuple, spark.read.parquet(f"{workdir}/{t}").collect()), key=str) for t in counts}
    assert first == second


def test_existing_table_blocks_whole_star(spark, workdir):
    star = build_star(clean_sales(sales_frame(spark, _rows())))
    spark.range(1).write.parquet(f"{workdir}/fact_sales")
    with pytest.raises(FileExistsError):
        publish_star(spark, star, workdir)
    assert not storage.path_exists(spark, f"{workdir}/dim_pet")


def test_key_violation_publishes_nothing(spark, workdir):
    star = build_star(clean_sales(sales_frame(spark, _rows())))
    keyed = star.tables["dim_store"]
    keyed.df = keyed.df.unionByName(keyed.df)
    with pytest.raises(KeyAuditError):
        publish_star(spark, star, workdir)
    assert not storage.path_exists(spark, f"{workdir}/dim_pet")


def test_round_trip_keeps_null_and_empty_text_apart(spark, workdir):
    df = spark.createDataFrame([("",), (None,), (" a ",)], "t string")
    storage.write_table_set(spark, {"t": df}, workdir)
    assert sorted(spark.read.parquet(f"{workdir}/t").collect(), key=str) == sorted(df.collect(), key=str)


def test_append_mode_adds_rows(spark, workdir):
    df = spark.range(3)
    storage.write_table_set(spark, {"t": df}, workdir)
    storage.write_table_set(spark, {"t": df}, workdir, mode="append")
    assert spark.read.parquet(f"{workdir}/t").count() == 6


def test_marts_are_stored_in_grain_order(spark, workdir):
    rows = [{"store_name": f"S{i}", "sale_date": f"{1 + i % 12}/1/{2018 + i % 5}"} for i in range(40)]
    marts = build_marts(build_star(clean_sales(sales_frame(spark, rows))))
    storage.write_mart_tables(spark, marts, workdir)
    for mart, grain in MART_GRAIN.items():
        assert storage.stored_in_order(spark, f"{workdir}/{mart}", grain), mart
    unsorted = marts["mart_stores"].orderBy(F.col("store_id").desc()).coalesce(1)
    unsorted.write.parquet(f"{workdir}/unsorted")
    assert not storage.stored_in_order(spark, f"{workdir}/unsorted", ["store_id"])


def test_fact_partitioned_by_year(spark, workdir):
    star = build_star(clean_sales(sales_frame(spark, _rows())))
    storage.write_partitioned_by_year(star["fact_sales"], f"{workdir}/fact")
    stored = spark.read.parquet(f"{workdir}/fact")
    counts = {r.year: r["count"] for r in stored.groupBy("year").count().collect()}
    assert counts == {2021: 1, 2022: 1, None: 1}
    assert stored.where(F.col("year") == 2022).count() == 1


def test_create_tables_registers_typed_tables_once(spark, workdir):
    created = storage.create_tables(spark, "salesmart_test", workdir)
    assert len(created) == 14
    assert storage.create_tables(spark, "salesmart_test", workdir) == []
    columns = {c.name: c.dataType for c in spark.catalog.listColumns("salesmart_test.mart_date")}
    assert columns["monthly_revenue"] == "decimal(20,2)" and columns["year"] == "int"
    assert spark.table("salesmart_test.fact_sales").count() == 0


def test_append_mode_adds_only_unseen_members_and_keeps_keys(spark, workdir):
    first = sales_frame(spark, [{"store_name": "M"}, {"store_name": "Z"}])
    later = sales_frame(spark, [{"store_name": "A"}, {"store_name": "M"}])
    write_star_job(spark, first, workdir)
    before = {r.store_name: r.store_id for r in spark.read.parquet(f"{workdir}/dim_store").collect()}
    with pytest.raises(FileExistsError):
        write_star_job(spark, later, workdir)
    counts = {r.table_name: r.row_count for r in write_star_job(spark, later, workdir, mode="append").collect()}
    after = {r.store_name: r.store_id for r in spark.read.parquet(f"{workdir}/dim_store").collect()}
    assert after == {**before, "A": 3}
    assert counts["fact_sales"] == 4 and counts["dim_customer"] == 1
    sale_ids = sorted(r.sale_id for r in spark.read.parquet(f"{workdir}/fact_sales").collect())
    assert sale_ids == [1, 2, 3, 4]
    write_star_job(spark, first, workdir, mode="overwrite")
    assert spark.read.parquet(f"{workdir}/fact_sales").count() == 2


def test_publish_refuses_blind_append(spark, workdir):
    star = build_star(clean_sales(sales_frame(spark, _rows())))
    with pytest.raises(ValueError):
        publish_star(spark, star, workdir, mode="append")


def test_append_to_incomplete_star_changes_nothing(spark, workdir):
    raw = sales_frame(spark, _rows())
    write_star_job(spark, raw, workdir, mode="append")  # no table yet: the first star
    os.rename(f"{workdir}/dim_pet", f"{workdir}/_elsewhere")
    with pytest.raises(FileNotFoundError, match="dim_pet"):
        write_star_job(spark, raw, workdir, mode="append")
    assert spark.read.parquet(f"{workdir}/fact_sales").count() == 3


@pytest.mark.parametrize("mode", storage.WRITE_MODES)
def test_failure_while_publishing_keeps_old_tables(spark, workdir, monkeypatch, mode):
    tables = {name: spark.range(3) for name in ("a", "b")}
    if mode != "errorifexists":
        storage.write_table_set(spark, tables, workdir)
    move, moves = storage._rename, []

    def failing(session, source, target):
        moves.append(target)
        if len(moves) == (2 if mode == "errorifexists" else 3):
            raise OSError("storage is gone")
        move(session, source, target)

    monkeypatch.setattr(storage, "_rename", failing)
    with pytest.raises(OSError, match="gone"):
        storage.write_table_set(spark, {name: spark.range(9) for name in tables}, workdir, mode)
    for name in tables:
        if mode == "errorifexists":
            assert not storage.path_exists(spark, f"{workdir}/{name}")
        else:
            assert spark.read.parquet(f"{workdir}/{name}").count() == 3


def test_marts_of_several_files_stay_sorted_when_replaced(spark, workdir):
    mart = spark.range(4000).select(F.col("id").cast("int").alias("year"), (F.col("id") % 12).cast("int").alias("month"))
    mart = mart.withColumns({"monthly_revenue": F.lit(1), "orders_count": F.lit(1), "avg_order_value": F.lit(1)})
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            tables = {"mart_date": storage.sorted_by_grain(mart, ["year", "month"])}
            storage.write_table_set(spark, tables, workdir, "overwrite")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    assert len(spark.read.parquet(f"{workdir}/mart_date").inputFiles()) >= 4
    assert storage.stored_in_order(spark, f"{workdir}/mart_date", ["year", "month"])


@pytest.mark.parametrize("mode", storage.WRITE_MODES)
def test_tables_are_whole_after_a_job_died_between_any_two_moves(spark, workdir, monkeypatch, mode):
    old, new = ({name: spark.range(rows) for name in ("a", "b")} for rows in (3, 9))
    move, expected = storage._rename, 12 if mode == "append" else 9
    for survived in range(6):
        target, moves = f"{workdir}/{survived}", []
        if mode != "errorifexists":
            storage.write_table_set(spark, old, target)

        def dying(session, source, destination, survived=survived, moves=moves):
            if len(moves) == survived:
                raise OSError("the job is gone")  # undoing the moves fails as well
            moves.append(source)
            move(session, source, destination)

        monkeypatch.setattr(storage, "_rename", dying)
        try:
            storage.write_table_set(spark, new, target, mode)
        except OSError:
            pass
        monkeypatch.setattr(storage, "_rename", move)
        if survived == 0 and mode == "errorifexists" and not storage.path_exists(spark, f"{target}/a"):
            continue  # no move was made, so all of them were undone
        counts = {name: table.count() for name, table in storage.read_tables(spark, target, ["a", "b"]).items()}
        assert counts in ({"a": expected, "b": expected}, {"a": 3, "b": 3}), survived
