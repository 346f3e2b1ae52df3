"""A stored warehouse that follows deliveries and corrections must equal one built anew."""

import pytest
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import marts
from salesmart.operators.keys import UNKNOWN_SIZE, Keyed
from salesmart.operators.marts import MART_KEYS, build_marts, fact_sums
from salesmart.operators.star import Star
from salesmart.plans import updates
from salesmart.plans.context import warehouse
from salesmart.plans.jobs import run_warehouse_job
from salesmart.schemas import MART_TABLE_TYPES, STAR_WRITE_ORDER
from salesmart.sources import storage
from salesmart.sources.tables import read_csv_files
from tests.records import sales_frame


def rows(table):
    return sorted(map(str, table.collect()))


def stored_marts(spark, target):
    return {mart: rows(table) for mart, table in storage.read_tables(spark, target, list(MART_TABLE_TYPES)).items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_updated_marts_equal_rebuilt_ones_whatever_the_order(spark, data_root, workdir, data):
    wh, files = warehouse(spark, f"{data_root}/{data}"), read_csv_files(spark, f"{data_root}/{data}")
    run_warehouse_job(spark, wh.raw, workdir, star=wh.star)
    updates.prepare_updates(spark, workdir, wh.raw.select(F.col("source_file").alias("file_name")))
    first = files.agg(F.min("file_name")).first()[0]
    updates.load_deliveries(spark, workdir, files.where(F.col("file_name") == first))
    updates.load_deliveries(spark, workdir, files)
    found = stored_marts(spark, workdir)
    rebuilt = build_marts(updates.stored_star(spark, workdir))
    assert found == {mart: rows(storage.conform(table, MART_TABLE_TYPES[mart])) for mart, table in rebuilt.items()}
    updates.load_deliveries(spark, workdir, files)
    assert stored_marts(spark, workdir) == found


def facts_in_words(star):
    """Facts with their members' attributes instead of keys."""
    pets = star["dim_pet"].withColumnRenamed("pet_id", "pet")
    customers = star["dim_customer"].join(pets, F.col("pet_id") == F.col("pet"), "left").drop("pet", "pet_id")
    categories = star["dim_product_category"].withColumnRenamed("category_id", "category")
    products = star["dim_product"].join(categories, F.col("category_id") == F.col("category"), "left").drop("category", "category_id")
    fact = star["fact_sales"].drop("sale_id")
    for members, key in [(customers, "customer_id"), (products, "product_id"), *((star[f"dim_{t}"], f"{t}_id") for t in ("seller", "store", "supplier"))]:
        words = members.select(F.col(key), F.to_json(F.struct(*[c for c in members.columns if c != key])).alias(f"{key}_words"))
        fact = fact.join(words, key, "left").drop(key)
    return fact


def test_withdrawn_deliveries_leave_no_trace(spark, workdir, monkeypatch):
    monkeypatch.setattr(updates, "FACT_BLOCK_BITS", 1)
    kept = [{"source_file": "a", "customer_age": None}, {"source_file": "a", "sale_date": "2/1/2021"}] + [{"source_file": "a"}] * 5
    wrong = [{"source_file": "b"}] * 3 + [{"source_file": "b", "store_name": "Gone", "customer_pet_name": "Tom", "product_category": "New"}]
    raw = sales_frame(spark, [kept[0], *wrong, *kept[1:]])
    run_warehouse_job(spark, raw, workdir)
    before = {t: {row[0] for row in table.collect()} for t, table in storage.read_tables(spark, workdir, STAR_WRITE_ORDER).items()}
    cleaned = clean_sales(raw)
    updates.withdraw(spark, workdir, cleaned.where("source_file = 'b'"), cleaned.where("source_file = 'a'"))
    after = storage.read_tables(spark, workdir, STAR_WRITE_ORDER)
    run_warehouse_job(spark, raw.where("source_file = 'a'"), f"{workdir}/anew")
    anew = storage.read_tables(spark, f"{workdir}/anew", STAR_WRITE_ORDER)
    for table in STAR_WRITE_ORDER:
        assert {row[0] for row in after[table].collect()} <= before[table]
        assert after[table].count() == anew[table].count(), table
    as_star = lambda tables: Star({t: Keyed(df, 0, UNKNOWN_SIZE) for t, df in tables.items()})
    assert rows(facts_in_words(as_star(after))) == rows(facts_in_words(as_star(anew)))
    without_keys = lambda target, mart: rows(storage.read_tables(spark, target, [mart])[mart].drop("product_id", "customer_id", "store_id", "supplier_id"))
    for mart in MART_TABLE_TYPES:
        assert without_keys(workdir, mart) == without_keys(f"{workdir}/anew", mart)
    found = stored_marts(spark, workdir)
    updates.withdraw(spark, workdir, cleaned.limit(0), cleaned)
    assert stored_marts(spark, workdir) == found


@pytest.fixture
def summed(monkeypatch):
    """The marts for which facts are aggregated, once for each time."""
    found = []

    def noted(fact, mart):
        found.append(mart)
        return fact_sums(fact, mart)

    for module in (marts, updates):
        monkeypatch.setattr(module, "fact_sums", noted)
    return found


def test_update_aggregates_earlier_and_new_facts_once_each(spark, data_root, summed):
    updates.update_marts_from_append(spark, f"{data_root}/sf0.001").collect()
    assert sorted(summed) == sorted([*MART_KEYS] * 2)


def test_withdrawal_aggregates_remaining_facts_once(spark, workdir, summed):
    raw = sales_frame(spark, [{"source_file": "a"}, {"source_file": "b"}])
    run_warehouse_job(spark, raw, workdir)
    updates.prepare_updates(spark, workdir, raw.select(F.col("source_file").alias("file_name")))
    summed.clear()
    cleaned = clean_sales(raw)
    updates.withdraw(spark, workdir, cleaned.where("source_file = 'b'"), cleaned.where("source_file = 'a'"))
    assert sorted(summed) == sorted(MART_KEYS)
