"""Load audits find injected faults: duplicate keys, dangling foreign keys and missing quantities."""

from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import audit
from salesmart.operators.star import build_star
from tests.records import sales_frame


def _star(spark):
    rows = [{}, {"store_name": "South"}, {"sale_quantity": None, "customer_first_name": "Cy"}]
    return build_star(clean_sales(sales_frame(spark, rows))).frames()


def _violations(df):
    return {(r.table_name, r.column_name): r.violations for r in df.collect()}


def test_clean_star_has_no_violations_but_reports_missing_quantity(spark):
    tables = _star(spark)
    assert set(_violations(audit.check_primary_keys(tables)).values()) == {0}
    assert set(_violations(audit.check_foreign_keys(tables)).values()) == {0}
    assert _violations(audit.check_not_null(tables)) == {("fact_sales", "quantity"): 1}


def test_injected_faults_are_each_found_once(spark):
    tables = _star(spark)
    stores = tables["dim_store"]
    tables["dim_store"] = stores.unionByName(stores.where(F.col("store_id") == 1))
    facts = tables["fact_sales"]
    tables["fact_sales"] = facts.withColumn(
        "supplier_id", F.when(F.col("sale_id") == 1, F.lit(999)).otherwise(F.col("supplier_id"))
    )
    pk = _violations(audit.check_primary_keys(tables))
    fk = _violations(audit.check_foreign_keys(tables))
    assert pk[("dim_store", "store_id")] == 1 and sum(pk.values()) == 1
    assert fk[("fact_sales", "supplier_id")] == 1 and sum(fk.values()) == 1


def test_null_primary_key_counts(spark):
    tables = _star(spark)
    tables["dim_pet"] = tables["dim_pet"].unionByName(tables["dim_pet"].withColumn("pet_id", F.lit(None).cast("long")))
    assert _violations(audit.check_primary_keys(tables))[("dim_pet", "pet_id")] == 1


def test_row_counts_flag_fact_count_against_raw(spark):
    raw = sales_frame(spark, [{}, {}])
    tables = build_star(clean_sales(raw)).frames()
    ok = {r.table_name: r.ok for r in audit.row_counts(raw, tables).collect()}
    assert all(ok.values())
    tables["fact_sales"] = tables["fact_sales"].limit(1)
    assert {r.table_name: r.ok for r in audit.row_counts(raw, tables).collect()}["fact_sales"] is False
