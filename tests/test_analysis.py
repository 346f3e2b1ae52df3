"""Customer, product and delivery analyses against their expected-result SQL, and links between customers by hand."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from salesmart.operators.analysis import category_forecast
from salesmart.operators.customers import resolve_customers
from salesmart.operators.deliveries import MEASURES, delivery_drift
from salesmart.plans import analysis_queries, expected_sql
from salesmart.sources.tables import read_pet_sales
from tests.oracle import assert_same_rows

CASES = {
    "resolve_customers": (analysis_queries.resolve_customers, expected_sql.RESOLVE_CUSTOMERS_SQL),
    "segment_customers": (analysis_queries.segment_customers, expected_sql.SEGMENT_CUSTOMERS_SQL),
    "customer_retention": (analysis_queries.customer_retention, expected_sql.CUSTOMER_RETENTION_SQL),
    "product_history": (analysis_queries.product_history, expected_sql.PRODUCT_HISTORY_SQL),
    "category_seasonality": (analysis_queries.category_seasonality, expected_sql.CATEGORY_SEASONALITY_SQL),
    "revenue_without_copies": (analysis_queries.revenue_without_copies, expected_sql.REVENUE_WITHOUT_COPIES_SQL),
    "abc_products": (analysis_queries.abc_products, expected_sql.ABC_PRODUCTS_SQL),
    "also_bought_products": (analysis_queries.also_bought_products, expected_sql.ALSO_BOUGHT_PRODUCTS_SQL),
    "time_to_next_purchase": (analysis_queries.time_to_next_purchase, expected_sql.TIME_TO_NEXT_PURCHASE_SQL),
    "unresolved_sales": (analysis_queries.unresolved_sales, expected_sql.UNRESOLVED_SALES_SQL),
}


@pytest.mark.parametrize("rows", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_expected_sql(spark, data_root, name, rows):
    query, sql = CASES[name]
    assert_same_rows(query(spark, f"{data_root}/{rows}"), f"{data_root}/{rows}", sql)


def test_links_between_customers_chain(spark):
    # Customers made up for the test: 1-4 chain over e-mail and name, 5 and 6 share only blanks.
    members = [
        (1, "Ann", "Lee", "PT", "10", "ann@example.org"),
        (2, "Anne", "Lee", "PT", "10", " ANN@example.org"),
        (3, "anne", "LEE ", "PT", "10", "lee@example.org"),
        (4, "A.", "Lee", "PT", "11", "lee@example.org"),
        (5, "Bo", "Ek", "SE", "", ""),
        (6, "Bo", "Ek", "SE", "", " "),
    ]
    customers = spark.createDataFrame(members, "customer_id long, first_name string, last_name string, country string, postal_code string, email string")
    found = {row.customer_id: row.person_id for row in resolve_customers(customers).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}
    assert resolve_customers(customers.limit(0)).count() == 0


def test_forecasts_beat_last_month_and_know_nothing_of_the_future(spark, sf001):
    rows = sorted(analysis_queries.category_forecast(spark, sf001).collect())
    errors = {"forecast": 0, "last month": 0}
    for _, months in groupby(rows, key=lambda row: row.product_category):
        months = list(months)
        assert [row.actual_units is None for row in months] == [False] * (len(months) - 1) + [True]
        for before, row in zip(months, months[1:-1], strict=False):
            errors["forecast"] += abs(row.forecast_units - row.actual_units)
            errors["last month"] += abs(before.actual_units - row.actual_units)
    assert errors["forecast"] < 0.9 * errors["last month"]
    day = F.try_to_date("sale_date", "M/d/yyyy")
    sales = read_pet_sales(spark, sf001).where(day.isNotNull()).withColumn("sale_date", day)
    changed = sales.withColumn("sale_quantity", F.when(day >= "2021-06-01", 50).otherwise(F.col("sale_quantity")))
    past = lambda records: sorted(category_forecast(records).where("month <= '2021-06-01'").select("product_category", "month", "forecast_units").collect())
    assert past(sales) == past(changed)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_drift_equals_a_plain_comparison(spark, data_root, data):
    sales = read_pet_sales(spark, f"{data_root}/{data}")
    found = {tuple(row[:3]): row[3:] for row in delivery_drift(sales).collect()}
    rows = sorted(sales.collect(), key=lambda row: row.ingested_at)[:3000]
    deliveries = {}
    for row in rows:
        deliveries.setdefault((row.source_file, row.ingested_at), []).append(row)
    assert len(found) == 49 * sales.select("source_file", "ingested_at").distinct().count()
    for (name, time), delivered in list(deliveries.items())[:-1]:  # the last may be cut
        past = [row for row in rows if row.ingested_at < time]
        for column in [*MEASURES, "sale_date"]:
            new, old = ([row[column] for row in part if row[column] is not None] for part in (delivered, past))
            null_share, past_share, distance = found[name, time, column]
            assert null_share == pytest.approx(1 - len(new) / len(delivered))
            assert past_share == (pytest.approx(1 - len(old) / len(past)) if past else None)
            if column not in MEASURES or not new or not old:
                assert distance is None
                continue
            share = lambda values, v: sum(value <= v for value in values) / len(values)
            assert distance == pytest.approx(max(abs(share(new, v) - share(old, v)) for v in {*new, *old}), abs=0.01)
