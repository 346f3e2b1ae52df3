"""A four-row sale fixture small enough to check every mart and several reports by hand."""

from decimal import Decimal

import pytest

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import marts, reports
from salesmart.operators.star import build_star
from tests.records import sales_frame

D = Decimal

CUSTOMER_B = {"customer_first_name": "Bea", "customer_last_name": "Berg", "customer_email": "bea@example.com"}
SOUTH = {"store_name": "South", "store_email": "south@example.com"}
SUPPLIER_Y = {"supplier_name": "Y", "supplier_email": "y@example.com"}
BALL = {"product_name": "Ball", "product_category": "Toy", "product_rating": D("2.00"), "product_reviews": 30}
SEED = {"product_name": "Seed", "product_rating": D("3.00"), "product_reviews": 20}


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        {"sale_date": "1/5/2021", "sale_quantity": 2, "sale_total_price": D("10.00")},
        {**BALL, **SUPPLIER_Y, "sale_date": "1/20/2021", "sale_quantity": 1, "sale_total_price": D("5.50")},
        {**CUSTOMER_B, **SOUTH, "sale_date": "3/1/2021", "sale_quantity": 3, "sale_total_price": D("10.01")},
        {**CUSTOMER_B, **SOUTH, **SEED, "sale_date": "1/7/2022", "sale_quantity": 4, "sale_total_price": D("2.25")},
    ]
    return build_star(clean_sales(sales_frame(spark, rows)))


def test_product_mart(star):
    rows = {r.product_name: (r.total_quantity_sold, r.total_revenue) for r in marts.mart_products(star).collect()}
    assert rows == {"Kibble": (5, D("50.03")), "Seed": (4, D("9.00")), "Ball": (1, D("5.50"))}


def test_customer_and_store_marts_round_half_up(star):
    clients = {r.first_name: (r.total_spent, r.avg_check, r.orders_count) for r in marts.mart_clients(star).collect()}
    assert clients == {"Ann": (D("25.50"), D("12.75"), 2), "Bea": (D("39.03"), D("19.52"), 2)}
    stores = {r.store_name: (r.total_revenue, r.avg_check, r.orders_count) for r in marts.mart_stores(star).collect()}
    assert stores == {"North": (D("25.50"), D("12.75"), 2), "South": (D("39.03"), D("19.52"), 2)}


def test_monthly_mart(star):
    rows = {(r.year, r.month): (r.monthly_revenue, r.orders_count, r.avg_order_value) for r in marts.mart_date(star).collect()}
    assert rows == {
        (2021, 1): (D("25.50"), 2, D("12.75")),
        (2021, 3): (D("30.03"), 1, D("30.03")),
        (2022, 1): (D("9.00"), 1, D("9.00")),
    }


def test_supplier_mart_mean_price(star):
    rows = {r.supplier_name: (r.total_revenue, r.avg_price, r.orders_count) for r in marts.mart_suppliers(star).collect()}
    assert rows == {"X": (D("59.03"), D("7.42"), 3), "Y": (D("5.50"), D("5.50"), 1)}


def test_every_mart_reconciles(star):
    built = marts.build_marts(star)
    for name, column in [
        ("mart_products", "total_revenue"),
        ("mart_clients", "total_spent"),
        ("mart_date", "monthly_revenue"),
        ("mart_stores", "total_revenue"),
        ("mart_suppliers", "total_revenue"),
        ("mart_quality_products", "total_revenue"),
    ]:
        assert built[name].groupBy().sum(column).first()[0] == D("64.53"), name


def test_reports(star):
    products = marts.mart_products(star)
    by_category = {r.category_name: r.total_revenue for r in reports.revenue_by_category(products).collect()}
    assert by_category == {"Food": D("59.03"), "Toy": D("5.50")}
    monthly = marts.mart_date(star)
    years = {r.year: r.revenue for r in reports.sales_trends(monthly).collect() if r.level == "year"}
    assert years == {2021: D("55.53"), 2022: D("9.00")}
    comparison = {(r.year, r.month): r for r in reports.revenue_period_comparison(monthly).collect()}
    assert all(r.prev_month_revenue is None and r.mom_diff is None for r in comparison.values())
    assert comparison[(2022, 1)].yoy_diff == D("-16.50")
    correlation = reports.rating_sales_correlation(marts.mart_quality_products(star)).first()
    assert correlation.n_products == 3
    assert round(correlation.correlation, 6) == 0.922613
    top = reports.top_products(products).collect()
    assert [(r.rank, r.product_name) for r in top] == [(1, "Kibble"), (2, "Seed"), (3, "Ball")]


def test_constant_rating_gives_null_correlation(spark):
    rows = [{"product_name": n, "sale_quantity": q} for n, q in [("A", 1), ("B", 5), ("C", 2)]]
    star = build_star(clean_sales(sales_frame(spark, rows)))
    result = reports.rating_sales_correlation(marts.mart_quality_products(star)).first()
    assert result.correlation is None and result.n_products == 3
