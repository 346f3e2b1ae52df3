"""Edge cases of the warehouse rules, each on a handful of records built by the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators import marts, reports
from salesmart.operators.star import build_star
from tests.records import sales_frame

D = Decimal


def test_unparseable_sale_dates_form_one_null_month(spark):
    rows = [{"sale_date": d, "sale_total_price": D("1.00")} for d in ["", "2/30/2021", "5/4/21", "2021-05-14", "1/5/2021"]]
    monthly = {(r.year, r.month): r.orders_count for r in marts.mart_date(build_star(clean_sales(sales_frame(spark, rows)))).collect()}
    assert monthly == {(None, None): 4, (2021, 1): 1}


def test_null_price_counts_as_order_but_not_in_the_mean(spark):
    rows = [{"sale_quantity": 2, "sale_total_price": D("10.00")}, {"sale_quantity": 1, "sale_total_price": None}]
    client = marts.mart_clients(build_star(clean_sales(sales_frame(spark, rows)))).first()
    assert (client.total_spent, client.avg_check, client.orders_count) == (D("20.00"), D("20.00"), 2)


def test_category_names_merge_across_animal_groups(spark):
    rows = [{"pet_category": "Dogs"}, {"product_name": "Seed", "pet_category": "Birds"}, {"product_name": "Ball", "product_category": "Toy"}]
    star = build_star(clean_sales(sales_frame(spark, rows)))
    assert star["dim_product_category"].count() == 3
    by_name = reports.revenue_by_category(marts.mart_products(star)).collect()
    assert sorted(r.category_name for r in by_name) == ["Food", "Toy"]


def test_shuffled_input_gives_the_same_star(spark):
    rows = [{"store_name": f"S{i % 7}", "customer_first_name": f"C{i % 11}", "sale_quantity": i} for i in range(60)]
    base = sales_frame(spark, rows)
    shuffled = base.repartition(7, F.rand(seed=1)).orderBy(F.rand(seed=2))
    first, second = build_star(clean_sales(base)), build_star(clean_sales(shuffled))
    for table in first.tables:
        assert sorted(map(tuple, first[table].collect()), key=str) == sorted(map(tuple, second[table].collect()), key=str), table


def test_large_amounts_do_not_overflow_the_marts(spark):
    rows = [{"sale_quantity": 2, "sale_total_price": D("60000000.00")}] * 3
    product = marts.mart_products(build_star(clean_sales(sales_frame(spark, rows)))).first()
    assert product.total_revenue == D("360000000.00")
