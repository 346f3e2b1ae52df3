"""The data marts and the reports on them, each a function of (spark, input folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import audit, reports
from salesmart.operators import marts as mart_ops
from salesmart.operators.keys import lookup_key
from salesmart.operators.star import DIMENSIONS
from salesmart.plans.context import warehouse
from salesmart.plans.jobs import stored


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return warehouse(spark, folder).marts[name]


def _stored_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A mart as stored once per session, so that reports never go back to the facts."""
    return stored(spark, folder).mart_tables()[name]


def mart_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_products")


def mart_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_clients")


def mart_date(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_date")


def mart_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_stores")


def mart_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_suppliers")


def mart_quality_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_quality_products")


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """One repeatable row of the product mart: the product with the smallest key."""
    products = _stored_mart(spark, folder, "mart_products")
    return products.where(F.col("product_id").isNotNull()).orderBy("product_id").limit(1)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_stored_mart(spark, folder, "mart_products"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_stored_mart(spark, folder, "mart_products"))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_ratings(_stored_mart(spark, folder, "mart_products"))


def product_ratings_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_ratings_by_name(_stored_mart(spark, folder, "mart_products"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_stored_mart(spark, folder, "mart_clients"))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_country(_stored_mart(spark, folder, "mart_clients"))


def customer_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_avg_check(_stored_mart(spark, folder, "mart_clients"))


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_trends(_stored_mart(spark, folder, "mart_date"))


def revenue_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_period_comparison(_stored_mart(spark, folder, "mart_date"))


def monthly_avg_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_avg_order(_stored_mart(spark, folder, "mart_date"))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(_stored_mart(spark, folder, "mart_stores"))


def sales_by_store_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_store_location(_stored_mart(spark, folder, "mart_stores"))


def store_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_avg_check(_stored_mart(spark, folder, "mart_stores"))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_suppliers(_stored_mart(spark, folder, "mart_suppliers"))


def supplier_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_avg_price(_stored_mart(spark, folder, "mart_suppliers"))


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_supplier_country(_stored_mart(spark, folder, "mart_suppliers"))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_extremes(_stored_mart(spark, folder, "mart_quality_products"))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_sales_correlation(_stored_mart(spark, folder, "mart_quality_products"))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_reviewed_products(_stored_mart(spark, folder, "mart_quality_products"))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every surrogate key of the star is present and unique (0 violations when correct)."""
    return audit.check_primary_keys(warehouse(spark, folder).star.frames())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL foreign key of the star refers to an existing parent row."""
    return audit.check_foreign_keys(warehouse(spark, folder).star.frames())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose required quantity is missing."""
    return audit.check_not_null(warehouse(spark, folder).star.frames())


def mart_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller mart: revenue, mean check and orders per shop assistant."""
    return mart_ops.mart_sellers(warehouse(spark, folder).star)


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units and amount per product and month of sale."""
    return mart_ops.returns_by_product(warehouse(spark, folder).star)


def late_records_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of sale, how many records missed the delivery before their own (sold before it arrived)."""
    return audit.late_records_by_month(warehouse(spark, folder).cleaned)


def discount_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold below list price, their share and the amount given up, per store and month."""
    wh = warehouse(spark, folder)
    dims = wh.dimensions(["dim_store"])
    store = DIMENSIONS["dim_store"]
    rows = wh.cleaned.select(
        "sale_date", "sale_quantity", "product_price", "sale_total_price", *store.attribute_exprs("s__")
    )
    resolved = lookup_key(
        rows,
        dims["dim_store"],
        [(f"s__{c}", c) for c in store.attributes],
        "store_id",
        dim_size=dims.size("dim_store"),
        hashed=True,
    )
    return reports.discount_by_store(resolved)
