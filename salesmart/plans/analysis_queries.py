"""Customer, product and delivery analyses, each a function of (spark, input folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import analysis, customers, deliveries
from salesmart.plans.context import warehouse


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every customer member."""
    return warehouse(spark, folder).persons


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every person scored by how recently, how often and for how much they bought."""
    wh = warehouse(spark, folder)
    return customers.segment_customers(wh.star_null_safe["fact_sales"], wh.persons)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the persons who first bought in a month bought again in each later month."""
    wh = warehouse(spark, folder)
    return customers.customer_retention(wh.star_null_safe["fact_sales"], wh.persons)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each rating and review count of a product was in force."""
    star = warehouse(spark, folder).star_null_safe
    return analysis.product_history(star["fact_sales"], star["dim_product"])


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue per calendar month against its average month."""
    return analysis.category_seasonality(warehouse(spark, folder).cleaned)


def revenue_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with every sale counted once, and what copies had added."""
    return analysis.revenue_without_copies(warehouse(spark, folder).cleaned)


def unresolved_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue without a customer, product or other key, by missing value."""
    return analysis.unresolved_sales(warehouse(spark, folder).cleaned)


def abc_products(spark: SparkSession, folder: str) -> DataFrame:
    """Which products make the first 80 % of revenue."""
    star = warehouse(spark, folder).star_null_safe
    return analysis.abc_products(star["fact_sales"], star["dim_product"])


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten others that its buyers most often bought beyond chance."""
    wh = warehouse(spark, folder)
    return analysis.also_bought_products(wh.star_null_safe["fact_sales"], wh.dimension("dim_product"), wh.persons)


def time_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers take to come back, those who haven't yet included."""
    wh = warehouse(spark, folder)
    return customers.time_to_next_purchase(wh.star_null_safe["fact_sales"], wh.persons)


def category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units of each category per month, the coming one included."""
    return analysis.category_forecast(warehouse(spark, folder).cleaned)


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each column of each delivery differs from all earlier deliveries."""
    return deliveries.delivery_drift(warehouse(spark, folder).raw)
