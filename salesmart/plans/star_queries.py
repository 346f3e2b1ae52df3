"""Questions about the star schema, each a function of (spark, input folder) returning a DataFrame.

The folder holds the ``pet_sales`` table of typed sale records. Cleaning, dimensions and facts
follow the warehouse rules: NULL text becomes '', dates parse strictly as month/day/year, text is
compared exactly, and keys are dense and ordered by natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import cleaning
from salesmart.operators import enrich
from salesmart.operators.keys import assign_keys as assign_dense_keys
from salesmart.operators.star import DIMENSIONS, STORE, resolve_keys
from salesmart.plans.context import warehouse

_DELIVERY_COLUMNS = ["source_file", "ingested_at", "id"]


def fill_blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with NULL text replaced by ''."""
    return cleaning.fill_blank_strings(warehouse(spark, folder).raw)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with sale, release and expiry dates parsed; bad text becomes NULL."""
    return cleaning.parse_dates(warehouse(spark, folder).raw)


def with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale line's amount, quantity times exported price, exact."""
    raw = warehouse(spark, folder).raw
    return cleaning.with_amount(raw).select(*_DELIVERY_COLUMNS, "sale_quantity", "sale_total_price", "amount")


def with_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's parsed day with its calendar year and month."""
    raw = warehouse(spark, folder).raw
    parsed = raw.select(*_DELIVERY_COLUMNS, "sale_date", cleaning.parse_us_date(F.col("sale_date")).alias("sale_day"))
    return cleaning.with_year_month(parsed, "sale_day")


def dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_pet")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_customer")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_seller")


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_product_category")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_product")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_store")


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dimension("dim_supplier")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned record with the dense rank of its shop among all distinct shops."""
    cleaned = warehouse(spark, folder).cleaned
    columns = list(STORE.attributes)
    keyed = assign_dense_keys(cleaned.select(*_DELIVERY_COLUMNS, *columns), columns, "store_key")
    return keyed.select(*_DELIVERY_COLUMNS, "store_name", "store_key")


def _looked_up(spark: SparkSession, folder: str, tables: list[str], null_safe: bool) -> DataFrame:
    wh = warehouse(spark, folder)
    return resolve_keys(wh.cleaned, wh.dimensions(tables), null_safe, keep=_DELIVERY_COLUMNS, tables=tables)


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's customer key by its natural key; a NULL compared value finds no member."""
    return _looked_up(spark, folder, ["dim_customer"], null_safe=False)


def lookup_key_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's customer key with NULL equal to NULL, so every record resolves."""
    return _looked_up(spark, folder, ["dim_customer"], null_safe=True)


def lookup_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's category key, then its product key with that category key as a matched column."""
    return _looked_up(spark, folder, ["dim_product_category", "dim_product"], null_safe=False)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per sale record, with five dimension keys, date, quantity and exported price."""
    return warehouse(spark, folder).star["fact_sales"]


def fact_sales_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose dimension lookups treat NULL as equal to NULL, so no key is lost."""
    return warehouse(spark, folder).star_null_safe["fact_sales"]


def fact_sales_pet_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Facts matching customers without their pet: a buyer with n pets yields n facts per sale."""
    return warehouse(spark, folder).star_pet_fanout["fact_sales"]


def enrich_fact(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_fact(warehouse(spark, folder).star)


def enrich_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_snowflake(warehouse(spark, folder).star)


def rebuild_raw_from_star(spark: SparkSession, folder: str) -> DataFrame:
    """The star joined back into the 44 record columns it keeps, one row per fact."""
    return enrich.rebuild_records(warehouse(spark, folder).star)


def approx_customers_by_country(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customer members per country, with a mergeable sketch per group.

    A member is the buyer's six attributes and pet, NULLs equal: NULL age is hashed through an
    explicit flag so that it cannot collide with a real age.
    """
    cleaned = warehouse(spark, folder).cleaned
    pet, customer = DIMENSIONS["dim_pet"], DIMENSIONS["dim_customer"]
    member = F.struct(
        *[F.col(src) for src in customer.attributes.values() if src != "customer_age"],
        F.coalesce(F.col("customer_age"), F.lit(0)).alias("age"),
        F.col("customer_age").isNull().alias("age_missing"),
        *[F.col(src) for src in pet.attributes.values()],
    )
    return cleaned.groupBy("customer_country").agg(
        F.approx_count_distinct(member, relative_error).cast("long").alias("approx_customers")
    )
