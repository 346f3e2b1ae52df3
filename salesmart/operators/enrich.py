"""Joining the star back together: fact enrichment and the raw-record round trip.

All joins are left joins by surrogate key. Keys are unique in their dimension, so no fact is lost
or repeated; a fact with a NULL key gets NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import attach
from salesmart.operators.star import DIMENSIONS, Star


def enrich_fact(star: Star) -> DataFrame:
    """Every fact with its customer's name, e-mail, age and country."""
    facts = star["fact_sales"].select("sale_id", "customer_id", "quantity", "price")
    return attach(
        facts,
        star["dim_customer"],
        "customer_id",
        ["first_name", "last_name", "email", "age", "country"],
        star.size("dim_customer"),
    )


def enrich_snowflake(star: Star) -> DataFrame:
    """Every fact with its product's attributes, then the name of the product's category."""
    facts = star["fact_sales"].select("sale_id", "product_id", "quantity", "price")
    with_product = attach(
        facts,
        star["dim_product"],
        "product_id",
        ["product_name", "product_rating", "product_reviews", "category_id"],
        star.size("dim_product"),
    )
    with_category = attach(
        with_product,
        star["dim_product_category"],
        "category_id",
        {"name": "category_name"},
        star.size("dim_product_category"),
    )
    return with_category.select(
        "sale_id", "product_id", "quantity", "price", "product_name", "product_rating", "product_reviews", "category_name"
    )


# Record columns recovered from the star, in record order.
REBUILT_RECORD_COLUMNS = [
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
]


def _record_names(table: str) -> dict[str, str]:
    """Dimension column to the record column it was taken from (casts undone by name)."""
    names = {}
    for column, source in DIMENSIONS[table].attributes.items():
        names[column] = source if source.isidentifier() else column
    return names


def rebuild_records(star: Star) -> DataFrame:
    """Join the star back into sale records: the 44 record columns the warehouse keeps, per fact.

    Pets are reached through customers and categories through products. For facts whose keys all
    resolve, the rows equal the cleaned input records as a multiset.
    """
    rows = star["fact_sales"].select(
        "sale_id",
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "supplier_id",
        F.col("date").alias("sale_date"),
        F.col("quantity").alias("sale_quantity"),
        F.col("price").alias("sale_total_price"),
    )
    rows = attach(rows, star["dim_customer"], "customer_id", _record_names("dim_customer") | {"pet_id": "__pet_id"}, star.size("dim_customer"))
    rows = attach(
        rows.withColumnRenamed("__pet_id", "pet_id"), star["dim_pet"], "pet_id", _record_names("dim_pet"), star.size("dim_pet")
    )
    rows = attach(rows, star["dim_seller"], "seller_id", _record_names("dim_seller"), star.size("dim_seller"))
    rows = attach(
        rows,
        star["dim_product"],
        "product_id",
        _record_names("dim_product") | {"category_id": "category_id"},
        star.size("dim_product"),
    )
    rows = attach(
        rows, star["dim_product_category"], "category_id", _record_names("dim_product_category"), star.size("dim_product_category")
    )
    rows = attach(rows, star["dim_store"], "store_id", _record_names("dim_store"), star.size("dim_store"))
    rows = attach(rows, star["dim_supplier"], "supplier_id", _record_names("dim_supplier"), star.size("dim_supplier"))
    return rows.select("sale_id", *REBUILT_RECORD_COLUMNS)
