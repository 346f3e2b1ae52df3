"""Column layouts of the sale records, the star schema and the marts.

The sale record layout is fixed and positional: delivered CSV files may carry other header names,
so columns bind by their place in the file, never by header text.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 50 columns of one sale record, in file order, with their types.
SALE_RECORD_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "string"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(12,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,2)"),
    ("product_reviews", "int"),
    ("product_release_date", "string"),
    ("product_expiry_date", "string"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

SALE_RECORD_NAMES = [name for name, _ in SALE_RECORD_COLUMNS]

# Date columns that arrive as month/day/year text.
DATE_TEXT_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

# Record columns the warehouse never stores.
UNUSED_RECORD_COLUMNS = [
    "id",
    "product_price",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
]


def spark_type(kind: str) -> T.DataType:
    """The Spark type of a short type name as used in the layouts of this module."""
    simple = {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
        "double": T.DoubleType(),
        "boolean": T.BooleanType(),
    }
    if kind in simple:
        return simple[kind]
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    if match is None:
        raise ValueError(f"unknown column type {kind!r}")
    return T.DecimalType(int(match.group(1)), int(match.group(2)))


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A struct of nullable fields: any field of a real export may be missing."""
    return T.StructType([T.StructField(n, spark_type(k), True) for n, k in columns])


def sale_record_schema() -> T.StructType:
    return struct_of(SALE_RECORD_COLUMNS)


# Declared column types of the stored star, table by table, in column order.
STAR_TABLE_TYPES: dict[str, list[tuple[str, str]]] = {
    "dim_pet": [
        ("pet_id", "bigint"),
        ("pet_type", "string"),
        ("pet_name", "string"),
        ("pet_breed", "string"),
    ],
    "dim_customer": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("age", "int"),
        ("email", "string"),
        ("country", "string"),
        ("postal_code", "string"),
        ("pet_id", "bigint"),
    ],
    "dim_seller": [
        ("seller_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("country", "string"),
        ("postal_code", "string"),
    ],
    "dim_product_category": [
        ("category_id", "bigint"),
        ("name", "string"),
        ("pet_category", "string"),
    ],
    "dim_product": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category_id", "bigint"),
        ("product_weight", "decimal(10,2)"),
        ("product_color", "string"),
        ("product_size", "string"),
        ("product_brand", "string"),
        ("product_material", "string"),
        ("product_description", "string"),
        ("product_rating", "decimal(10,2)"),
        ("product_reviews", "int"),
        ("product_release_date", "date"),
        ("product_expiry_date", "date"),
    ],
    "dim_store": [
        ("store_id", "bigint"),
        ("store_name", "string"),
        ("store_location", "string"),
        ("store_city", "string"),
        ("store_state", "string"),
        ("store_country", "string"),
        ("store_phone", "string"),
        ("store_email", "string"),
    ],
    "dim_supplier": [
        ("supplier_id", "bigint"),
        ("supplier_name", "string"),
        ("supplier_contact", "string"),
        ("supplier_email", "string"),
        ("supplier_phone", "string"),
        ("supplier_address", "string"),
        ("supplier_city", "string"),
        ("supplier_country", "string"),
    ],
    "fact_sales": [
        ("sale_id", "bigint"),
        ("customer_id", "bigint"),
        ("seller_id", "bigint"),
        ("product_id", "bigint"),
        ("store_id", "bigint"),
        ("supplier_id", "bigint"),
        ("date", "date"),
        ("quantity", "int"),
        ("price", "decimal(12,2)"),
    ],
}

# Parents come before children so that every foreign key has its target stored first.
STAR_WRITE_ORDER = [
    "dim_pet",
    "dim_customer",
    "dim_seller",
    "dim_product_category",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "fact_sales",
]

# Declared column types of the six marts, in column order. Money is decimal(20,2) so that monthly
# and per-member totals never overflow.
MART_TABLE_TYPES: dict[str, list[tuple[str, str]]] = {
    "mart_products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category_name", "string"),
        ("total_quantity_sold", "bigint"),
        ("total_revenue", "decimal(20,2)"),
        ("product_rating", "decimal(10,2)"),
        ("product_reviews", "bigint"),
    ],
    "mart_clients": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("age", "int"),
        ("country", "string"),
        ("total_spent", "decimal(20,2)"),
        ("avg_check", "decimal(20,2)"),
        ("orders_count", "bigint"),
    ],
    "mart_date": [
        ("year", "int"),
        ("month", "int"),
        ("monthly_revenue", "decimal(20,2)"),
        ("orders_count", "bigint"),
        ("avg_order_value", "decimal(20,2)"),
    ],
    "mart_stores": [
        ("store_id", "bigint"),
        ("store_name", "string"),
        ("store_email", "string"),
        ("store_location", "string"),
        ("store_city", "string"),
        ("store_country", "string"),
        ("total_revenue", "decimal(20,2)"),
        ("avg_check", "decimal(20,2)"),
        ("orders_count", "bigint"),
    ],
    "mart_suppliers": [
        ("supplier_id", "bigint"),
        ("supplier_name", "string"),
        ("supplier_email", "string"),
        ("supplier_city", "string"),
        ("supplier_country", "string"),
        ("total_revenue", "decimal(20,2)"),
        ("avg_price", "decimal(20,2)"),
        ("orders_count", "bigint"),
    ],
    "mart_quality_products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("total_quantity_sold", "bigint"),
        ("total_revenue", "decimal(20,2)"),
        ("product_rating", "decimal(10,2)"),
        ("product_reviews", "bigint"),
    ],
}

# Columns of the seller mart, built on request beside the six standard marts.
MART_SELLERS_COLUMNS: list[tuple[str, str]] = [
    ("seller_id", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("email", "string"),
    ("country", "string"),
    ("total_revenue", "decimal(20,2)"),
    ("avg_check", "decimal(20,2)"),
    ("orders_count", "bigint"),
]

# The grain of each mart: its key columns, which are also its storage sort order.
MART_GRAIN: dict[str, list[str]] = {
    "mart_products": ["product_id"],
    "mart_clients": ["customer_id"],
    "mart_date": ["year", "month"],
    "mart_stores": ["store_id"],
    "mart_suppliers": ["supplier_id"],
    "mart_quality_products": ["product_id"],
}

# The revenue column of each mart; all six sum to the same fact total.
MART_REVENUE_COLUMN: dict[str, str] = {
    "mart_products": "total_revenue",
    "mart_clients": "total_spent",
    "mart_date": "monthly_revenue",
    "mart_stores": "total_revenue",
    "mart_suppliers": "total_revenue",
    "mart_quality_products": "total_revenue",
}
