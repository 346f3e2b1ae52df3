"""Building small sale-record tables for tests, with every column of the record layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.schemas import SALE_RECORD_COLUMNS, struct_of

RECORD_COLUMNS = SALE_RECORD_COLUMNS + [("source_file", "string"), ("ingested_at", "timestamp")]

# Made-up constant attributes shared by the test records.
DEFAULTS = {
    "customer_first_name": "Ann",
    "customer_last_name": "Smith",
    "customer_age": 30,
    "customer_email": "ann@example.com",
    "customer_country": "Norway",
    "customer_postal_code": "0150",
    "customer_pet_type": "dog",
    "customer_pet_name": "Rex",
    "customer_pet_breed": "Collie",
    "seller_first_name": "Bo",
    "seller_last_name": "Lind",
    "seller_email": "bo@example.com",
    "seller_country": "Norway",
    "seller_postal_code": "0151",
    "product_name": "Kibble",
    "product_category": "Food",
    "product_price": Decimal("5.00"),
    "product_quantity": 10,
    "sale_date": "1/5/2021",
    "sale_quantity": 1,
    "sale_total_price": Decimal("1.00"),
    "store_name": "North",
    "store_location": "Main St 1",
    "store_city": "Oslo",
    "store_state": "",
    "store_country": "Norway",
    "store_phone": "555-0101",
    "store_email": "north@example.com",
    "pet_category": "Dogs",
    "product_weight": Decimal("1.00"),
    "product_color": "Brown",
    "product_size": "Small",
    "product_brand": "Acme",
    "product_material": "Mixed",
    "product_description": "Dry food",
    "product_rating": Decimal("4.50"),
    "product_reviews": 10,
    "product_release_date": "1/1/2020",
    "product_expiry_date": "1/1/2023",
    "supplier_name": "X",
    "supplier_contact": "Xena",
    "supplier_email": "x@example.com",
    "supplier_phone": "555-0199",
    "supplier_address": "Depot Road 1",
    "supplier_city": "Oslo",
    "supplier_country": "Norway",
    "source_file": "test_000.csv",
    "ingested_at": dt.datetime(2021, 2, 1, 0, 0, 0),
}


def sales_frame(spark, rows: list[dict]):
    """A pet_sales-shaped DataFrame: each row is DEFAULTS overridden by the given values."""
    data = []
    for i, row in enumerate(rows, start=1):
        values = {**DEFAULTS, "id": i, "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, **row}
        data.append(tuple(values[name] for name, _ in RECORD_COLUMNS))
    return spark.createDataFrame(data, struct_of(RECORD_COLUMNS))
