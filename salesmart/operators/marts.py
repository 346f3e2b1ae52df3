"""The data marts, aggregated from the fact table.

Six standard marts (products, clients, months, stores, suppliers, product quality), plus a seller
mart and a returns report built the same way on request.

Every mart aggregates the facts first and attaches dimension attributes afterwards: the join then
touches one row per member instead of one per sale, and the aggregate stays a hash aggregate with
map-side partial sums, which also absorbs hot members (the online shop, a top customer).

Definitions shared by all marts:

- amount = quantity * price per fact, exact; sums skip NULLs and are NULL when all are NULL;
- an order (a check) is one fact row, so ``orders_count`` counts facts, NULL amounts included;
- means are exact over non-NULL values and rounded half away from zero to cents, once;
- a NULL key forms its own group, with NULL attributes, so every mart reconciles with the facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import amount
from salesmart.functions.money import MONEY_TYPE, exact_mean
from salesmart.operators.keys import attach
from salesmart.operators.star import Star
from salesmart.schemas import MART_SELLERS_COLUMNS, MART_TABLE_TYPES
from salesmart.session import stored


def _conform(df: DataFrame, mart: str) -> DataFrame:
    """Columns of a mart in declared order and type."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in MART_TABLE_TYPES[mart]])


#: What the facts are grouped by for each mart; the quality mart follows from the product mart.
MART_KEYS = {
    "mart_products": ["product_id"],
    "mart_clients": ["customer_id"],
    "mart_date": ["year", "month"],
    "mart_stores": ["store_id"],
    "mart_suppliers": ["supplier_id"],
}


def _amount_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.withColumn("__amount", amount(F.col("quantity"), F.col("price"))).groupBy(*keys).agg(
        F.sum("__amount").alias("__amount_sum"),
        F.count("__amount").alias("__amount_count"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("quantity").alias("__quantity_sum"),
        F.sum("price").alias("__price_sum"),
        F.count("price").alias("__price_count"),
    )


def fact_sums(fact: DataFrame, mart: str) -> DataFrame:
    """Sums and counts of facts from which a mart follows. Those of separate facts can be merged."""
    dated = fact.withColumns({"year": F.year("date"), "month": F.month("date")}) if mart == "mart_date" else fact
    return _amount_totals(dated, MART_KEYS[mart])


def stored_sums(fact: DataFrame) -> dict[str, DataFrame]:
    """The sums behind every mart, stored, so that whatever follows from them reads the facts no more."""
    with ThreadPoolExecutor(max_workers=len(MART_KEYS)) as pool:
        return dict(zip(MART_KEYS, pool.map(lambda mart: stored(fact_sums(fact, mart), f"sums-of-{mart}"), MART_KEYS), strict=True))


def merge_sums(first: DataFrame, second: DataFrame, mart: str) -> DataFrame:
    """The sums of all facts from those of two parts; a part's missing sum adds nothing."""
    keys = MART_KEYS[mart]
    merged = first.unionByName(second).groupBy(*keys)
    return merged.agg(*[F.sum(name).cast(kind).alias(name) for name, kind in first.dtypes if name not in keys])


def mart_products(star: Star, sums: DataFrame | None = None) -> DataFrame:
    """Per product: units sold, revenue, name, category name, rating and review count."""
    totals = (sums or fact_sums(star["fact_sales"], "mart_products")).select(
        "product_id",
        F.col("__quantity_sum").alias("total_quantity_sold"),
        F.col("__amount_sum").cast(MONEY_TYPE).alias("total_revenue"),
    )
    with_product = attach(
        totals,
        star["dim_product"],
        "product_id",
        ["product_name", "category_id", "product_rating", "product_reviews"],
        star.size("dim_product"),
    )
    with_category = attach(
        with_product,
        star["dim_product_category"],
        "category_id",
        {"name": "category_name"},
        star.size("dim_product_category"),
    )
    return _conform(with_category, "mart_products")


def mart_quality_products(star: Star, products: DataFrame | None = None) -> DataFrame:
    """The product mart without the category name, for rating and review analysis."""
    products = mart_products(star) if products is None else products
    return _conform(products, "mart_quality_products")


def mart_clients(star: Star, sums: DataFrame | None = None) -> DataFrame:
    """Per customer: total spent, mean check, number of orders, and the customer's attributes."""
    totals = (sums or fact_sums(star["fact_sales"], "mart_clients")).select(
        "customer_id",
        F.col("__amount_sum").cast(MONEY_TYPE).alias("total_spent"),
        exact_mean(F.col("__amount_sum"), F.col("__amount_count")).alias("avg_check"),
        "orders_count",
    )
    enriched = attach(
        totals,
        star["dim_customer"],
        "customer_id",
        ["first_name", "last_name", "email", "age", "country"],
        star.size("dim_customer"),
    )
    return _conform(enriched, "mart_clients")


def mart_date(star: Star | None = None, fact: DataFrame | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Per calendar month of sale: revenue, number of orders and mean order value.

    Facts without a sale date form one row with NULL year and month.
    """
    totals = (sums or fact_sums(star["fact_sales"] if fact is None else fact, "mart_date")).select(
        "year",
        "month",
        F.col("__amount_sum").cast(MONEY_TYPE).alias("monthly_revenue"),
        "orders_count",
        exact_mean(F.col("__amount_sum"), F.col("__amount_count")).alias("avg_order_value"),
    )
    return _conform(totals, "mart_date")


def mart_stores(star: Star, sums: DataFrame | None = None) -> DataFrame:
    """Per store: revenue, mean check, number of orders, and the store's attributes."""
    totals = (sums or fact_sums(star["fact_sales"], "mart_stores")).select(
        "store_id",
        F.col("__amount_sum").cast(MONEY_TYPE).alias("total_revenue"),
        exact_mean(F.col("__amount_sum"), F.col("__amount_count")).alias("avg_check"),
        "orders_count",
    )
    enriched = attach(
        totals,
        star["dim_store"],
        "store_id",
        ["store_name", "store_email", "store_location", "store_city", "store_country"],
        star.size("dim_store"),
    )
    return _conform(enriched, "mart_stores")


def mart_suppliers(star: Star, sums: DataFrame | None = None) -> DataFrame:
    """Per supplier: revenue, mean exported sale price, number of orders, and its attributes.

    ``avg_price`` is the mean of the exported sale price of the supplier's facts, not a list price:
    the list price never reaches the star.
    """
    totals = (sums or fact_sums(star["fact_sales"], "mart_suppliers")).select(
        "supplier_id",
        F.col("__amount_sum").cast(MONEY_TYPE).alias("total_revenue"),
        exact_mean(F.col("__price_sum"), F.col("__price_count")).alias("avg_price"),
        "orders_count",
    )
    enriched = attach(
        totals,
        star["dim_supplier"],
        "supplier_id",
        ["supplier_name", "supplier_email", "supplier_city", "supplier_country"],
        star.size("dim_supplier"),
    )
    return _conform(enriched, "mart_suppliers")


def mart_sellers(star: Star) -> DataFrame:
    """Per shop assistant: revenue, mean check, number of orders, and the seller's attributes.

    The seller dimension is loaded with every sale; this mart puts it to use the way the store mart
    does for shops. A NULL seller key forms its own row.
    """
    totals = _amount_totals(star["fact_sales"], ["seller_id"]).select(
        "seller_id",
        F.col("__amount_sum").cast(MONEY_TYPE).alias("total_revenue"),
        exact_mean(F.col("__amount_sum"), F.col("__amount_count")).alias("avg_check"),
        "orders_count",
    )
    enriched = attach(
        totals, star["dim_seller"], "seller_id", ["first_name", "last_name", "email", "country"], star.size("dim_seller")
    )
    return enriched.select(*[F.col(name).cast(kind).alias(name) for name, kind in MART_SELLERS_COLUMNS])


def returns_by_product(star: Star) -> DataFrame:
    """Returned items (negative quantity) per product and calendar month of sale.

    ``returned_units`` is minus the summed quantity and ``returned_amount`` the summed absolute line
    amount of the return lines, both positive whatever sign the export gives the price. Products and
    months without returns have no row; NULL keys form their own.
    """
    returns = star["fact_sales"].where(F.col("quantity") < 0)
    dated = returns.withColumns(
        {"year": F.year("date"), "month": F.month("date"), "__amount": amount(F.col("quantity"), F.col("price"))}
    )
    totals = dated.groupBy("product_id", "year", "month").agg(
        F.count(F.lit(1)).alias("returns_count"),
        (-F.sum("quantity")).cast("long").alias("returned_units"),
        F.sum(F.abs("__amount")).cast(MONEY_TYPE).alias("returned_amount"),
    )
    named = attach(totals, star["dim_product"], "product_id", ["product_name"], star.size("dim_product"))
    return named.select(
        "product_id",
        "product_name",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "returns_count",
        "returned_units",
        "returned_amount",
    )


MART_BUILDERS = {
    "mart_products": mart_products,
    "mart_clients": mart_clients,
    "mart_date": mart_date,
    "mart_stores": mart_stores,
    "mart_suppliers": mart_suppliers,
    "mart_quality_products": mart_quality_products,
}


def build_marts(star: Star, sums: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All six marts, from ``sums`` per mart if given, else from the facts."""
    sums = sums or {}
    products = mart_products(star, sums.get("mart_products"))
    return {
        "mart_products": products,
        "mart_clients": mart_clients(star, sums.get("mart_clients")),
        "mart_date": mart_date(star, sums=sums.get("mart_date")),
        "mart_stores": mart_stores(star, sums.get("mart_stores")),
        "mart_suppliers": mart_suppliers(star, sums.get("mart_suppliers")),
        "mart_quality_products": mart_quality_products(star, products),
    }
