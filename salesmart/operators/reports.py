"""Reports over the data marts: rankings, distributions, trends and a correlation.

Rankings skip rows whose key or measure is NULL and always end their ordering with the surrogate
key, so the top k set is exact. Distributions keep NULL groups so that their totals reconcile with
the marts. Top-k is a ``orderBy().limit()``, which Spark runs as a per-partition top-k followed by
a merge of k rows per partition, never a full sort into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import MONEY_TYPE, exact_mean

# Float sums are accumulated in partition order, which varies with the cluster layout; correlation
# coefficients are rounded to this many decimals so that repeated runs agree.
CORRELATION_DECIMALS = 12


def _top(df: DataFrame, measure: str, key: str, k: int, columns: list[str], descending: bool = True) -> DataFrame:
    ordered_measure = F.col(measure).desc() if descending else F.col(measure).asc()
    top = df.where(F.col(key).isNotNull() & F.col(measure).isNotNull()).orderBy(ordered_measure, F.col(key).asc()).limit(k)
    # The window runs over at most k rows.
    rank_order = Window.orderBy(ordered_measure, F.col(key).asc())
    return top.select(F.row_number().over(rank_order).alias("rank"), *columns)


def top_products(mart_products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units sold, ties by product_id."""
    return _top(
        mart_products,
        "total_quantity_sold",
        "product_id",
        k,
        ["product_id", "product_name", "category_name", "total_quantity_sold", "total_revenue"],
    )


def revenue_by_category(mart_products: DataFrame) -> DataFrame:
    """Revenue per category name; animal groups sharing a category name are merged."""
    return mart_products.groupBy("category_name").agg(F.sum("total_revenue").cast(MONEY_TYPE).alias("total_revenue"))


def product_ratings(mart_products: DataFrame) -> DataFrame:
    """Rating and review count per product: one product key has one rating."""
    return mart_products.select(
        "product_id",
        F.col("product_rating").alias("avg_rating"),
        F.col("product_reviews").cast("long").alias("total_reviews"),
    )


def product_ratings_by_name(mart_products: DataFrame) -> DataFrame:
    """Mean rating and total reviews per product name, over all product members with that name."""
    return mart_products.groupBy("product_name").agg(
        exact_mean(F.sum("product_rating"), F.count("product_rating"), result_type="decimal(10,2)").alias("avg_rating"),
        F.sum("product_reviews").cast("long").alias("total_reviews"),
    )


def top_customers(mart_clients: DataFrame, k: int = 10) -> DataFrame:
    """The k customers who spent most, ties by customer_id."""
    return _top(
        mart_clients,
        "total_spent",
        "customer_id",
        k,
        ["customer_id", "first_name", "last_name", "email", "country", "total_spent", "orders_count"],
    )


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def customers_by_country(mart_clients: DataFrame) -> DataFrame:
    """Number and share of customers (mart rows) per country; NULL country is its own group."""
    total = mart_clients.agg(F.count(F.lit(1))).scalar()
    grouped = mart_clients.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))
    return grouped.select("country", "customer_count", _share(F.col("customer_count"), total).alias("share"))


def customer_avg_check(mart_clients: DataFrame) -> DataFrame:
    return mart_clients.select("customer_id", "avg_check")


def sales_trends(mart_date: DataFrame) -> DataFrame:
    """Revenue and orders per month and per year in one table, told apart by ``level``."""
    rolled = mart_date.rollup("year", "month").agg(
        F.grouping_id().alias("__level"),
        F.sum("monthly_revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("orders_count").cast("long").alias("orders"),
    )
    return rolled.where(F.col("__level") < 3).select(
        F.when(F.col("__level") == 0, F.lit("month")).otherwise(F.lit("year")).alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "revenue",
        "orders",
    )


def revenue_period_comparison(mart_date: DataFrame) -> DataFrame:
    """Each month against the calendar month before it and the same month a year earlier.

    An earlier month without a row gives NULL, never the nearest earlier row; the comparison is an
    equi-join on a month index, so it needs no single-partition window.
    """
    months = mart_date.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", "monthly_revenue", (F.col("year") * 12 + F.col("month") - 1).alias("__index")
    )
    earlier = months.select(F.col("__index").alias("__earlier_index"), F.col("monthly_revenue").alias("__earlier"))
    prev_month = earlier.select(
        (F.col("__earlier_index") + 1).alias("__index"), F.col("__earlier").alias("prev_month_revenue")
    )
    prev_year = earlier.select(
        (F.col("__earlier_index") + 12).alias("__index"), F.col("__earlier").alias("prev_year_revenue")
    )
    joined = months.join(prev_month, "__index", "left").join(prev_year, "__index", "left")

    def diff(prev: str) -> Column:
        return (F.col("monthly_revenue") - F.col(prev)).cast("decimal(21,2)")

    def ratio(prev: str) -> Column:
        return F.when(F.col(prev) != 0, _share(F.col("monthly_revenue"), F.col(prev)))

    return joined.select(
        "year",
        "month",
        "monthly_revenue",
        "prev_month_revenue",
        diff("prev_month_revenue").alias("mom_diff"),
        ratio("prev_month_revenue").alias("mom_ratio"),
        "prev_year_revenue",
        diff("prev_year_revenue").alias("yoy_diff"),
        ratio("prev_year_revenue").alias("yoy_ratio"),
    )


def monthly_avg_order(mart_date: DataFrame) -> DataFrame:
    return mart_date.select("year", "month", "avg_order_value")


def top_stores(mart_stores: DataFrame, k: int = 5) -> DataFrame:
    """The k stores with the highest revenue, ties by store_id."""
    return _top(
        mart_stores,
        "total_revenue",
        "store_id",
        k,
        ["store_id", "store_name", "store_city", "store_country", "total_revenue", "orders_count"],
    )


def sales_by_store_location(mart_stores: DataFrame) -> DataFrame:
    """Store revenue and orders per (country, city) and per country, told apart by ``level``."""
    rolled = mart_stores.rollup("store_country", "store_city").agg(
        F.grouping_id().alias("__level"),
        F.sum("total_revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("orders_count").cast("long").alias("orders"),
    )
    return rolled.where(F.col("__level") < 3).select(
        F.when(F.col("__level") == 0, F.lit("city")).otherwise(F.lit("country")).alias("level"),
        "store_country",
        "store_city",
        "revenue",
        "orders",
    )


def store_avg_check(mart_stores: DataFrame) -> DataFrame:
    return mart_stores.select("store_id", "avg_check")


def top_suppliers(mart_suppliers: DataFrame, k: int = 5) -> DataFrame:
    """The k suppliers with the highest revenue, ties by supplier_id."""
    return _top(
        mart_suppliers,
        "total_revenue",
        "supplier_id",
        k,
        ["supplier_id", "supplier_name", "supplier_country", "total_revenue", "orders_count"],
    )


def supplier_avg_price(mart_suppliers: DataFrame) -> DataFrame:
    return mart_suppliers.select("supplier_id", "avg_price")


def sales_by_supplier_country(mart_suppliers: DataFrame) -> DataFrame:
    """Revenue, orders and revenue share per supplier country."""
    total = mart_suppliers.agg(F.sum("total_revenue")).scalar()
    grouped = mart_suppliers.groupBy("supplier_country").agg(
        F.sum("total_revenue").cast(MONEY_TYPE).alias("total_revenue"),
        F.sum("orders_count").cast("long").alias("orders_count"),
    )
    return grouped.select(
        "supplier_country",
        "total_revenue",
        "orders_count",
        F.when(total != 0, _share(F.col("total_revenue"), total)).alias("revenue_share"),
    )


def rating_extremes(mart_quality: DataFrame, k: int = 10) -> DataFrame:
    """The k highest- and k lowest-rated products, labelled by ``side``, ties by product_id."""
    columns = ["product_id", "product_name", "product_rating"]
    top = _top(mart_quality, "product_rating", "product_id", k, columns, descending=True)
    bottom = _top(mart_quality, "product_rating", "product_id", k, columns, descending=False)
    return top.select(F.lit("top").alias("side"), "*").unionByName(bottom.select(F.lit("bottom").alias("side"), "*"))


def rating_sales_correlation(mart_quality: DataFrame) -> DataFrame:
    """Pearson correlation of product rating and units sold, with the number of products used.

    NULL when fewer than two products qualify or either variable is constant.
    """
    pairs = mart_quality.where(F.col("product_rating").isNotNull() & F.col("total_quantity_sold").isNotNull())
    x = F.col("product_rating").cast("double")
    y = F.col("total_quantity_sold").cast("double")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.covar_pop(x, y).alias("__cov"),
        F.stddev_pop(x).alias("__sx"),
        F.stddev_pop(y).alias("__sy"),
    )
    correlation = F.when(
        (F.col("n_products") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0),
        F.round(F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")), CORRELATION_DECIMALS),
    )
    return stats.select(correlation.cast("double").alias("correlation"), F.col("n_products").cast("long"))


def most_reviewed_products(mart_quality: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most reviews, ties by product_id."""
    return _top(
        mart_quality,
        "product_reviews",
        "product_id",
        k,
        ["product_id", "product_name", "product_reviews", "product_rating"],
    )


def discount_by_store(records_with_store: DataFrame) -> DataFrame:
    """Per store and month of sale: lines sold below list price, their share and the amount given up.

    ``records_with_store`` are cleaned sale records with a resolved ``store_id``. A line counts when
    quantity, list price and exported amount are all present; it is discounted when the exported
    amount is below quantity times list price, and the discount is the difference. The list price
    never reaches the star, so this report reads the records themselves.
    """
    full = F.col("sale_quantity").cast("decimal(10,0)") * F.col("product_price")
    priced = records_with_store.where(
        F.col("sale_quantity").isNotNull() & F.col("product_price").isNotNull() & F.col("sale_total_price").isNotNull()
    ).select(
        "store_id",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        (F.col("sale_total_price") < full).alias("__discounted"),
        (full - F.col("sale_total_price")).alias("__gap"),
    )
    grouped = priced.groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("__discounted").alias("discounted_lines"),
        F.sum(F.when(F.col("__discounted"), F.col("__gap"))).alias("__discount"),
    )
    return grouped.select(
        "store_id",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("lines").cast("long"),
        F.col("discounted_lines").cast("long"),
        (F.col("discounted_lines").cast("double") / F.col("lines").cast("double")).alias("discount_share"),
        F.coalesce(F.col("__discount"), F.lit(0)).cast(MONEY_TYPE).alias("discount_amount"),
    )
