"""Questions about products, seasons and the quality of the deliveries that the marts can't answer."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import amount
from salesmart.functions.money import MONEY_TYPE, money_sum
from salesmart.operators.keys import number_rows, running_sum
from salesmart.operators.star import DIMENSIONS
from salesmart.session import stored

#: Values that a record needs to find its customer or product.
REQUIRED_VALUES = {
    "customer_id": ["customer_age"],
    "product_id": ["product_weight", "product_rating", "product_reviews", "product_release_date", "product_expiry_date"],
}
#: Dimensions that facts refer to.
FACT_DIMENSIONS = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier"]


def record_amount() -> Column:
    return amount(F.col("sale_quantity"), F.col("sale_total_price"))


def lasting_digest(products: DataFrame) -> Column:
    """Digest of the attributes that all rating versions of a product share."""
    lasting = [c for c in products.columns if c not in ("product_id", "product_rating", "product_reviews")]
    return F.sha2(F.to_json(F.struct(*lasting), {"ignoreNullFields": "false"}), 256)


def product_history(facts: DataFrame, products: DataFrame) -> DataFrame:
    """From when to when each rating and review count of a product was in force.

    ``facts`` must have a product_id for every sale. A product is known by a digest of its lasting attributes, which
    spares the shuffles its description. Only its sale days, not its sales, are put in order.
    """
    digest = lasting_digest(products)
    members = products.where("product_rating IS NOT NULL AND product_reviews IS NOT NULL").select(
        digest.alias("product"), F.struct("product_reviews", "product_rating", "product_id").alias("state")
    )
    days = facts.where(F.col("date").isNotNull()).select("product_id", "date").distinct()
    states = days.join(members, F.col("product_id") == F.col("state.product_id")).groupBy("product", "date").agg(
        F.max("state")["product_id"].alias("product_id")
    )
    in_time = Window.partitionBy("product").orderBy("date")
    before = F.lag("product_id").over(in_time)
    changes = states.withColumn("before", before).where("before IS NULL OR before <> product_id")
    return changes.select(
        "product_id",
        F.first("product_id").over(in_time).alias("first_product_id"),
        F.row_number().over(in_time).alias("version"),
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(in_time), 1).alias("valid_to"),
    )


def abc_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Products by revenue, with the revenue up to each, and whether those before it make less than 80 % of the total.

    All rating versions count as one product. ``facts`` must have a product_id for every sale.
    """
    sold = facts.groupBy("product_id").agg(F.sum(amount(F.col("quantity"), F.col("price"))).alias("amount"))
    versions = products.select(lasting_digest(products).alias("product"), "product_id", "product_name").join(sold, "product_id", "left")
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE)
    totals = versions.groupBy("product").agg(F.min(F.struct("product_id", "product_name")).alias("first"), revenue.alias("revenue"))
    ordered = totals.select("first.*", "revenue", (-F.col("revenue")).alias("falling"))
    ranked = running_sum(number_rows(ordered, ["falling", "product_id"], "rank").df, "rank", "revenue", "cumulative_revenue")
    everything = sold.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0]
    before = F.col("cumulative_revenue") - F.col("revenue")
    return ranked.select(
        "product_id",
        "product_name",
        "revenue",
        "rank",
        F.col("cumulative_revenue").cast(MONEY_TYPE).alias("cumulative_revenue"),
        (before * 5 < F.lit(everything) * 4).alias("in_first_80"),
    )


def also_bought_products(facts: DataFrame, products: DataFrame, persons: DataFrame, most: int = 10) -> DataFrame:
    """For each product name, the others that its buyers bought more often than chance would give, the best first.

    Persons who bought the same set of products are counted before any pair is formed, and each pair is formed once.
    ``excess`` is compared as a whole number, multiplied by the number of persons.
    """
    named = facts.select("customer_id", "product_id").distinct().join(products.select("product_id", "product_name"), "product_id")
    bought = stored(named.where("product_name <> ''").join(persons, "customer_id").select("person_id", "product_name").distinct(), "bought-products")
    everyone = bought.select("person_id").distinct().count()
    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    baskets = bought.groupBy("person_id").agg(F.array_sort(F.collect_list("product_name")).alias("basket")).where(F.size("basket") > 1)
    baskets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("persons"))
    first = baskets.select("basket", "persons", F.posexplode("basket").alias("place", "a"))
    pairs = first.select("persons", "a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("b"))
    pairs = stored(pairs.groupBy("a", "b").agg(F.sum("persons").alias("common_buyers")), "product-pairs")
    both = pairs.union(pairs.select("b", "a", "common_buyers")).toDF("product_name", "other_product", "common_buyers")
    both = both.join(buyers, "product_name").join(buyers.toDF("other_product", "other_buyers"), "other_product")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    over = whole("common_buyers") * F.lit(everyone).cast("decimal(18,0)") - whole("buyers") * whole("other_buyers")
    place = F.row_number().over(Window.partitionBy("product_name").orderBy(F.desc("over"), "other_product"))
    ranked = both.withColumn("over", over).where("over > 0").withColumn("rank", place).where(F.col("rank") <= most)
    excess = F.col("over").cast("double") / F.lit(everyone)
    return ranked.select("product_name", "rank", "other_product", "buyers", "common_buyers", excess.alias("excess"))


def category_seasonality(records: DataFrame) -> DataFrame:
    """Revenue of each category in each calendar month, against its average month, over years with sales in all twelve."""
    year, month = F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    monthly = records.where(F.col("sale_date").isNotNull()).groupBy("product_category", year, month).agg(F.sum(record_amount()).alias("amount"))
    full = monthly.groupBy("year").agg(F.count_distinct("month").alias("months")).where("months = 12").select("year")
    months = [F.coalesce(F.sum(F.when(F.col("month") == k, F.col("amount"))), F.lit(0)).cast(MONEY_TYPE) for k in range(1, 13)]
    seasons = monthly.join(full, "year", "left_semi").groupBy("product_category").agg(
        F.array(*months).alias("months"), F.sum("amount").cast("double").alias("total")
    )
    listed = seasons.select("product_category", "total", F.posexplode("months").alias("place", "revenue"))
    index = F.when(F.col("total") != 0, F.col("revenue").cast("double") * 12 / F.col("total"))
    return listed.select("product_category", (F.col("place") + 1).alias("month"), "revenue", index.alias("seasonal_index"))


def counted_once(records: DataFrame, *columns: str) -> DataFrame:
    """Some columns of every sale, without its copies: of each file the first delivery, of its lines one per id."""
    first = records.groupBy(F.col("source_file").alias("file")).agg(F.min("ingested_at").alias("first"))
    delivered = records.join(first, F.col("source_file").eqNullSafe(F.col("file")) & F.col("ingested_at").eqNullSafe(F.col("first")))
    return delivered.groupBy("source_file", "id").agg(F.min(F.struct(*columns)).alias("sale")).select("sale.*")


def category_forecast(records: DataFrame, smoothing: float = 0.2, memory: int = 36) -> DataFrame:
    """Units of each category per month, and what was to be expected from the months before.

    The expected level moves towards each month's units by the share ``smoothing``, over ``memory`` months at most.
    Forecasts begin with the thirteenth month and end with the one after the last.
    """
    sales = counted_once(records, "product_category", "sale_date", "sale_quantity").where(F.col("sale_date").isNotNull())
    month = F.trunc("sale_date", "month").alias("month")
    sold = stored(sales.groupBy("product_category", month).agg(F.sum("sale_quantity").alias("units")), "monthly-units")
    first, last = sold.agg(F.min("month"), F.max("month")).first()
    every = F.sequence(F.lit(first), F.add_months(F.lit(last), 1), F.expr("INTERVAL 1 MONTH"))
    months = sold.select("product_category").distinct().select("product_category", F.posexplode(every).alias("number", "month"))
    known = F.when(F.col("month") <= F.lit(last), F.coalesce("units", F.lit(0))).alias("actual_units")
    filled = months.join(sold, ["product_category", "month"], "left").select("product_category", "month", "number", known)
    before = Window.partitionBy("product_category").orderBy("month").rowsBetween(-memory, -1)
    past = F.collect_list("actual_units").over(before)
    level = F.aggregate(past, F.get(past, F.lit(0)).cast("double"), lambda level, units: level + smoothing * (units - level))
    return filled.withColumn("forecast_units", F.greatest(level, F.lit(0.0))).where("number >= 12").drop("number")


def revenue_without_copies(records: DataFrame) -> DataFrame:
    """Monthly revenue with every sale counted once, and what files sent again and repeated lines add to it.

    Of each file only the first delivery counts, and of its lines with the same id only one. Everything else is the
    difference to the sums over all records.
    """
    sales = records.select("source_file", "ingested_at", "id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), record_amount().alias("amount"))
    first = sales.groupBy(F.col("source_file").alias("file")).agg(F.min("ingested_at").alias("first"))
    delivered = sales.join(first, F.col("source_file").eqNullSafe(F.col("file")) & F.col("ingested_at").eqNullSafe(F.col("first")))
    once = delivered.groupBy("source_file", "id").agg(F.min(F.struct("year", "month", "amount")).alias("sale")).select("sale.*")

    def monthly(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.count("amount").alias(f"{name}_amounts"), F.sum("amount").alias(f"{name}_revenue")
        )

    every, kept = monthly(sales, "all"), monthly(once, "kept").withColumnsRenamed({"year": "kept_year", "month": "kept_month"})
    both = every.join(kept, F.col("year").eqNullSafe(F.col("kept_year")) & F.col("month").eqNullSafe(F.col("kept_month")), "left")
    number = lambda column: F.coalesce(F.col(column), F.lit(0))
    extra = F.when(F.col("all_amounts") > number("kept_amounts"), F.col("all_revenue") - number("kept_revenue"))
    return both.select(
        "year",
        "month",
        F.col("kept_revenue").cast(MONEY_TYPE).alias("monthly_revenue"),
        number("kept_rows").alias("orders_count"),
        (F.col("all_rows") - number("kept_rows")).alias("extra_rows"),
        extra.cast(MONEY_TYPE).alias("extra_revenue"),
    )


def _no_key(table: str) -> Column:
    """Whether a cleaned record finds no member: a missing value equals nothing, and every other record has its member."""
    dim = DIMENSIONS[table]
    columns = dim.attribute_exprs() + (DIMENSIONS[dim.parent].attribute_exprs() if dim.parent else [])
    return reduce(or_, [column.isNull() for column in columns])


def unresolved_sales(records: DataFrame) -> DataFrame:
    """Sales and revenue that lost a dimension key, in total and for each missing value that causes it; one pass, no joins."""
    cases = [(DIMENSIONS[table].key, None, _no_key(table)) for table in FACT_DIMENSIONS]
    cases += [(key, column, F.col(column).isNull()) for key, columns in REQUIRED_VALUES.items() for column in columns]
    counted = [
        F.struct(
            F.lit(key).alias("key_column"),
            F.lit(column).cast("string").alias("missing_column"),
            F.count_if(lost).alias("facts"),
            money_sum(F.when(lost, record_amount())).alias("revenue"),
        )
        for key, column, lost in cases
    ]
    rows = records.agg(F.array(*counted).alias("cases"), F.count(F.lit(1)).alias("all_facts"))
    return rows.select("all_facts", F.inline("cases")).select(
        "key_column", "missing_column", "facts", "revenue", F.try_divide("facts", "all_facts").alias("share")
    )
