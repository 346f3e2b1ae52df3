"""Load audits of the star: row counts, primary keys, foreign keys and required values.

Parquet enforces no constraints, so these checks stand in for the database constraints of a
relational target. Each returns ``(table_name, column_name, violations)`` rows; a correct star gives
zero everywhere. All counts are aggregates with map-side partial results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.incremental import BATCH, rank_deliveries
from salesmart.operators.keys import Keyed, sized
from salesmart.schemas import STAR_WRITE_ORDER

PRIMARY_KEYS = [
    ("dim_pet", "pet_id"),
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_product_category", "category_id"),
    ("dim_product", "product_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("fact_sales", "sale_id"),
]

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = [
    ("dim_customer", "pet_id", "dim_pet", "pet_id"),
    ("dim_product", "category_id", "dim_product_category", "category_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "supplier_id", "dim_supplier", "supplier_id"),
]

AUDIT_COLUMNS = ["table_name", "column_name", "violations"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key plus, for each repeated key value, its rows beyond the first."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    extra = F.when(F.col(key).isNull(), F.col("__rows")).otherwise(F.col("__rows") - 1)
    return per_key.agg(F.coalesce(F.sum(extra), F.lit(0)).cast("long").alias("violations"))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([_labelled(primary_key_violations(tables[t], k), t, k) for t, k in PRIMARY_KEYS])


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose foreign key is not NULL and absent from the parent's key column."""
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    used = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    orphans = used.join(keys, F.col(column) == F.col("__parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("violations"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            _labelled(foreign_key_violations(tables[c], col, tables[p], pk), c, col)
            for c, col, p, pk in FOREIGN_KEYS
        ]
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts whose quantity is missing, which the target schema declares required."""
    missing = tables["fact_sales"].agg(F.count_if(F.col("quantity").isNull()).cast("long").alias("violations"))
    return _labelled(missing, "fact_sales", "quantity")


def row_counts(raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the raw input and the eight star tables, ``ok`` false when facts differ from raw."""
    counts = _union(
        [raw.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw").alias("table_name"), "row_count")]
        + [
            tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in STAR_WRITE_ORDER
        ]
    )
    raw_count = raw.agg(F.count(F.lit(1))).scalar()
    ok = F.when(F.col("table_name") == "fact_sales", F.col("row_count") == raw_count).otherwise(F.lit(True))
    return counts.select("table_name", F.col("row_count").cast("long"), ok.alias("ok"))


def _utc_day(timestamp: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / F.lit(86400)).cast("int"))


def late_records_by_month(records: DataFrame) -> DataFrame:
    """Per calendar month of sale: records, how many arrived late, and their share.

    Only the first delivery of each file counts; re-sent copies are skipped. A record is late when
    its sale day lies before the (UTC) day the previous file arrived: it should have been in that
    earlier file. Files are ranked by first arrival, then name, with the distributed dense
    numbering, and the previous file is found by an equi-join on rank. Records of the first file,
    and records without a sale date (the NULL month), are never late.
    """
    deliveries = records.select(F.col("source_file").alias("file_name"), F.col("ingested_at").alias("delivered_at"))
    ranked = rank_deliveries(deliveries, first_only=True)
    previous = ranked.df.select((F.col(BATCH) + 1).alias(BATCH), _utc_day(F.col("delivered_at")).alias("__previous_day"))
    with_previous = ranked.df.join(previous, BATCH, "left").select(
        F.col("file_name").alias("source_file"), F.col("delivered_at").alias("ingested_at"), "__previous_day"
    )
    # One more 8-byte column than the measured ranking: its bound grows by that much per delivery.
    bound = Keyed(with_previous, ranked.rows, ranked.size_bytes + 8 * ranked.rows)
    dated = records.join(sized(with_previous, bound), ["source_file", "ingested_at"], "inner")
    late = F.coalesce(F.col("sale_date") < F.col("__previous_day"), F.lit(False))
    grouped = dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )
    return grouped.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("records").cast("long"),
        F.col("late_records").cast("long"),
        (F.col("late_records").cast("double") / F.col("records").cast("double")).alias("late_share"),
    )
