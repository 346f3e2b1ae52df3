"""How a delivery's values compare with everything delivered before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import SALE_RECORD_COLUMNS

MEASURES = [
    "customer_age",
    "product_price",
    "product_quantity",
    "sale_quantity",
    "sale_total_price",
    "product_weight",
    "product_rating",
    "product_reviews",
]
#: Size of a quantile sketch: ranks are off by about 0.3 %, and exact for deliveries up to this many records.
SKETCH = 1000
#: Values that stand for a distribution, each for an equal share of it.
STEPS = 1000
DELIVERY = ["source_file", "ingested_at"]


def largest_gap(first: Column, second: Column) -> Column:
    """Largest difference between the shares of two distributions up to a value, each given by values of equal share."""

    def gap(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
        if a is None or b is None:
            return None
        values = np.concatenate([a, b])
        shares = [np.searchsorted(part, values, "right") / len(part) for part in (a, b)]
        return float(np.abs(shares[0] - shares[1]).max())

    @F.pandas_udf("double")
    def gaps(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([gap(a, b) for a, b in zip(first, second, strict=True)], dtype=object)

    return gaps(first, second)


def _standing_values(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit([(k + 0.5) / STEPS for k in range(STEPS)]))


def _with_past(summed: DataFrame, totals: dict) -> DataFrame:
    """Add the totals of all earlier deliveries to those of each delivery and column.

    ``older_`` totals come from the months before a delivery's own, ``recent_`` ones from the earlier deliveries of its
    month, so no task merges all deliveries one by one.
    """
    month, time = F.trunc("ingested_at", "month").alias("month"), F.unix_micros("ingested_at").alias("time")
    dated = summed.select("*", month, time)
    months = dated.groupBy("column_name", "month").agg(*[total(name).alias(name) for name, total in totals.items()])
    before_month = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("column_name", "month", *[total(name).over(before_month).alias(f"older_{name}") for name, total in totals.items()])
    in_month = Window.partitionBy("column_name", "month").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    dated = dated.select("*", *[total(name).over(in_month).alias(f"recent_{name}") for name, total in totals.items()])
    return dated.join(months, ["column_name", "month"])


def _distances(sales: DataFrame) -> DataFrame:
    """How far each measure's values in a delivery lie from those before it, by mergeable sketches."""
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name in MEASURES])
    filled = sales.select(*DELIVERY, F.inline(values)).where(F.col("value").isNotNull())
    sketches = filled.groupBy(*DELIVERY, "column_name").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"), F.count(F.lit(1)).alias("filled"))
    dated = _with_past(sketches, {"sketch": F.kll_merge_agg_double, "filled": F.sum})
    older, recent = F.col("older_filled").isNotNull(), F.col("recent_filled").isNotNull()
    past = F.when(older & recent, F.kll_sketch_merge_double("older_sketch", "recent_sketch"))
    past = past.when(older, F.col("older_sketch")).otherwise(F.col("recent_sketch"))
    dated = dated.where(older | recent).select(*DELIVERY, "column_name", "sketch", past.alias("past"))
    return dated.select(*DELIVERY, "column_name", largest_gap(_standing_values(F.col("sketch")), _standing_values(F.col("past"))).alias("distance"))


def delivery_drift(sales: DataFrame) -> DataFrame:
    """Share of missing values of each column in each delivery and before it, and how far apart the values lie."""
    columns = [name for name, _ in SALE_RECORD_COLUMNS if name != "id"]
    counted = sales.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"), *[F.count(name).alias(f"filled_{name}") for name in columns])
    listed = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"filled_{name}").alias("filled")) for name in columns])
    dated = _with_past(counted.select(*DELIVERY, "rows", F.inline(listed)), {"rows": F.sum, "filled": F.sum})
    past = lambda name: F.coalesce(f"older_{name}", F.lit(0)) + F.coalesce(f"recent_{name}", F.lit(0))
    shares = dated.select(
        *DELIVERY,
        "column_name",
        (1 - F.col("filled") / F.col("rows")).alias("null_share"),
        (1 - F.try_divide(past("filled"), past("rows"))).alias("past_null_share"),
    )
    return shares.join(_distances(sales), [*DELIVERY, "column_name"], "left")
