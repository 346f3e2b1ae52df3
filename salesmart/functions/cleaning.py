"""Clean steps applied to sale records before they enter the warehouse.

All of them are column expressions, so they stay inside whole-stage code generation and push no
work to Python. Text is never trimmed or case-folded: 'North' and 'North ' are different shops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import DATE_TEXT_COLUMNS

# Month/day/year with 1 or 2 digit month and day and a 4-digit year, nothing before or after.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"


def fill_blank_strings(df: DataFrame) -> DataFrame:
    """Replace NULL by '' in every string column, leaving other columns alone.

    Missing text then still matches in the equality joins that resolve dimension keys.
    """
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if f.name in text_columns else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def parse_us_date(text: Column) -> Column:
    """Parse month/day/year text to a date; anything else, or an impossible day, gives NULL.

    ``try_to_date`` keeps this NULL-on-failure under ANSI mode as well, without changing the
    caller's session settings.
    """
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, US_DATE_FORMAT))


def parse_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the sale, release and expiry date text columns into dates."""
    columns = DATE_TEXT_COLUMNS if columns is None else columns
    return df.withColumns({c: parse_us_date(F.col(c)) for c in columns})


def clean_sales(df: DataFrame) -> DataFrame:
    """The warehouse's clean step: NULL text becomes '' and the date columns become dates."""
    return parse_dates(fill_blank_strings(df))


def amount(quantity: Column, price: Column) -> Column:
    """Quantity times the exported sale price, exact; NULL if either is NULL.

    The exported price is used as it is, even where it already is a line total; this matches how
    revenue has always been defined for these exports.
    """
    return quantity.cast("decimal(10,0)") * price


def with_amount(
    df: DataFrame, quantity: str = "sale_quantity", price: str = "sale_total_price", name: str = "amount"
) -> DataFrame:
    """Add the sale line amount, decimal(23,2) for a decimal(12,2) price."""
    return df.withColumn(name, amount(F.col(quantity), F.col(price)))


def with_year_month(df: DataFrame, date_column: str, year: str = "year", month: str = "month") -> DataFrame:
    """Add calendar year and month of a date column; both NULL when the date is NULL."""
    return df.withColumns({year: F.year(date_column), month: F.month(date_column)})
