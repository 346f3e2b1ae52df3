import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import cleaning
from salesmart.functions.money import exact_mean
from tests.records import sales_frame


def test_parse_us_date_accepts_only_real_month_day_year(spark):
    cases = {
        "5/4/2021": dt.date(2021, 5, 4),
        "05/04/2021": dt.date(2021, 5, 4),
        "12/31/2022": dt.date(2022, 12, 31),
        "2/29/2024": dt.date(2024, 2, 29),
        "": None,
        "2/30/2021": None,
        "2021-05-14": None,
        "5/4/21": None,
        "31/12/2022": None,
        "N/A": None,
        " 5/4/2021": None,
        "5/4/2021 ": None,
        "5/4/02021": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r.text: r.day for r in df.select("text", cleaning.parse_us_date(F.col("text")).alias("day")).collect()}
    assert got == cases


def test_fill_blank_strings_only_touches_text(spark):
    df = sales_frame(spark, [{"customer_email": None, "store_state": None, "customer_age": None, "product_rating": None}])
    row = cleaning.fill_blank_strings(df).first()
    assert row.customer_email == "" and row.store_state == ""
    assert row.customer_age is None and row.product_rating is None
    assert row.store_name == "North"


def test_no_trimming_or_case_folding(spark):
    df = sales_frame(spark, [{"store_name": "North "}, {"customer_email": "ANN@example.com"}])
    rows = cleaning.clean_sales(df).select("store_name", "customer_email").collect()
    assert {r.store_name for r in rows} == {"North ", "North"}
    assert {r.customer_email for r in rows} == {"ann@example.com", "ANN@example.com"}


def test_amount_is_exact_and_keeps_returns(spark):
    df = sales_frame(
        spark,
        [
            {"sale_quantity": 2, "sale_total_price": Decimal("60000000.00")},
            {"sale_quantity": -1, "sale_total_price": Decimal("9.99")},
            {"sale_quantity": None, "sale_total_price": Decimal("1.00")},
        ],
    )
    rows = cleaning.with_amount(df).orderBy("id").select("amount").collect()
    assert [r.amount for r in rows] == [Decimal("120000000.00"), Decimal("-9.99"), None]
    assert dict(cleaning.with_amount(df).dtypes)["amount"] == "decimal(23,2)"


def test_year_month_from_parsed_date(spark):
    df = sales_frame(spark, [{"sale_date": "3/9/2020"}, {"sale_date": "bad"}])
    parsed = df.select(cleaning.parse_us_date(F.col("sale_date")).alias("day"))
    rows = cleaning.with_year_month(parsed, "day").orderBy(F.col("day").asc_nulls_last()).collect()
    assert [(r.year, r.month) for r in rows] == [(2020, 3), (None, None)]


def test_exact_mean_rounds_once_half_away_from_zero(spark):
    cases = [
        ("100.00", 20001, Decimal("0.00")),
        ("39.03", 2, Decimal("19.52")),
        ("-0.05", 2, Decimal("-0.03")),
        ("0.05", 2, Decimal("0.03")),
        ("10.00", 3, Decimal("3.33")),
        ("0.00", 0, None),
    ]
    df = spark.createDataFrame([(Decimal(s), n) for s, n, _ in cases], "total decimal(20,2), n long")
    got = [r.m for r in df.select(exact_mean(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [expected for _, _, expected in cases]
