"""The approximate distinct-customer report stays within its error bound of the exact count."""

from pyspark.sql import functions as F

from salesmart.plans.context import warehouse
from salesmart.plans.star_queries import approx_customers_by_country


def test_approximate_customers_within_bound(spark, sf001):
    approx = {r.customer_country: r.approx_customers for r in approx_customers_by_country(spark, sf001).collect()}
    cleaned = warehouse(spark, sf001).cleaned
    members = cleaned.select(
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
    ).distinct()
    exact = {r.customer_country: r["count"] for r in members.groupBy("customer_country").count().collect()}
    assert set(approx) == set(exact)
    for country, count in exact.items():
        assert abs(approx[country] - count) <= max(2, 0.05 * count), country
    assert cleaned.select(F.col("customer_country")).where(F.col("customer_country").isNull()).count() == 0
