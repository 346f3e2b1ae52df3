"""Every star, mart and report question against its DuckDB expected-result SQL at sf0.01."""

import pytest

from salesmart.plans import mart_queries, expected_sql, star_queries
from tests.oracle import assert_same_rows

CASES = {
    "fill_blank_strings": (star_queries.fill_blank_strings, expected_sql.FILL_BLANK_STRINGS_SQL),
    "parse_dates": (star_queries.parse_dates, expected_sql.PARSE_DATES_SQL),
    "with_amount": (star_queries.with_amount, expected_sql.WITH_AMOUNT_SQL),
    "with_year_month": (star_queries.with_year_month, expected_sql.WITH_YEAR_MONTH_SQL),
    "dim_pet": (star_queries.dim_pet, expected_sql.DIM_PET_SQL),
    "dim_customer": (star_queries.dim_customer, expected_sql.DIM_CUSTOMER_SQL),
    "dim_seller": (star_queries.dim_seller, expected_sql.DIM_SELLER_SQL),
    "dim_product_category": (star_queries.dim_product_category, expected_sql.DIM_PRODUCT_CATEGORY_SQL),
    "dim_product": (star_queries.dim_product, expected_sql.DIM_PRODUCT_SQL),
    "dim_store": (star_queries.dim_store, expected_sql.DIM_STORE_SQL),
    "dim_supplier": (star_queries.dim_supplier, expected_sql.DIM_SUPPLIER_SQL),
    "assign_keys": (star_queries.assign_keys, expected_sql.ASSIGN_KEYS_SQL),
    "lookup_key": (star_queries.lookup_key, expected_sql.LOOKUP_KEY_SQL),
    "lookup_key_null_safe": (star_queries.lookup_key_null_safe, expected_sql.LOOKUP_KEY_NULL_SAFE_SQL),
    "lookup_product_key": (star_queries.lookup_product_key, expected_sql.LOOKUP_PRODUCT_KEY_SQL),
    "fact_sales": (star_queries.fact_sales, expected_sql.FACT_SALES_SQL),
    "fact_sales_null_safe": (star_queries.fact_sales_null_safe, expected_sql.FACT_SALES_NULL_SAFE_SQL),
    "fact_sales_pet_fanout": (star_queries.fact_sales_pet_fanout, expected_sql.FACT_SALES_PET_FANOUT_SQL),
    "enrich_fact": (star_queries.enrich_fact, expected_sql.ENRICH_FACT_SQL),
    "enrich_snowflake": (star_queries.enrich_snowflake, expected_sql.ENRICH_SNOWFLAKE_SQL),
    "rebuild_raw_from_star": (star_queries.rebuild_raw_from_star, expected_sql.REBUILD_RAW_FROM_STAR_SQL),
    "mart_products": (mart_queries.mart_products, expected_sql.MART_PRODUCTS_SQL),
    "mart_clients": (mart_queries.mart_clients, expected_sql.MART_CLIENTS_SQL),
    "mart_date": (mart_queries.mart_date, expected_sql.MART_DATE_SQL),
    "mart_stores": (mart_queries.mart_stores, expected_sql.MART_STORES_SQL),
    "mart_suppliers": (mart_queries.mart_suppliers, expected_sql.MART_SUPPLIERS_SQL),
    "mart_quality_products": (mart_queries.mart_quality_products, expected_sql.MART_QUALITY_PRODUCTS_SQL),
    "preview": (mart_queries.preview, expected_sql.PREVIEW_SQL),
    "top_products": (mart_queries.top_products, expected_sql.TOP_PRODUCTS_SQL),
    "revenue_by_category": (mart_queries.revenue_by_category, expected_sql.REVENUE_BY_CATEGORY_SQL),
    "product_ratings": (mart_queries.product_ratings, expected_sql.PRODUCT_RATINGS_SQL),
    "product_ratings_by_name": (mart_queries.product_ratings_by_name, expected_sql.PRODUCT_RATINGS_BY_NAME_SQL),
    "top_customers": (mart_queries.top_customers, expected_sql.TOP_CUSTOMERS_SQL),
    "customers_by_country": (mart_queries.customers_by_country, expected_sql.CUSTOMERS_BY_COUNTRY_SQL),
    "customer_avg_check": (mart_queries.customer_avg_check, expected_sql.CUSTOMER_AVG_CHECK_SQL),
    "sales_trends": (mart_queries.sales_trends, expected_sql.SALES_TRENDS_SQL),
    "revenue_period_comparison": (mart_queries.revenue_period_comparison, expected_sql.REVENUE_PERIOD_COMPARISON_SQL),
    "monthly_avg_order": (mart_queries.monthly_avg_order, expected_sql.MONTHLY_AVG_ORDER_SQL),
    "top_stores": (mart_queries.top_stores, expected_sql.TOP_STORES_SQL),
    "sales_by_store_location": (mart_queries.sales_by_store_location, expected_sql.SALES_BY_STORE_LOCATION_SQL),
    "store_avg_check": (mart_queries.store_avg_check, expected_sql.STORE_AVG_CHECK_SQL),
    "top_suppliers": (mart_queries.top_suppliers, expected_sql.TOP_SUPPLIERS_SQL),
    "supplier_avg_price": (mart_queries.supplier_avg_price, expected_sql.SUPPLIER_AVG_PRICE_SQL),
    "sales_by_supplier_country": (mart_queries.sales_by_supplier_country, expected_sql.SALES_BY_SUPPLIER_COUNTRY_SQL),
    "rating_extremes": (mart_queries.rating_extremes, expected_sql.RATING_EXTREMES_SQL),
    "rating_sales_correlation": (mart_queries.rating_sales_correlation, expected_sql.RATING_SALES_CORRELATION_SQL),
    "most_reviewed_products": (mart_queries.most_reviewed_products, expected_sql.MOST_REVIEWED_PRODUCTS_SQL),
    "check_primary_keys": (mart_queries.check_primary_keys, expected_sql.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (mart_queries.check_foreign_keys, expected_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_not_null": (mart_queries.check_not_null, expected_sql.CHECK_NOT_NULL_SQL),
    "mart_sellers": (mart_queries.mart_sellers, expected_sql.MART_SELLERS_SQL),
    "returns_by_product": (mart_queries.returns_by_product, expected_sql.RETURNS_BY_PRODUCT_SQL),
    "late_records_by_month": (mart_queries.late_records_by_month, expected_sql.LATE_RECORDS_BY_MONTH_SQL),
    "discount_by_store": (mart_queries.discount_by_store, expected_sql.DISCOUNT_BY_STORE_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_expected_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["dim_customer", "fact_sales", "mart_clients", "sales_trends"])
def test_matches_expected_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
