"""Expected-result SQL for DuckDB that states what the star, mart and report questions return.

Each constant is a complete query over the input tables registered as views under their own names
(``pet_sales``, ...). Timestamps are returned as UTC wall-clock values without a zone, as Spark
returns them in a UTC session. The queries are written in the plainest shape, joining every record before
deduplicating or grouping, so that comparing them with the Spark jobs (which deduplicate before
joining and aggregate before enriching) checks those rewrites as well. Tests compare both.
"""

from __future__ import annotations

from salesmart.operators.star import DIMENSION_BUILD_ORDER, DIMENSIONS
from salesmart.schemas import DATE_TEXT_COLUMNS, SALE_RECORD_COLUMNS

_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _cleaned_column(name: str, kind: str) -> str:
    if name in DATE_TEXT_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({name}, '{_DATE_PATTERN}') "
            f"THEN CAST(try_strptime({name}, '%m/%d/%Y') AS DATE) END AS {name}"
        )
    if kind == "string":
        return f"coalesce({name}, '') AS {name}"
    return name


CLEANED_CTE = (
    "cleaned AS (SELECT "
    + ", ".join(_cleaned_column(n, k) for n, k in SALE_RECORD_COLUMNS)
    + ", coalesce(source_file, '') AS source_file, timezone('UTC', ingested_at) AS ingested_at FROM pet_sales)"
)


def _eq(null_safe: bool) -> str:
    return " IS NOT DISTINCT FROM " if null_safe else " = "


def _members_sql(table: str, source: str, parent: str | None) -> str:
    """Distinct members of a dimension in the records of ``source``, parent key looked up in ``parent``."""
    dim = DIMENSIONS[table]
    columns = [f"{_source_expr(src)} AS {name}" for name, src in dim.attributes.items()]
    joins = ""
    if dim.parent:
        parent_dim = DIMENSIONS[dim.parent]
        cond = " AND ".join(f"c.{src} IS NOT DISTINCT FROM par.{name}" for name, src in parent_dim.attributes.items())
        joins = f" LEFT JOIN {parent or dim.parent} par ON {cond}"
        columns.append(f"par.{dim.parent_key} AS {dim.parent_key}")
    return f"SELECT DISTINCT {', '.join(columns)} FROM {source} c{joins}"


def _dim_cte(table: str, source: str = "cleaned", name: str | None = None, parent: str | None = None) -> str:
    dim = DIMENSIONS[table]
    natural = dim.natural_key()
    order = ", ".join(f"{c} NULLS FIRST" for c in natural)
    return (
        f"{name or table} AS (SELECT row_number() OVER (ORDER BY {order}) AS {dim.key}, {', '.join(natural)} "
        f"FROM ({_members_sql(table, source, parent)}) m)"
    )


def _appended_dim_cte(table: str, existing: str, source: str, name: str, parent: str | None = None) -> str:
    """Existing members keep their keys; unseen members of ``source`` (NULLs equal) follow in key order."""
    dim = DIMENSIONS[table]
    natural = dim.natural_key()
    order = ", ".join(f"{c} NULLS FIRST" for c in natural)
    unseen = " AND ".join(f"e.{c} IS NOT DISTINCT FROM m.{c}" for c in natural)
    return (
        f"{name} AS (SELECT {dim.key}, {', '.join(natural)} FROM {existing} UNION ALL "
        f"SELECT (SELECT count(*) FROM {existing}) + row_number() OVER (ORDER BY {order}), {', '.join(natural)} "
        f"FROM ({_members_sql(table, source, parent)}) m WHERE NOT EXISTS (SELECT 1 FROM {existing} e WHERE {unseen}))"
    )


def _source_expr(src: str) -> str:
    return f"c.{src}" if src.isidentifier() else src.replace("CAST(", "CAST(c.")


DIM_CTES = {table: _dim_cte(table) for table in DIMENSION_BUILD_ORDER}
ALL_DIM_CTES = [DIM_CTES[t] for t in DIMENSION_BUILD_ORDER]

_ALIAS = {
    "dim_pet": "p",
    "dim_customer": "cu",
    "dim_seller": "se",
    "dim_product_category": "ca",
    "dim_product": "pr",
    "dim_store": "st",
    "dim_supplier": "su",
}


def _resolution_joins(null_safe: bool, match_pet: bool) -> str:
    eq = _eq(null_safe)
    parts = []
    for table in ["dim_pet", "dim_customer", "dim_seller", "dim_product_category", "dim_product", "dim_store", "dim_supplier"]:
        dim, alias = DIMENSIONS[table], _ALIAS[table]
        conds = [f"{_source_expr(src)}{eq}{alias}.{name}" for name, src in dim.attributes.items()]
        if table == "dim_customer" and match_pet:
            conds.append(f"p.pet_id{eq}cu.pet_id")
        if table == "dim_product":
            conds.append(f"ca.category_id{eq}pr.category_id")
        parts.append(f"LEFT JOIN {table} {alias} ON " + " AND ".join(conds))
    return " ".join(parts)


FACT_ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date", "quantity", "price"]
)


def fact_cte(null_safe: bool = False, match_pet: bool = True) -> str:
    return (
        "fact_sales AS (SELECT row_number() OVER (ORDER BY " + FACT_ORDER_SQL + ") AS sale_id, * FROM ("
        "SELECT cu.customer_id, se.seller_id, pr.product_id, st.store_id, su.supplier_id, "
        "c.sale_date AS date, c.sale_quantity AS quantity, c.sale_total_price AS price "
        f"FROM cleaned c {_resolution_joins(null_safe, match_pet)}) f)"
    )


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


STAR_CTES = [CLEANED_CTE, *ALL_DIM_CTES, fact_cte()]


def _exact_mean(total: str, count: str, result: str = "DECIMAL(20,2)") -> str:
    """Exact mean rounded half away from zero to cents, computed in whole cents."""
    return (
        f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({total}) * ((2 * abs(CAST({total} * 100 AS HUGEINT)) + {count}) "
        f"// (2 * {count})) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS {result}) END"
    )


MART_CTES = {
    "mart_products": (
        "mart_products AS (SELECT f.product_id, any_value(pr.product_name) AS product_name, "
        "any_value(ca.name) AS category_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold, "
        "CAST(sum(f.quantity * f.price) AS DECIMAL(20,2)) AS total_revenue, "
        "any_value(pr.product_rating) AS product_rating, CAST(any_value(pr.product_reviews) AS BIGINT) AS product_reviews "
        "FROM fact_sales f LEFT JOIN dim_product pr ON f.product_id = pr.product_id "
        "LEFT JOIN dim_product_category ca ON pr.category_id = ca.category_id GROUP BY f.product_id)"
    ),
    "mart_clients": (
        "mart_clients AS (SELECT f.customer_id, any_value(cu.first_name) AS first_name, any_value(cu.last_name) AS last_name, "
        "any_value(cu.email) AS email, any_value(cu.age) AS age, any_value(cu.country) AS country, "
        "CAST(sum(f.quantity * f.price) AS DECIMAL(20,2)) AS total_spent, "
        f"{_exact_mean('sum(f.quantity * f.price)', 'count(f.quantity * f.price)')} AS avg_check, "
        "CAST(count(f.sale_id) AS BIGINT) AS orders_count "
        "FROM fact_sales f LEFT JOIN dim_customer cu ON f.customer_id = cu.customer_id GROUP BY f.customer_id)"
    ),
    "mart_date": (
        "mart_date AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
        "CAST(sum(quantity * price) AS DECIMAL(20,2)) AS monthly_revenue, CAST(count(sale_id) AS BIGINT) AS orders_count, "
        f"{_exact_mean('sum(quantity * price)', 'count(quantity * price)')} AS avg_order_value "
        "FROM fact_sales GROUP BY 1, 2)"
    ),
    "mart_stores": (
        "mart_stores AS (SELECT f.store_id, any_value(st.store_name) AS store_name, any_value(st.store_email) AS store_email, "
        "any_value(st.store_location) AS store_location, any_value(st.store_city) AS store_city, "
        "any_value(st.store_country) AS store_country, CAST(sum(f.quantity * f.price) AS DECIMAL(20,2)) AS total_revenue, "
        f"{_exact_mean('sum(f.quantity * f.price)', 'count(f.quantity * f.price)')} AS avg_check, "
        "CAST(count(f.sale_id) AS BIGINT) AS orders_count "
        "FROM fact_sales f LEFT JOIN dim_store st ON f.store_id = st.store_id GROUP BY f.store_id)"
    ),
    "mart_suppliers": (
        "mart_suppliers AS (SELECT f.supplier_id, any_value(su.supplier_name) AS supplier_name, "
        "any_value(su.supplier_email) AS supplier_email, any_value(su.supplier_city) AS supplier_city, "
        "any_value(su.supplier_country) AS supplier_country, CAST(sum(f.quantity * f.price) AS DECIMAL(20,2)) AS total_revenue, "
        f"{_exact_mean('sum(f.price)', 'count(f.price)')} AS avg_price, CAST(count(f.sale_id) AS BIGINT) AS orders_count "
        "FROM fact_sales f LEFT JOIN dim_supplier su ON f.supplier_id = su.supplier_id GROUP BY f.supplier_id)"
    ),
}
MART_CTES["mart_quality_products"] = (
    "mart_quality_products AS (SELECT product_id, product_name, total_quantity_sold, total_revenue, product_rating, "
    "product_reviews FROM mart_products)"
)


def _star(body: str, *extra: str) -> str:
    return with_ctes(*STAR_CTES, *extra, body=body)


def _dim_only(table: str) -> str:
    needed = [t for t in DIMENSION_BUILD_ORDER if t in (table, DIMENSIONS[table].parent)]
    return with_ctes(CLEANED_CTE, *[DIM_CTES[t] for t in needed], body=f"SELECT * FROM {table}")


def _mart(name: str, body: str | None = None) -> str:
    ctes = [MART_CTES["mart_products"], MART_CTES[name]] if name == "mart_quality_products" else [MART_CTES[name]]
    return _star(body or f"SELECT * FROM {name}", *ctes)


DIM_PET_SQL = _dim_only("dim_pet")
DIM_CUSTOMER_SQL = _dim_only("dim_customer")
DIM_SELLER_SQL = _dim_only("dim_seller")
DIM_PRODUCT_CATEGORY_SQL = _dim_only("dim_product_category")
DIM_PRODUCT_SQL = _dim_only("dim_product")
DIM_STORE_SQL = _dim_only("dim_store")
DIM_SUPPLIER_SQL = _dim_only("dim_supplier")

FACT_SALES_SQL = _star("SELECT * FROM fact_sales")
FACT_SALES_NULL_SAFE_SQL = with_ctes(CLEANED_CTE, *ALL_DIM_CTES, fact_cte(null_safe=True), body="SELECT * FROM fact_sales")
FACT_SALES_PET_FANOUT_SQL = with_ctes(CLEANED_CTE, *ALL_DIM_CTES, fact_cte(match_pet=False), body="SELECT * FROM fact_sales")

FILL_BLANK_STRINGS_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({n}, '') AS {n}" if k == "string" else n for n, k in SALE_RECORD_COLUMNS)
    + ", coalesce(source_file, '') AS source_file, timezone('UTC', ingested_at) AS ingested_at FROM pet_sales"
)
PARSE_DATES_SQL = (
    "SELECT "
    + ", ".join(_cleaned_column(n, "keep") for n, _ in SALE_RECORD_COLUMNS)
    + ", source_file, timezone('UTC', ingested_at) AS ingested_at FROM pet_sales"
)
WITH_AMOUNT_SQL = (
    "SELECT source_file, timezone('UTC', ingested_at) AS ingested_at, id, sale_quantity, sale_total_price, "
    "CAST(sale_quantity * sale_total_price AS DECIMAL(23,2)) AS amount FROM pet_sales"
)
WITH_YEAR_MONTH_SQL = (
    "SELECT source_file, timezone('UTC', ingested_at) AS ingested_at, id, sale_date, sale_day, "
    "CAST(year(sale_day) AS INTEGER) AS year, "
    "CAST(month(sale_day) AS INTEGER) AS month FROM (SELECT *, "
    f"CASE WHEN regexp_full_match(sale_date, '{_DATE_PATTERN}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END "
    "AS sale_day FROM pet_sales) s"
)

ASSIGN_KEYS_SQL = with_ctes(
    CLEANED_CTE,
    body=(
        "SELECT source_file, ingested_at, id, store_name, CAST(dense_rank() OVER (ORDER BY "
        + ", ".join(f"{c} NULLS FIRST" for c in DIMENSIONS["dim_store"].attributes)
        + ") AS BIGINT) AS store_key FROM cleaned"
    ),
)


def _lookup_customer(null_safe: bool) -> str:
    eq = _eq(null_safe)
    pet = " AND ".join(f"c.{src}{eq}p.{n}" for n, src in DIMENSIONS["dim_pet"].attributes.items())
    cust = " AND ".join(f"c.{src}{eq}cu.{n}" for n, src in DIMENSIONS["dim_customer"].attributes.items())
    return with_ctes(
        CLEANED_CTE,
        DIM_CTES["dim_pet"],
        DIM_CTES["dim_customer"],
        body=(
            "SELECT c.source_file, c.ingested_at, c.id, cu.customer_id FROM cleaned c "
            f"LEFT JOIN dim_pet p ON {pet} LEFT JOIN dim_customer cu ON {cust} AND p.pet_id{eq}cu.pet_id"
        ),
    )


LOOKUP_KEY_SQL = _lookup_customer(False)
LOOKUP_KEY_NULL_SAFE_SQL = _lookup_customer(True)
LOOKUP_PRODUCT_KEY_SQL = with_ctes(
    CLEANED_CTE,
    DIM_CTES["dim_product_category"],
    DIM_CTES["dim_product"],
    body=(
        "SELECT c.source_file, c.ingested_at, c.id, ca.category_id, pr.product_id FROM cleaned c "
        "LEFT JOIN dim_product_category ca ON c.product_category = ca.name AND c.pet_category = ca.pet_category "
        "LEFT JOIN dim_product pr ON "
        + " AND ".join(f"{_source_expr(src)} = pr.{n}" for n, src in DIMENSIONS["dim_product"].attributes.items())
        + " AND ca.category_id = pr.category_id"
    ),
)

ENRICH_FACT_SQL = _star(
    "SELECT f.sale_id, f.customer_id, f.quantity, f.price, cu.first_name, cu.last_name, cu.email, cu.age, cu.country "
    "FROM fact_sales f LEFT JOIN dim_customer cu ON f.customer_id = cu.customer_id"
)
ENRICH_SNOWFLAKE_SQL = _star(
    "SELECT f.sale_id, f.product_id, f.quantity, f.price, pr.product_name, pr.product_rating, pr.product_reviews, "
    "ca.name AS category_name FROM fact_sales f LEFT JOIN dim_product pr ON f.product_id = pr.product_id "
    "LEFT JOIN dim_product_category ca ON pr.category_id = ca.category_id"
)
REBUILD_RAW_FROM_STAR_SQL = _star(
    "SELECT f.sale_id, cu.first_name AS customer_first_name, cu.last_name AS customer_last_name, cu.age AS customer_age, "
    "cu.email AS customer_email, cu.country AS customer_country, cu.postal_code AS customer_postal_code, "
    "p.pet_type AS customer_pet_type, p.pet_name AS customer_pet_name, p.pet_breed AS customer_pet_breed, "
    "se.first_name AS seller_first_name, se.last_name AS seller_last_name, se.email AS seller_email, "
    "se.country AS seller_country, se.postal_code AS seller_postal_code, pr.product_name, ca.name AS product_category, "
    "f.date AS sale_date, f.quantity AS sale_quantity, f.price AS sale_total_price, st.store_name, st.store_location, "
    "st.store_city, st.store_state, st.store_country, st.store_phone, st.store_email, ca.pet_category, pr.product_weight, "
    "pr.product_color, pr.product_size, pr.product_brand, pr.product_material, pr.product_description, pr.product_rating, "
    "pr.product_reviews, pr.product_release_date, pr.product_expiry_date, su.supplier_name, su.supplier_contact, "
    "su.supplier_email, su.supplier_phone, su.supplier_address, su.supplier_city, su.supplier_country "
    "FROM fact_sales f LEFT JOIN dim_customer cu ON f.customer_id = cu.customer_id "
    "LEFT JOIN dim_pet p ON cu.pet_id = p.pet_id LEFT JOIN dim_seller se ON f.seller_id = se.seller_id "
    "LEFT JOIN dim_product pr ON f.product_id = pr.product_id "
    "LEFT JOIN dim_product_category ca ON pr.category_id = ca.category_id "
    "LEFT JOIN dim_store st ON f.store_id = st.store_id LEFT JOIN dim_supplier su ON f.supplier_id = su.supplier_id"
)

MART_PRODUCTS_SQL = _mart("mart_products")
MART_CLIENTS_SQL = _mart("mart_clients")
MART_DATE_SQL = _mart("mart_date")
MART_STORES_SQL = _mart("mart_stores")
MART_SUPPLIERS_SQL = _mart("mart_suppliers")
MART_QUALITY_PRODUCTS_SQL = _mart("mart_quality_products")
PREVIEW_SQL = _mart("mart_products", "SELECT * FROM mart_products WHERE product_id IS NOT NULL ORDER BY product_id LIMIT 1")


def _top(mart: str, measure: str, key: str, k: int, columns: str, descending: bool = True) -> str:
    direction = "DESC" if descending else "ASC"
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {measure} {direction}, {key}) AS INTEGER) AS rank, {columns} "
        f"FROM {mart} WHERE {key} IS NOT NULL AND {measure} IS NOT NULL ORDER BY {measure} {direction}, {key} LIMIT {k}"
    )


TOP_PRODUCTS_SQL = _mart(
    "mart_products",
    _top("mart_products", "total_quantity_sold", "product_id", 10,
         "product_id, product_name, category_name, total_quantity_sold, total_revenue"),
)
REVENUE_BY_CATEGORY_SQL = _mart(
    "mart_products",
    "SELECT category_name, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue FROM mart_products GROUP BY category_name",
)
PRODUCT_RATINGS_SQL = _mart(
    "mart_products",
    "SELECT product_id, product_rating AS avg_rating, CAST(product_reviews AS BIGINT) AS total_reviews FROM mart_products",
)
PRODUCT_RATINGS_BY_NAME_SQL = _mart(
    "mart_products",
    f"SELECT product_name, {_exact_mean('sum(product_rating)', 'count(product_rating)', 'DECIMAL(10,2)')} AS avg_rating, "
    "CAST(sum(product_reviews) AS BIGINT) AS total_reviews FROM mart_products GROUP BY product_name",
)
TOP_CUSTOMERS_SQL = _mart(
    "mart_clients",
    _top("mart_clients", "total_spent", "customer_id", 10,
         "customer_id, first_name, last_name, email, country, total_spent, orders_count"),
)
CUSTOMERS_BY_COUNTRY_SQL = _mart(
    "mart_clients",
    "SELECT country, CAST(count(*) AS BIGINT) AS customer_count, "
    "CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM mart_clients) AS DOUBLE) AS share FROM mart_clients GROUP BY country",
)
CUSTOMER_AVG_CHECK_SQL = _mart("mart_clients", "SELECT customer_id, avg_check FROM mart_clients")
SALES_TRENDS_SQL = _mart(
    "mart_date",
    "SELECT 'month' AS level, year, month, monthly_revenue AS revenue, orders_count AS orders FROM mart_date "
    "UNION ALL SELECT 'year' AS level, year, CAST(NULL AS INTEGER) AS month, CAST(sum(monthly_revenue) AS DECIMAL(20,2)), "
    "CAST(sum(orders_count) AS BIGINT) FROM mart_date GROUP BY year",
)
REVENUE_PERIOD_COMPARISON_SQL = _mart(
    "mart_date",
    "SELECT m.year, m.month, m.monthly_revenue, pm.monthly_revenue AS prev_month_revenue, "
    "CAST(m.monthly_revenue - pm.monthly_revenue AS DECIMAL(21,2)) AS mom_diff, "
    "CASE WHEN pm.monthly_revenue <> 0 THEN CAST(m.monthly_revenue AS DOUBLE) / CAST(pm.monthly_revenue AS DOUBLE) END AS mom_ratio, "
    "py.monthly_revenue AS prev_year_revenue, CAST(m.monthly_revenue - py.monthly_revenue AS DECIMAL(21,2)) AS yoy_diff, "
    "CASE WHEN py.monthly_revenue <> 0 THEN CAST(m.monthly_revenue AS DOUBLE) / CAST(py.monthly_revenue AS DOUBLE) END AS yoy_ratio "
    "FROM mart_date m LEFT JOIN mart_date pm ON pm.year * 12 + pm.month = m.year * 12 + m.month - 1 "
    "LEFT JOIN mart_date py ON py.year = m.year - 1 AND py.month = m.month "
    "WHERE m.year IS NOT NULL AND m.month IS NOT NULL",
)
MONTHLY_AVG_ORDER_SQL = _mart("mart_date", "SELECT year, month, avg_order_value FROM mart_date")
TOP_STORES_SQL = _mart(
    "mart_stores",
    _top("mart_stores", "total_revenue", "store_id", 5,
         "store_id, store_name, store_city, store_country, total_revenue, orders_count"),
)
SALES_BY_STORE_LOCATION_SQL = _mart(
    "mart_stores",
    "SELECT 'city' AS level, store_country, store_city, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(orders_count) AS BIGINT) AS orders FROM mart_stores GROUP BY store_country, store_city "
    "UNION ALL SELECT 'country', store_country, CAST(NULL AS VARCHAR), CAST(sum(total_revenue) AS DECIMAL(20,2)), "
    "CAST(sum(orders_count) AS BIGINT) FROM mart_stores GROUP BY store_country",
)
STORE_AVG_CHECK_SQL = _mart("mart_stores", "SELECT store_id, avg_check FROM mart_stores")
TOP_SUPPLIERS_SQL = _mart(
    "mart_suppliers",
    _top("mart_suppliers", "total_revenue", "supplier_id", 5,
         "supplier_id, supplier_name, supplier_country, total_revenue, orders_count"),
)
SUPPLIER_AVG_PRICE_SQL = _mart("mart_suppliers", "SELECT supplier_id, avg_price FROM mart_suppliers")
SALES_BY_SUPPLIER_COUNTRY_SQL = _mart(
    "mart_suppliers",
    "SELECT supplier_country, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue, "
    "CAST(sum(orders_count) AS BIGINT) AS orders_count, "
    "CASE WHEN (SELECT sum(total_revenue) FROM mart_suppliers) <> 0 THEN CAST(sum(total_revenue) AS DOUBLE) / "
    "CAST((SELECT sum(total_revenue) FROM mart_suppliers) AS DOUBLE) END AS revenue_share "
    "FROM mart_suppliers GROUP BY supplier_country",
)
RATING_EXTREMES_SQL = _mart(
    "mart_quality_products",
    "SELECT 'top' AS side, * FROM ("
    + _top("mart_quality_products", "product_rating", "product_id", 10, "product_id, product_name, product_rating")
    + ") t UNION ALL SELECT 'bottom' AS side, * FROM ("
    + _top("mart_quality_products", "product_rating", "product_id", 10, "product_id, product_name, product_rating", False)
    + ") b",
)
RATING_SALES_CORRELATION_SQL = _mart(
    "mart_quality_products",
    "SELECT CASE WHEN count(*) >= 2 AND stddev_pop(CAST(product_rating AS DOUBLE)) > 0 "
    "AND stddev_pop(CAST(total_quantity_sold AS DOUBLE)) > 0 THEN round(covar_pop(CAST(product_rating AS DOUBLE), "
    "CAST(total_quantity_sold AS DOUBLE)) / (stddev_pop(CAST(product_rating AS DOUBLE)) * "
    "stddev_pop(CAST(total_quantity_sold AS DOUBLE))), 12) END AS correlation, CAST(count(*) AS BIGINT) AS n_products "
    "FROM mart_quality_products WHERE product_rating IS NOT NULL AND total_quantity_sold IS NOT NULL",
)
MOST_REVIEWED_PRODUCTS_SQL = _mart(
    "mart_quality_products",
    _top("mart_quality_products", "product_reviews", "product_id", 10,
         "product_id, product_name, product_reviews, product_rating"),
)

_PK = [
    ("dim_pet", "pet_id"),
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_product_category", "category_id"),
    ("dim_product", "product_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("fact_sales", "sale_id"),
]
CHECK_PRIMARY_KEYS_SQL = _star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST(count(*) - count(DISTINCT {k}) AS BIGINT) AS violations FROM {t}"
        for t, k in _PK
    )
)
_FK = [
    ("dim_customer", "pet_id", "dim_pet"),
    ("dim_product", "category_id", "dim_product_category"),
    ("fact_sales", "customer_id", "dim_customer"),
    ("fact_sales", "seller_id", "dim_seller"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "store_id", "dim_store"),
    ("fact_sales", "supplier_id", "dim_supplier"),
]
CHECK_FOREIGN_KEYS_SQL = _star(
    " UNION ALL ".join(
        f"SELECT '{c}' AS table_name, '{k}' AS column_name, CAST(count(*) AS BIGINT) AS violations FROM {c} x "
        f"WHERE x.{k} IS NOT NULL AND x.{k} NOT IN (SELECT {k} FROM {p})"
        for c, k, p in _FK
    )
)
CHECK_NOT_NULL_SQL = _star(
    "SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS violations "
    "FROM fact_sales WHERE quantity IS NULL"
)

# Deliveries ingested before 2021-01-01 00:00 UTC are loaded first; later ones are appended.
APPEND_HISTORY_IN_TWO_BATCHES_SQL = with_ctes(
    CLEANED_CTE,
    "older AS (SELECT * FROM cleaned WHERE ingested_at < TIMESTAMP '2021-01-01 00:00:00')",
    "newer AS (SELECT * FROM cleaned WHERE NOT (ingested_at < TIMESTAMP '2021-01-01 00:00:00'))",
    _dim_cte("dim_product_category", source="older", name="categories_1"),
    _dim_cte("dim_product", source="older", name="products_1", parent="categories_1"),
    _appended_dim_cte("dim_product_category", "categories_1", "newer", "categories_2"),
    _appended_dim_cte("dim_product", "products_1", "newer", "products_2", parent="categories_2"),
    body="SELECT * FROM products_2",
)

MART_SELLERS_SQL = _star(
    "SELECT f.seller_id, any_value(se.first_name) AS first_name, any_value(se.last_name) AS last_name, "
    "any_value(se.email) AS email, any_value(se.country) AS country, "
    "CAST(sum(f.quantity * f.price) AS DECIMAL(20,2)) AS total_revenue, "
    f"{_exact_mean('sum(f.quantity * f.price)', 'count(f.quantity * f.price)')} AS avg_check, "
    "CAST(count(f.sale_id) AS BIGINT) AS orders_count "
    "FROM fact_sales f LEFT JOIN dim_seller se ON f.seller_id = se.seller_id GROUP BY f.seller_id"
)
RETURNS_BY_PRODUCT_SQL = _star(
    "SELECT f.product_id, any_value(pr.product_name) AS product_name, CAST(year(f.date) AS INTEGER) AS year, "
    "CAST(month(f.date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS returns_count, "
    "CAST(-sum(f.quantity) AS BIGINT) AS returned_units, CAST(sum(abs(f.quantity * f.price)) AS DECIMAL(20,2)) AS returned_amount "
    "FROM fact_sales f LEFT JOIN dim_product pr ON f.product_id = pr.product_id WHERE f.quantity < 0 "
    "GROUP BY f.product_id, year(f.date), month(f.date)"
)
LATE_RECORDS_BY_MONTH_SQL = with_ctes(
    CLEANED_CTE,
    "deliveries AS (SELECT source_file, ingested_at, row_number() OVER (ORDER BY ingested_at, source_file) AS r "
    "FROM (SELECT source_file, min(ingested_at) AS ingested_at FROM cleaned GROUP BY source_file) d)",
    "previous AS (SELECT d.source_file, d.ingested_at, CAST(p.ingested_at AS DATE) AS previous_day "
    "FROM deliveries d LEFT JOIN deliveries p ON p.r = d.r - 1)",
    body=(
        "SELECT CAST(year(c.sale_date) AS INTEGER) AS year, CAST(month(c.sale_date) AS INTEGER) AS month, "
        "CAST(count(*) AS BIGINT) AS records, "
        "CAST(count(*) FILTER (WHERE c.sale_date < p.previous_day) AS BIGINT) AS late_records, "
        "CAST(count(*) FILTER (WHERE c.sale_date < p.previous_day) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_share "
        "FROM cleaned c JOIN previous p ON c.source_file = p.source_file AND c.ingested_at = p.ingested_at "
        "GROUP BY 1, 2"
    ),
)
DISCOUNT_BY_STORE_SQL = with_ctes(
    CLEANED_CTE,
    DIM_CTES["dim_store"],
    body=(
        "SELECT st.store_id, CAST(year(c.sale_date) AS INTEGER) AS year, CAST(month(c.sale_date) AS INTEGER) AS month, "
        "CAST(count(*) AS BIGINT) AS lines, "
        "CAST(count(*) FILTER (WHERE c.sale_total_price < c.sale_quantity * c.product_price) AS BIGINT) AS discounted_lines, "
        "CAST(count(*) FILTER (WHERE c.sale_total_price < c.sale_quantity * c.product_price) AS DOUBLE) "
        "/ CAST(count(*) AS DOUBLE) AS discount_share, "
        "CAST(coalesce(sum(c.sale_quantity * c.product_price - c.sale_total_price) "
        "FILTER (WHERE c.sale_total_price < c.sale_quantity * c.product_price), 0) AS DECIMAL(20,2)) AS discount_amount "
        "FROM cleaned c LEFT JOIN dim_store st ON "
        + " AND ".join(f"c.{src} = st.{n}" for n, src in DIMENSIONS["dim_store"].attributes.items())
        + " WHERE c.sale_quantity IS NOT NULL AND c.product_price IS NOT NULL AND c.sale_total_price IS NOT NULL "
        "GROUP BY 1, 2, 3"
    ),
)

_AMOUNT = "c.sale_quantity * c.sale_total_price"
_NULL_SAFE_STAR_CTES = [CLEANED_CTE, *ALL_DIM_CTES, fact_cte(null_safe=True)]


def _comparable(column: str) -> str:
    return rf"lower(trim(regexp_replace({column}, '\s+', ' ', 'g'))) AS {column}"


# Every member starts with its own id and hands each id it hears of to the members it is linked to.
PERSON_CTES = [
    "members AS (SELECT customer_id, "
    + ", ".join(_comparable(c) for c in ["email", "first_name", "last_name", "country", "postal_code"])
    + " FROM dim_customer)",
    "links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM members a JOIN members b ON a.email = b.email WHERE a.email <> '' "
    "UNION SELECT a.customer_id, b.customer_id FROM members a JOIN members b ON a.first_name = b.first_name "
    "AND a.last_name = b.last_name AND a.country = b.country AND a.postal_code = b.postal_code "
    "WHERE a.first_name <> '' AND a.last_name <> '' AND a.country <> '' AND a.postal_code <> '')",
    "heard AS (SELECT customer_id AS id, customer_id AS low FROM members UNION SELECT l.a, h.low FROM heard h JOIN links l ON h.id = l.b)",
    "persons AS (SELECT id AS customer_id, min(low) AS person_id FROM heard GROUP BY id)",
]


def _with_persons(*ctes: str, body: str) -> str:
    return with_ctes(*ctes, body=body).replace("WITH ", "WITH RECURSIVE ", 1)


RESOLVE_CUSTOMERS_SQL = _with_persons(
    CLEANED_CTE, DIM_CTES["dim_pet"], DIM_CTES["dim_customer"], *PERSON_CTES, body="SELECT customer_id, person_id FROM persons"
)


def _score(measure: str) -> str:
    lower = f"count(*) FILTER (WHERE o.{measure} < p.{measure} OR o.{measure} IS NULL AND p.{measure} IS NOT NULL)"
    return f"CAST(1 + (SELECT 5 * {lower} // count(*) FROM people o) AS INTEGER)"


SEGMENT_CUSTOMERS_SQL = _with_persons(
    *_NULL_SAFE_STAR_CTES,
    *PERSON_CTES,
    "people AS (SELECT person_id, max(date) AS last_sale, CAST(count(*) AS BIGINT) AS orders_count, "
    "CAST(sum(quantity * price) AS DECIMAL(20,2)) AS total_spent FROM fact_sales JOIN persons USING (customer_id) GROUP BY person_id)",
    body=(
        f"SELECT p.*, {_score('last_sale')} AS recency_score, {_score('orders_count')} AS frequency_score, "
        f"{_score('total_spent')} AS money_score FROM people p"
    ),
)
CUSTOMER_RETENTION_SQL = _with_persons(
    *_NULL_SAFE_STAR_CTES,
    *PERSON_CTES,
    "sales AS (SELECT person_id, CAST(date_trunc('month', date) AS DATE) AS month FROM fact_sales JOIN persons USING (customer_id) WHERE date IS NOT NULL)",
    "cohorts AS (SELECT person_id, min(month) AS cohort_month FROM sales GROUP BY person_id)",
    "sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM cohorts GROUP BY cohort_month)",
    body=(
        "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size, "
        "CAST(count(DISTINCT person_id) AS BIGINT) AS active_persons, count(DISTINCT person_id) / cohort_size AS retention "
        "FROM sales JOIN cohorts USING (person_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"
    ),
)
_LASTING = ", ".join(c for c in DIMENSIONS["dim_product"].natural_key() if c not in ("product_rating", "product_reviews"))
PRODUCT_HISTORY_SQL = with_ctes(
    *_NULL_SAFE_STAR_CTES,
    f"products AS (SELECT *, min(product_id) OVER (PARTITION BY {_LASTING}) AS product FROM dim_product)",
    "states AS (SELECT product, date, product_id FROM fact_sales JOIN products USING (product_id) "
    "WHERE date IS NOT NULL AND product_rating IS NOT NULL AND product_reviews IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product, date ORDER BY product_reviews DESC, product_rating DESC) = 1)",
    "changes AS (SELECT * FROM states QUALIFY lag(product_id) OVER (PARTITION BY product ORDER BY date) IS DISTINCT FROM product_id)",
    body=(
        "SELECT product_id, first_value(product_id) OVER w AS first_product_id, CAST(row_number() OVER w AS INTEGER) AS version, "
        "date AS valid_from, CAST(lead(date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to FROM changes WINDOW w AS (PARTITION BY product ORDER BY date)"
    ),
)
CATEGORY_SEASONALITY_SQL = with_ctes(
    CLEANED_CTE,
    "full_years AS (SELECT year(sale_date) AS y FROM cleaned WHERE sale_date IS NOT NULL GROUP BY y HAVING count(DISTINCT month(sale_date)) = 12)",
    "sold AS (SELECT * FROM cleaned WHERE year(sale_date) IN (SELECT y FROM full_years))",
    "seasons AS (SELECT k.product_category, CAST(m.month AS INTEGER) AS month, "
    f"CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(20,2)) AS revenue "
    "FROM (SELECT DISTINCT product_category FROM sold) k CROSS JOIN range(1, 13) m(month) "
    "LEFT JOIN sold c ON c.product_category = k.product_category AND month(c.sale_date) = m.month GROUP BY 1, 2)",
    body=(
        "SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY product_category) AS DOUBLE) / 12, 0) AS seasonal_index FROM seasons"
    ),
)
REVENUE_WITHOUT_COPIES_SQL = with_ctes(
    CLEANED_CTE,
    f"c AS (SELECT year(sale_date) AS y, month(sale_date) AS m, {_AMOUNT} AS amount, "
    "ingested_at = min(ingested_at) OVER (PARTITION BY source_file) "
    "AND row_number() OVER (PARTITION BY source_file, id ORDER BY ingested_at) = 1 AS kept FROM cleaned c)",
    body=(
        "SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(sum(amount) FILTER (WHERE kept) AS DECIMAL(20,2)) AS monthly_revenue, "
        "count(*) FILTER (WHERE kept) AS orders_count, count(*) FILTER (WHERE NOT kept) AS extra_rows, "
        "CAST(sum(amount) FILTER (WHERE NOT kept) AS DECIMAL(20,2)) AS extra_revenue FROM c GROUP BY y, m"
    ),
)
_LOST_KEYS = [(key, None, f"f.{key} IS NULL") for key in ["customer_id", "seller_id", "product_id", "store_id", "supplier_id"]] + [
    ("customer_id", "customer_age", "f.customer_age IS NULL"),
    *(
        ("product_id", column, f"f.{column} IS NULL")
        for column in ["product_weight", "product_rating", "product_reviews", "product_release_date", "product_expiry_date"]
    ),
]
UNRESOLVED_SALES_SQL = with_ctes(
    CLEANED_CTE,
    *ALL_DIM_CTES,
    "f AS (SELECT c.*, cu.customer_id, se.seller_id, pr.product_id, st.store_id, su.supplier_id "
    f"FROM cleaned c {_resolution_joins(null_safe=False, match_pet=True)})",
    body=" UNION ALL ".join(
        f"SELECT '{key}' AS key_column, {f"'{column}'" if column else 'CAST(NULL AS VARCHAR)'} AS missing_column, "
        f"count(*) FILTER (WHERE {lost}) AS facts, "
        f"CAST(sum(sale_quantity * sale_total_price) FILTER (WHERE {lost}) AS DECIMAL(20,2)) AS revenue, "
        f"count(*) FILTER (WHERE {lost}) / count(*) AS share FROM f"
        for key, column, lost in _LOST_KEYS
    ),
)
ABC_PRODUCTS_SQL = with_ctes(
    *_NULL_SAFE_STAR_CTES,
    f"versions AS (SELECT product_id, min(product_id) OVER (PARTITION BY {_LASTING}) AS product FROM dim_product)",
    "revenues AS (SELECT product, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(20,2)) AS revenue "
    "FROM versions LEFT JOIN fact_sales USING (product_id) GROUP BY product)",
    "ranked AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS cumulative, sum(revenue) OVER () AS everything "
    "FROM revenues WINDOW w AS (ORDER BY revenue DESC, product))",
    body=(
        "SELECT p.product_id, p.product_name, revenue, rank, CAST(cumulative AS DECIMAL(20,2)) AS cumulative_revenue, "
        "(cumulative - revenue) * 5 < everything * 4 AS in_first_80 FROM ranked JOIN dim_product p ON p.product_id = product"
    ),
)
ALSO_BOUGHT_PRODUCTS_SQL = _with_persons(
    *_NULL_SAFE_STAR_CTES,
    *PERSON_CTES,
    "bought AS (SELECT DISTINCT person_id, product_name FROM fact_sales JOIN persons USING (customer_id) "
    "JOIN dim_product USING (product_id) WHERE product_name <> '')",
    "buyers AS (SELECT product_name, count(*) AS buyers FROM bought GROUP BY product_name)",
    "everyone AS (SELECT count(DISTINCT person_id) AS persons FROM bought)",
    "pairs AS (SELECT a.product_name, b.product_name AS other_product, count(*) AS common_buyers FROM bought a JOIN bought b "
    "ON a.person_id = b.person_id AND a.product_name <> b.product_name GROUP BY ALL)",
    "measured AS (SELECT p.*, a.buyers, common_buyers * persons - a.buyers * b.buyers AS over, persons FROM pairs p "
    "JOIN buyers a ON a.product_name = p.product_name JOIN buyers b ON b.product_name = other_product, everyone)",
    body=(
        "SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY over DESC, other_product) AS INTEGER) AS rank, "
        "other_product, buyers, common_buyers, over / persons AS excess FROM measured WHERE over > 0 QUALIFY rank <= 10"
    ),
)
TIME_TO_NEXT_PURCHASE_SQL = _with_persons(
    *_NULL_SAFE_STAR_CTES,
    *PERSON_CTES,
    "visits AS (SELECT DISTINCT person_id, date FROM fact_sales JOIN persons USING (customer_id) WHERE date IS NOT NULL)",
    "watched AS (SELECT lead(date) OVER (PARTITION BY person_id ORDER BY date) AS next, "
    "coalesce(next, (SELECT max(date) FROM fact_sales)) - date AS days FROM visits)",
    "counted AS (SELECT days, count(next) AS returned, (SELECT count(*) FROM watched o WHERE o.days >= w.days) AS at_risk "
    "FROM watched w GROUP BY days HAVING count(next) > 0)",
    body=(
        "SELECT CAST(days AS INTEGER) AS days, at_risk, returned, "
        "(SELECT product(1 - o.returned / o.at_risk) FROM counted o WHERE o.days <= c.days) AS still_away FROM counted c"
    ),
)
