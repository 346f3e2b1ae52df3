from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_sales
from salesmart.operators.keys import assign_keys, lookup_key, number_rows
from salesmart.operators.star import build_star
from tests.records import sales_frame


def _tuples(spark):
    rows = [(a, b) for a in [None, "a", "B", "b", "é", "a "] for b in [None, 1, -2]]
    return spark.createDataFrame(rows, "x string, y int")


def test_number_rows_is_dense_ordered_and_nulls_first(spark):
    keyed = number_rows(_tuples(spark), ["x", "y"], "k")
    rows = keyed.df.orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 19)) and keyed.rows == 18
    expected = sorted(
        [(r.x, r.y) for r in rows],
        key=lambda t: (t[0] is not None, (t[0] or "").encode("utf-8"), t[1] is not None, t[1] or 0),
    )
    assert [(r.x, r.y) for r in rows] == expected


def test_number_rows_ignores_input_order_and_partitioning(spark):
    base = {(r.x, r.y): r.k for r in number_rows(_tuples(spark), ["x", "y"], "k").df.collect()}
    shuffled = _tuples(spark).repartition(5, F.rand(seed=7)).orderBy(F.rand(seed=3))
    again = {(r.x, r.y): r.k for r in number_rows(shuffled, ["x", "y"], "k").df.collect()}
    assert base == again


def test_number_rows_with_offset(spark):
    keyed = number_rows(_tuples(spark), ["x", "y"], "k", start=100)
    assert sorted(r.k for r in keyed.df.collect()) == list(range(101, 119))


def test_assign_keys_gives_equal_tuples_equal_keys(spark):
    df = _tuples(spark).unionByName(_tuples(spark)).withColumn("row", F.monotonically_increasing_id())
    keyed = assign_keys(df, ["x", "y"], "k")
    assert keyed.count() == 36
    per_tuple = keyed.groupBy("x", "y").agg(F.countDistinct("k").alias("keys"), F.count("*").alias("n")).collect()
    assert all(r.keys == 1 and r.n == 2 for r in per_tuple)
    assert keyed.select("k").distinct().count() == 18


def test_lookup_null_versus_null_safe(spark):
    dim = spark.createDataFrame([(1, "a", None), (2, "a", 5)], "key long, p string, q int")
    rows = spark.createDataFrame([("a", None), ("a", 5), ("b", 5)], "p string, q int")
    plain = sorted(r.key or 0 for r in lookup_key(rows, dim, [("p", "p"), ("q", "q")], "key").collect())
    safe = sorted(r.key or 0 for r in lookup_key(rows, dim, [("p", "p"), ("q", "q")], "key", null_safe=True).collect())
    assert plain == [0, 0, 2]
    assert safe == [0, 1, 2]


def test_fact_keeps_repeated_rows_and_null_age_loses_only_customer(spark):
    rows = [{}, {}, {"customer_age": None, "customer_first_name": "Cy"}]
    star = build_star(clean_sales(sales_frame(spark, rows)))
    facts = star["fact_sales"].collect()
    assert sorted(r.sale_id for r in facts) == [1, 2, 3]
    assert sum(r.customer_id is None for r in facts) == 1
    assert all(r.product_id is not None and r.store_id is not None for r in facts)
    safe = build_star(clean_sales(sales_frame(spark, rows)), null_safe=True)
    assert all(r.customer_id is not None for r in safe["fact_sales"].collect())


def test_pet_fanout_repeats_sales_of_buyers_with_several_pets(spark):
    rows = [{"customer_pet_name": "Rex"}, {"customer_pet_name": "Max"}, {"customer_pet_name": "Rex"}]
    frame = clean_sales(sales_frame(spark, rows))
    assert build_star(frame)["dim_customer"].count() == 2
    assert build_star(frame)["fact_sales"].count() == 3
    fanout = build_star(frame, match_pet=False)["fact_sales"]
    assert fanout.count() == 6


def test_dimension_text_compared_exactly(spark):
    rows = [{"store_name": "North"}, {"store_name": "North "}, {"product_rating": Decimal("4.50")}]
    star = build_star(clean_sales(sales_frame(spark, rows)))
    assert star["dim_store"].count() == 2
    assert star["dim_product"].count() == 1


def test_project_rename(spark):
    from salesmart.operators.star import project_rename

    df = sales_frame(spark, [{}])
    out = project_rename(df, {"name": "store_name", "rating": "CAST(product_rating AS DECIMAL(10,2))"})
    assert out.columns == ["name", "rating"] and dict(out.dtypes)["rating"] == "decimal(10,2)"


def test_lookup_falls_back_to_all_columns_when_hashes_collide(spark, monkeypatch):
    from salesmart.operators import keys

    rows = [{"store_name": f"S{i % 3}", "customer_age": None if i == 4 else 30 + i} for i in range(8)]
    cleaned = clean_sales(sales_frame(spark, rows))
    hashed = sorted(map(tuple, build_star(cleaned)["fact_sales"].collect()))
    # Pretend every dimension has a colliding natural-key hash.
    monkeypatch.setattr(keys, "_hash_is_unique", lambda dim, columns, null_safe: False)
    exact = sorted(map(tuple, build_star(cleaned)["fact_sales"].collect()))
    assert exact == hashed
    assert sum(r[1] is None for r in exact) == 1
