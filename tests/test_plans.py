"""Plan shape: the star and marts run as JVM operators, with no Python and no cartesian products."""

import contextlib
import io

from salesmart.plans import mart_queries, star_queries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_and_marts_have_no_python_or_cartesian_product(spark, sf0001):
    for df in [
        star_queries.fact_sales(spark, sf0001),
        mart_queries.mart_clients(spark, sf0001),
        mart_queries.top_products(spark, sf0001),
        star_queries.rebuild_raw_from_star(spark, sf0001),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_marts_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(mart_queries.mart_date(spark, sf0001))
    assert "partial_sum" in plan and "HashAggregate" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(star_queries.with_amount(spark, sf0001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "customer_email" not in read_schema and "sale_quantity" in read_schema


def test_no_exchange_of_the_fact_build_carries_texts(spark, sf0001):
    from salesmart.functions.cleaning import clean_sales
    from salesmart.operators.star import build_dimensions, resolve_keys
    from salesmart.sources.tables import read_pet_sales

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = clean_sales(read_pet_sales(spark, sf0001))
        plan = _plan(resolve_keys(cleaned, build_dimensions(cleaned), keep=["sale_quantity"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count(") SortMergeJoin") == 5
    exchanges = [block for block in plan.split("\n\n") if ") Exchange" in block.splitlines()[0]]
    assert len(exchanges) == 10
    for block in exchanges:
        carried = next(line for line in block.splitlines() if line.startswith("Input"))
        assert not any(text in carried for text in ("name", "email", "description", "address", "city", "breed")), carried


def test_fact_lookups_stay_exact_without_broadcasts(spark, sf0001):
    from salesmart.functions.cleaning import clean_sales
    from salesmart.operators.star import build_star
    from salesmart.sources.tables import read_pet_sales

    cleaned = clean_sales(read_pet_sales(spark, sf0001))
    expected = sorted(map(tuple, build_star(cleaned)["fact_sales"].collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = build_star(cleaned)
        assert sorted(map(tuple, star["fact_sales"].collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
