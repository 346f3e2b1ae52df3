"""Vector operators and graph components against all-pairs versions, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import embedding_links, nearest
from salesmart.operators.components import connected_components
from salesmart.llm.vectors import usable

SCHEMA = "vec_id long, embedding array<float>, label int, id long, a string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    base = random.normal(size=(40, 8)).astype(np.float32)
    near = base[random.integers(0, 10, 120)] + random.normal(size=(120, 8)).astype(np.float32) * 0.06
    values = [*base, *near.astype(np.float32), *[base[0]] * 30]
    found = [(k, [float(x) for x in value], k % 2, 1, "x") for k, value in enumerate(values)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    found += [(1000 + k, value, 0, 1, "x") for k, value in enumerate(odd)]
    return [*found, (1100, found[0][1], None, 1, "x")]


def test_links_match_all_pairs(spark, rows):
    found = {row.id: row for row in embedding_links.link_vectors(spark.createDataFrame(rows, SCHEMA), 0.98, tile=16).collect()}
    real = [row for row in rows if row[0] < 1000]
    values = np.array([row[1] for row in real])
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    label = np.array([row[2] for row in real])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(real), dtype=bool)
    assert [found[k].n_links for k in range(len(real))] == linked.sum(1).tolist()
    group = np.arange(len(real))
    for _ in real:
        group = np.minimum(group, np.where(linked, group, len(real)).min(1))
    assert [found[k].component for k in range(len(real))] == group.tolist()
    assert all((found[row[0]].n_links, found[row[0]].component) == (0, row[0]) for row in rows if row[0] >= 1000)


def test_largest_inner_products_match_all_pairs(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).where(usable("embedding") & (F.size("embedding") == 8))
    vectors = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x * 16)).alias("vector"))
    found = nearest.largest_inner_products(vectors, F.col("id") % 7 == 0, k=3, n_pivots=4, ring=10).collect()
    values = {row.id: np.array(row.vector) for row in vectors.collect()}
    expected = []
    for query in (key for key in values if key % 7 == 0):
        scores = sorted((-int(values[query] @ value), key) for key, value in values.items() if key != query)
        expected += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:3], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    few = vectors.where("id < 2")
    assert nearest.largest_inner_products(few, F.lit(True), k=3).count() == 2
    assert nearest.largest_inner_products(few.limit(0), F.lit(True)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(200, k) for k in range(100, 150)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (5, 4), (None, 3)], "a long, b long")
    found = {row.id: row.component for row in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, **{k: 100 for k in [*range(101, 150), 200]}}
