"""Exact search for the largest inner products with a pivot-distance index.

Every vector is filed under its nearest pivot and its distance to it; the vectors of a pivot, sorted by that
distance, are cut into rings. For a query at distance q from a pivot, all vectors of a ring between distances near
and far lie at least max(near - q, q - far) from it (triangle inequality), which bounds their inner products. A
first look at the query's own ring gives a score to beat, and rings that can't reach it are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.vectors import matrix
from salesmart.session import stored

#: Vectors of one ring, and queries that meet a ring in one task, at most.
RING = 2048
QUERIES = 4096
#: Integer sums up to this are exact in double precision.
_EXACT = 2**53


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    return (left @ right.T).astype(np.int64) if most < _EXACT else left.astype(np.int64) @ right.astype(np.int64).T


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, n_pivots: int = 64, ring: int = RING) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products: (query_id, rank, id, score).

    ``vectors`` has ``id`` (long) and ``vector`` (whole numbers, no NULLs); ``is_query`` chooses the queries by these.
    Ties go to the smaller id; with fewer than ``k`` other vectors all are returned. Pivots are ``n_pivots`` of
    the vectors, chosen at random but repeatably; any choice gives the same result. Equal vectors, however
    many, fill rings like others. Shorter vectors end in zeros, and an empty table gives no rows.
    """
    chosen = vectors.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(n_pivots).collect()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = matrix([row.vector for row in chosen], width)

    def pivot_distances(rows: np.ndarray) -> np.ndarray:
        squares = (rows * rows).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * rows @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                distances = pivot_distances(matrix(rows["vector"], width))
                nearest = distances.argmin(axis=1)
                yield rows.assign(pivot=nearest, distance=distances[np.arange(len(rows)), nearest])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, pivot, size = TaskContext.get().partitionId() << 32, None, 0
        for rows in batches:
            rings = np.empty(len(rows), np.int64)
            for place, own in enumerate(rows["pivot"].tolist()):
                if own != pivot or size == ring:
                    name, pivot, size = name + 1, own, 0
                rings[place] = name
                size += 1
            yield rows.assign(ring=rings)

    columns = "id long, vector array<long>, is_query boolean, pivot int, distance double"
    filed = vectors.select("id", F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query")).mapInPandas(file, columns)
    index = stored(
        stored(filed, "filed-vectors")
        .repartitionByRange("pivot", "distance", "id")
        .sortWithinPartitions("pivot", "distance", "id")
        .mapInPandas(cut, f"{columns}, ring long"),
        "vector-rings",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rings = index.groupBy("ring", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.max(squares).alias("most"))

    def best(ids: np.ndarray, scores: np.ndarray, least: int | None = None) -> np.ndarray:
        """Places of the k largest scores, ties to the smaller id."""
        if len(scores) > k:
            edge = np.partition(scores, -k)[-k]
            least = edge if least is None else max(edge, least)
        places = np.nonzero(scores >= least)[0] if least is not None else np.arange(len(scores))
        return places[np.lexsort((ids[places], -scores[places]))[:k]]

    def first_look(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows[rows["is_query"]]
        ids, values, found = rows["id"].to_numpy(), matrix(rows["vector"], width), []
        own = matrix(asked["vector"], width)
        for query, vector, scores, distances in zip(asked["id"], asked["vector"], inner_products(own, values), pivot_distances(own), strict=True):
            others = np.sort(scores[ids != query])
            found.append((query, vector, int(others[-k]) if len(others) >= k else None, distances))
        return pd.DataFrame(found, columns=["query_id", "query", "least", "distances"]).astype({"least": "Int64"})

    with_queries = index.where("is_query").select("ring").distinct()
    queries = stored(
        index.join(with_queries, "ring", "left_semi").groupBy("ring")
        .applyInPandas(first_look, "query_id long, query array<long>, least long, distances array<double>"),
        "vector-queries",
    )
    # Inner product = (|q|^2 + |v|^2 - |q - v|^2) / 2, and |q - v| is at least the gap; 1 allows for rounding.
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("at"), F.col("at") - F.col("far"))
    within = F.col("least").isNull() | (F.col("size") + F.col("most") - gap * gap + 1 >= 2 * F.col("least"))
    size = F.aggregate("query", F.lit(0.0), lambda total, x: total + x * x)
    asked = queries.select("query_id", "least", size.alias("size"), F.posexplode("distances").alias("pivot", "at"))
    wanted = asked.join(rings, "pivot").where(within).select("query_id", F.col("ring").alias("wanted"))
    parts = max(1, -(-queries.count() // QUERIES))
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")
    calls = wanted.join(queries.select("query_id", "query", "least"), "query_id").select("wanted", part.alias("share"), "query_id", "query", "least")
    members = index.select("ring", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector")

    def look(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, values = rows["id"].to_numpy(), matrix(rows["vector"], width)
            products = inner_products(matrix(asked["query"], width), values)
            for query, least, scores in zip(asked["query_id"], asked["least"], products, strict=True):
                others = ids != query
                own_ids, own_scores = ids[others], scores[others]
                for place in best(own_ids, own_scores, None if pd.isna(least) else int(least)):
                    found.append((query, own_ids[place], own_scores[place]))
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype=np.int64)

    hits = members.groupBy("ring", "part").cogroup(calls.groupBy("wanted", "share")).applyInPandas(look, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
