"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of an undirected graph.

    ``edges`` has two long columns ``a`` and ``b``. Returns (id, component) for each node that is not
    itself the smallest of its component; ids that are absent from the result are their own component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): each step re-links neighbours to the smallest node seen, until every
    node hangs directly on its component's smallest one. The number of rounds grows with the logarithm
    of the graph, and no step holds one node's neighbours in memory. Self links, repeated links and
    NULL ends are ignored.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        both = links.union(links.select("b", "a"))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "links-smallest")
        large = stored(
            both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "links-large",
        )
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "links-smallest")
        linked = large.join(smallest, "a")
        links = stored(
            linked.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest.select("a", "low"))
            .distinct(),
            "links",
        )
