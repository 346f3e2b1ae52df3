"""A manifest of a dataset as a tree of SHA-256 digests, with a proof for every row.

The rows of a group are the leaves of a tree, and the groups' roots are the leaves of the tree of the dataset. Whoever
keeps the root can check any row with nothing but its proof: the digests beside its way up.

Trees are processed forward in time. Each node's label tells when its turn comes, and a priority queue hands its
children's digests over to it in that order. A task works on one block of neighbouring leaves; what leaves the block
travels to the next one as a message, sorted by label in Spark's shuffle. A reversed sweep then takes the upper part of
the proofs from the root down to the leaves.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import number_rows, sized
from salesmart.session import stored

Label = tuple[int, int]  # level above the block's lowest, place within the level


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row's values, each with its length in bytes; NULL is a dash, so no two rows share a form."""
    values = [column.cast("string") for column in columns]
    said = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*said), 256)


def build_block(digests: list[str], levels: int) -> dict[Label, list[str]]:
    """The children's digests of every node above the given ones, in the order in which nodes are built."""
    queue = [(1, place // 2, place, value) for place, value in enumerate(digests)]  # sorted, so a heap already
    children: dict[Label, list[str]] = {}
    while queue and queue[0][0] <= levels:
        level, node = queue[0][:2]
        values = []
        while queue and queue[0][:2] == (level, node):
            values.append(heapq.heappop(queue)[3])
        children[level, node] = values
        heapq.heappush(queue, (level + 1, node // 2, node, digest("".join(values))))
    return children


def paths_of_block(children: dict[Label, list[str]], levels: int, above: str, size: int) -> list[str]:
    """The way from each lowest node to the root, given the way from the block's top.

    A way lists a step per level: ``<`` and the digest on the left, ``>`` and the one on the right, or ``|`` for none.
    """
    ways: dict[Label, str] = {(levels, 0): above}
    for (level, node), values in reversed(children.items()):
        way = ways.pop((level, node))
        if len(values) == 1:
            ways[level - 1, 2 * node] = "|" + way
        else:
            ways[level - 1, 2 * node] = f">{values[1]}{way}"
            ways[level - 1, 2 * node + 1] = f"<{values[0]}{way}"
    return [ways[0, place] for place in range(size)]


def _sorted_block(rows: pa.Table, height: int) -> tuple[pa.Table, list[str], int]:
    """A block's rows in order, their digests, and the levels to build over them: all ``height``, or what the tree has."""
    rows = rows.sort_by("place")
    return rows, rows["digest"].to_pylist(), min(height, (rows["width"][0].as_py() - 1).bit_length())


def raise_trees(leaves: DataFrame, widest: int, height: int) -> list[DataFrame]:
    """All stages of some trees, ``height`` levels apart, from the leaves to one node per tree.

    ``leaves`` has the tree, its ``width`` in leaves, each leaf's ``place`` from 0, and its digest.
    """

    def top(rows: pa.Table) -> pa.Table:
        rows, digests, levels = _sorted_block(rows, height)
        block = rows["place"][0].as_py() >> height
        value = digest("".join(build_block(digests, levels)[levels, 0])) if levels else digests[0]
        width = (rows["width"][0].as_py() - 1 >> height) + 1
        return pa.table({"tree": rows["tree"][:1], "width": [width], "place": [block], "digest": [value]})

    stages = [leaves]
    while widest > 1:
        block = F.shiftright("place", height).alias("block")
        tops = stages[-1].select("tree", "width", "place", "digest").groupBy("tree", block)
        stages.append(stored(tops.applyInArrow(top, "tree long, width long, place long, digest string"), "merkle-nodes"))
        widest = (widest - 1 >> height) + 1
    return stages


def lower_ways(stages: list[DataFrame], ways: DataFrame, height: int) -> DataFrame:
    """Take the ways of the trees' roots (tree, place 0, way) down to the leaves, which keep all their columns."""

    def down(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, digests, levels = _sorted_block(rows, height)
        found = paths_of_block(build_block(digests, levels), levels, above["way"][0].as_py(), len(digests))
        return rows.append_column("way", pa.array(found, pa.string()))

    for number, nodes in reversed(list(enumerate(stages[:-1]))):
        blocks = nodes.groupBy("tree", F.shiftright("place", height)).cogroup(ways.groupBy("tree", "place"))
        fields = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
        ways = blocks.applyInArrow(down, f"{fields}, way string")
        if number:
            ways = stored(ways.select("tree", "place", "way"), "merkle-ways")
    return ways


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str, height: int = 12) -> tuple[DataFrame, str | None]:
    """Every row with the root of its group and its way to the root of the dataset, and that root.

    Within a group, leaves ascend by ``order`` (NULLs first, ties by digest); groups ascend by name, NULL first. On
    each level two neighbours become the digest of their joined digests, a last one without neighbour the digest of its
    own. ``leaf`` names the column of digests. The columns ``subroot`` and ``way`` are added to those of ``rows``, whose
    names may not be among tree, width, place, digest, subroot and way. No rows have no root. A task works on
    ``height`` levels at a time, so on at most 2 ** height leaves.
    """
    placed = number_rows(rows, [group, order, leaf], "number")
    totals = placed.df.groupBy(F.col(group).alias("name")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("width"))
    groups = number_rows(totals, ["name"], "tree")
    if not groups.rows:
        return rows.withColumns({"subroot": F.lit(None).cast("string"), "way": F.lit(None).cast("string")}), None
    widest = groups.df.agg(F.max("width")).first()[0]
    leaves = placed.df.join(sized(groups.df, groups), F.col(group).eqNullSafe(F.col("name")))
    leaves = leaves.select("tree", "width", (F.col("number") - F.col("first")).alias("place"), F.col(leaf).alias("digest"), *rows.columns)
    trees = raise_trees(leaves, widest, height)
    subroots = trees[-1].select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(groups.rows).cast("long").alias("width"),
        (F.col("tree") - 1).alias("place"),
        "digest",
        F.col("digest").alias("subroot"),
    )
    dataset = raise_trees(subroots, groups.rows, height)
    root = dataset[-1].first()["digest"]
    if groups.rows == 1:
        ways = subroots.withColumn("way", F.lit(""))
    else:
        ways = lower_ways(dataset, dataset[-1].select("tree", "place", F.lit("").alias("way")), height)
    ways = stored(ways.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "way"), "merkle-subroots")
    named = sized(ways.select(F.col("tree").alias("of_tree"), "subroot"), groups)
    if widest > 1:
        ways = lower_ways(trees, ways.select("tree", "place", "way"), height)
    else:
        ways = leaves.join(sized(ways.select("tree", "way"), groups), "tree")
    return ways.join(named, F.col("tree") == F.col("of_tree")).select(*rows.columns, "subroot", "way"), root


def beside(way: Column) -> Column:
    """The digests on a way, joined: what a proof consists of."""
    return F.translate(way, "<>|", "")


def fold(leaf: str, way: str) -> str:
    """The root that a leaf and its way lead to."""
    at = 0
    while at < len(way):
        side, other = way[at], way[at + 1 : at + 65]
        at += 1 if side == "|" else 65
        leaf = digest(leaf if side == "|" else other + leaf if side == "<" else leaf + other)
    return leaf


def folded(leaf: Column, way: Column) -> Column:
    """The root that each leaf and its way lead to; it differs from the manifest's if the row was changed."""

    @F.pandas_udf("string")
    def follow(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for leaves, ways in parts:
            yield pd.Series([fold(*pair) for pair in zip(leaves, ways, strict=True)], dtype=object)

    return follow(leaf, way)
