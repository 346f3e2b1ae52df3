"""Near-duplicate embeddings: links at a cosine threshold among vectors of one label.

Vectors are compared tile by tile. Unit vectors rounded to 8-bit integers give every cosine up to an error that
the rounding residues bound, so only pairs that might reach the threshold are computed in full precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import local_components
from salesmart.operators.components import connected_components
from salesmart.llm.vectors import matrix, usable
from salesmart.session import stored

#: Vectors of one tile.
TILE = 2048
#: Pairs that are computed in full precision at once.
_PAIRS = 1 << 16


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (of left, of right) of all pairs of non-zero vectors with cosine of at least ``threshold``."""

    def rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        norms = np.linalg.norm(rows, axis=1)
        unit = rows / norms[:, None]
        step = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / step[:, None]).astype(np.int8)
        residue = np.linalg.norm(unit - whole * step[:, None], axis=1) + 1e-9
        # Sums of products of 8-bit integers are exact in single precision up to about a thousand of them.
        return norms, step, whole.astype(np.float32 if rows.shape[1] <= 1024 else np.float64), residue

    (norm_a, step_a, whole_a, off_a), (norm_b, step_b, whole_b, off_b) = rounded(left), rounded(right)
    about = (whole_a @ whole_b.T) * step_a[:, None] * step_b
    # |a.b - a'.b'| <= |a - a'| |b'| + |a| |b - b'| for unit vectors a, b and their rounded a', b'
    i, j = np.nonzero(about + off_a[:, None] * (1 + off_b) + off_b >= threshold)
    sure = np.zeros(len(i), bool)
    for k in range(0, len(i), _PAIRS):
        a, b = i[k : k + _PAIRS], j[k : k + _PAIRS]
        sure[k : k + _PAIRS] = np.einsum("ij,ij->i", left[a], right[b]) / (norm_a[a] * norm_b[b]) >= threshold
    return i[sure], j[sure]


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", tile: int = TILE
) -> DataFrame:
    """(id, n_links, component) of every vector.

    Two vectors link if their labels are equal and their cosine is at least ``threshold``; ``component`` is the
    smallest id reachable over links. Equal vectors of a label are compared once and counted by number, and a
    tile returns per vector its number of links and one link that joins it to its group, never all pairs.

    NULL or zero vectors, vectors with NULL or non-finite components, and vectors with a NULL label link with
    nothing. Vectors of unequal length compare as if the shorter ended in zeros. An empty table gives no
    rows, and all other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    real = F.col("label").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)
    classes = stored(
        rows.where(real).groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vector-classes"
    )
    tiles = stored(classes.groupBy("label").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles")), "vector-tiles")
    own = F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int")
    dealt = (
        classes.join(tiles, "label")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("label", "first_id", "copies", "vector", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_id", ignore_index=True)
        values, copies = matrix(group["vector"]), group["copies"].to_numpy()
        a, b = group["a"].iloc[0], group["b"].iloc[0]
        left, right = (np.nonzero(group["own"].to_numpy() == side)[0] for side in (a, b))
        i, j = similar_pairs(values[left], values[right], threshold)
        i, j = left[i], right[j]
        i, j = (i[i < j], j[i < j]) if a == b else (i, j)
        links = np.bincount(i, copies[j], len(group)) + np.bincount(j, copies[i], len(group))
        root = local_components(i, j, len(group))
        linked = np.nonzero(links)[0]
        ids = group["first_id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})

    found = stored(dealt.groupBy("label", "a", "b").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    totals = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = stored(
        classes.join(totals, F.col("first_id") == F.col("a"), "left")
        .join(groups, F.col("first_id") == F.col("id"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("vector").alias("of_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "first_id").alias("group"),
        ),
        "vector-groups",
    )
    return rows.join(named, (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector")), "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("group", "id").alias("component")
    )
