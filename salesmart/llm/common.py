"""Helpers shared by the text and vector operators: held-out rows, samples, small components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at random but repeatably, or all rows if there are no more than that."""
    share = min(1.0, most / max(1, rows.count()))
    spread = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003)
    return rows.where(F.coalesce(spread, F.lit(0.0)) < share)


def local_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0..size-1 and edges between them, the smallest node of each node's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        step = root.copy()
        np.minimum.at(step, root[left], low)
        np.minimum.at(step, root[right], low)
        step = step[step]
        while not np.array_equal(step, step[step]):
            step = step[step]
        step = step[root]
        if np.array_equal(step, root):
            return root
        root = step
