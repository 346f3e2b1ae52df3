"""Expressions and helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not NULL and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(rows, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    width = max(map(len, rows), default=0) if width is None else width
    found = np.zeros((len(rows), width))
    for place, row in zip(found, rows, strict=True):
        place[: len(row)] = row
    return found
