"""Quality scores of documents: kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model, so fitting needs
only sums over rows: every task adds up its part of the normal equations, and the driver adds those
and solves for a few hundred weights. Isotonic regression then turns scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample
from salesmart.session import stored

#: Groups of byte values whose shares of a text are statistics.
BYTE_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"'\"()[]{}<>", b"|", b"#$%&*+=@\\^_`~/-")
_GROUP_OF = np.full(256, len(BYTE_GROUPS))  # bytes outside ASCII come last
for _number, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group)] = _number
N_STATISTICS = len(BYTE_GROUPS) + 1 + 8

#: Normal equations are summed over this many parts at most.
PARTS = 16


def statistics(text: str) -> np.ndarray:
    """Statistics of a whole text: shares of character groups, and of words and lines."""
    data = text.encode("utf-8", "replace")
    shares = np.bincount(_GROUP_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), N_STATISTICS - 8)
    words = data.split()
    n = max(1, len(words))
    repeats = Counter(words)
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    lines = data.count(b"\n") + 1
    more = [
        np.log1p(len(words)),
        np.log1p(len(words) / lines),
        lengths.mean(),
        lengths.std(),
        len(repeats) / n,
        max(repeats.values(), default=0) / n,
        shares[BYTE_GROUPS.index(b".")] / n,
        np.log1p(lengths.max()),
    ]
    return np.concatenate([np.sqrt(shares / max(1, len(data))), more])


@dataclass
class QualityModel:
    """Weights over random Fourier features, and the steps of the calibration."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    @property
    def fitted(self) -> bool:
        """False if there was no labelled document to learn from."""
        return len(self.steps) > 1

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.center) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.steps, self.levels)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of labels by scores: (score, level) at the ends of each level."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # lowest score, highest score, sum, count
    for score, label in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([score, score, label, 1])
        while len(blocks) > 1 and (
            blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3] or blocks[-2][1] == blocks[-1][0]
        ):
            _, high, total, count = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total, blocks[-1][3] + count]
    ends = [(score, total / count) for low, high, total, count in blocks for score in (low, high)]
    return tuple(np.array(ends).T)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_rows: int = 20_000,
    n_waves: int = 300,
    width: float = 4.0,
    ridge: float = 1e-3,
) -> QualityModel:
    """Fit on labelled documents, at most about ``most_rows`` of them chosen at random.

    ``labels`` has the id and a 0/1 label; rows with a NULL id or label are skipped. ``width`` is the kernel's
    in standard deviations. Without labelled documents every score is 0.5.
    """
    label = F.col(label_col).cast("double")
    known = labels.where(label.isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("label_id"), label.alias("label"))
    chosen = F.broadcast(bounded_sample(known, "label_id", most_rows))  # bounded by most_rows

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"x": [statistics(text) for text in rows["text"].fillna("")], "label": rows["label"]})

    rows = stored(
        docs.select(F.col(id_col).alias("label_id"), F.col(text_col).cast("string").alias("text"))
        .join(chosen, "label_id")
        .select("text", "label")
        .mapInPandas(describe, "x array<double>, label double"),
        "quality-statistics",
    ).coalesce(PARTS)

    def total(part, width_out: int) -> np.ndarray:
        """Sum of one array for each part of the rows; ``part`` maps statistics and labels to it."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(width_out)
            for batch in batches:
                if len(batch):
                    found += part(np.stack(batch["x"]), batch["label"].to_numpy()).ravel()
            yield pd.DataFrame({"sums": [found]})

        return sum((np.array(row.sums) for row in rows.mapInPandas(add, "sums array<double>").collect()), np.zeros(width_out))

    moments = total(lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), 1 + 2 * N_STATISTICS)
    n = max(1.0, moments[0])
    center = moments[1 : 1 + N_STATISTICS] / n
    scale = np.sqrt(np.maximum(moments[1 + N_STATISTICS :] / n - center**2, 1e-8))
    random = np.random.default_rng(7)
    waves = random.normal(size=(N_STATISTICS, n_waves)) / width
    phases = random.uniform(0, 2 * np.pi, n_waves)
    model = QualityModel(center, scale, waves, phases, np.zeros(n_waves + 1), np.zeros(1), np.full(1, 0.5))
    if moments[0] == 0:
        return model
    size = n_waves + 1

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    sums = total(equations, size * (size + 1)).reshape(size, size + 1)
    weights = np.linalg.solve(sums[:, :size] + ridge * n * np.eye(size) / n_waves, sums[:, size])
    fitted = QualityModel(center, scale, waves, phases, weights, np.zeros(1), np.zeros(1))

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"score": fitted.features(np.stack(batch["x"])) @ weights, "label": batch["label"]})

    pairs = rows.mapInPandas(raw_scores, "score double, label double").toPandas()  # bounded by most_rows
    fitted.steps, fitted.levels = isotonic(pairs["score"].to_numpy(), pairs["label"].to_numpy())
    return fitted


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a whole text from 0 to 1, higher for likelier good. NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(model.score(np.stack([statistics(text or "") for text in part])) if len(part) else [], dtype=float)

    return score(text.cast("string"))
