"""Text quality by Bradley-Terry pairwise ranking.

A text's score is a weighted sum of its features. The weights make a text of
label 1 score above one of label 0: they minimise the logistic loss of feature
differences over all pairs of a text of label 1 and one of label 0. A score quantile
is the threshold.

The pairs are never listed. Texts are grouped by label and narrow steps of their score,
and the loss of all pairs between two groups follows from sums over each group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-3
# Score steps: 1/64 wide near zero, and from there on a 64th of the score.
STEPS = 64

# Characters counted per character of text, on a square-root scale.
COUNTED = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "exclaims": "!", "symbols": "#*$%&<>@^~=_\\",
    "bars": "|", "stops": ".?", "commas": ",;:", "spaces": " ", "breaks": "\n\r",
}
N_FEATURES = len(COUNTED) + 3


def with_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``features`` (array of double); NULL texts count as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    shares = [F.sqrt((F.length(text) - F.length(F.translate(text, c, ""))) / chars) for c in COUNTED.values()]
    words = F.split(F.lower(text), r"\s+")
    distinct = F.size(F.array_distinct(words)) / F.size(words)
    length = F.log1p(F.length(text).cast("double")) / 10
    # Distinct words thin out with length in any text, so their share also counts times the length.
    return docs.withColumn("features", F.array(*shares, distinct, distinct * length, length))


def _moments(rows: DataFrame, weights: np.ndarray, spread: np.ndarray) -> dict[int, np.ndarray]:
    """Per label, one matrix for each step of the score: the sum of [1, x] times its transpose over the texts there.

    ``x`` are the features in units of ``spread``. The number of steps does not grow with the number of texts.
    """
    size = len(weights) + 1
    upper = np.triu_indices(size)

    def add_up(batches):
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["features"]) / spread
            steps = np.round(np.arcsinh(x @ weights) * STEPS).astype(int)
            groups, group = np.unique(np.column_stack([batch["label"], steps]), axis=0, return_inverse=True)
            x = np.column_stack([np.ones(len(x)), x])
            sums = np.zeros((len(groups), len(upper[0])))
            np.add.at(sums, group.reshape(-1), x[:, upper[0]] * x[:, upper[1]])
            yield pd.DataFrame({"label": groups[:, 0], "step": groups[:, 1], "sums": list(sums)})

    found = (rows.mapInPandas(add_up, "label int, step long, sums array<double>").groupBy("label", "step")
             .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(upper[0]))]).alias("sums")).collect())
    moments = {}
    for label in {r.label for r in found}:
        sums = np.array([r.sums for r in found if r.label == label])
        moments[label] = np.zeros((len(sums), size, size))
        moments[label][:, upper[0], upper[1]] = moments[label][:, upper[1], upper[0]] = sums
    return moments


def _newton_step(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Change of the weights that lowers the mean loss over all pairs of a good and a bad text."""
    (n, x, xx), (m, y, yy) = [(s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in (good, bad)]
    p = 1 / (1 + np.exp(np.clip((x @ w / n)[:, None] - y @ w / m, -30, 30)))
    q = p * (1 - p)
    pairs, mixed = n.sum() * m.sum(), x.T @ q @ y
    slope = (n @ p @ y - p @ m @ x) / pairs + RIDGE * w
    bend = (np.tensordot(q @ m, xx, 1) + np.tensordot(n @ q, yy, 1) - mixed - mixed.T) / pairs + RIDGE * np.eye(len(w))
    return -np.linalg.solve(bend, slope)


def _total(weights: Sequence[float]) -> Column:
    return sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _quantile(values: DataFrame, count: int, share: float) -> float:
    """Exact quantile of the ``count`` numbers in column ``value``, between two neighbours in proportion; the sort is distributed."""
    place = (count - 1) * share
    low = int(place)
    near = (values.orderBy("value").rdd.zipWithIndex().filter(lambda r: low <= r[1] <= low + 1)
            .map(lambda r: r[0][0]).collect())
    return min(near) + (max(near) - min(near)) * (place - low)


def fit(labelled: DataFrame, label_column: str, id_column: str | None = None) -> dict:
    """Learn weights from all rows with features and a 0/1 label; rows without a label are skipped.

    With one label alone, every text scores that label, and without labelled rows one half.
    Rows need no id; ``id_column`` is accepted for callers that name one.
    """
    rows = (labelled.where(F.col(label_column).isin(0, 1))
            .select("features", F.col(label_column).cast("int").alias("label")).persist())
    try:
        w = np.zeros(N_FEATURES)
        moments = _moments(rows, w, np.ones(N_FEATURES))
        if len(moments) < 2:
            return {"weights": None, "threshold": 0.0, "constant": float(*moments) if moments else 0.5}
        count, bad = (int(sum(moments[label][:, 0, 0].sum() for label in labels)) for labels in ((0, 1), (0,)))
        mean = sum(m.sum(0) for m in moments.values()) / count
        spread = np.sqrt(np.maximum(np.diag(mean)[1:] - mean[0, 1:] ** 2, 0)) + 1e-6
        for _ in range(30):  # the loss is convex
            moments = _moments(rows, w, spread)
            change = _newton_step(moments[1], moments[0], w)
            w = w + change
            if np.abs(change).max() < 1e-3:
                break
        weights = (w / spread).tolist()
        return {"weights": weights, "threshold": _quantile(rows.select(_total(weights).alias("value")), count, bad / count), "constant": 0.5}
    finally:
        rows.unpersist()


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Replace ``features`` by ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""
    if model["weights"] is None:
        value = F.lit(model["constant"])
    else:
        value = 1 / (1 + F.exp(model["threshold"] - _total(model["weights"])))
    return docs.withColumn("score", value).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("features")
