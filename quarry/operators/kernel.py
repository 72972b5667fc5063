"""Support-vector regression with a radial kernel on tables of any size.

The kernel is approximated by random cosine features, so a model is a vector of
fixed length instead of a weight for every pair of rows.  The loss is the
epsilon-insensitive one: errors up to epsilon are free, larger ones cost their
excess.  It is minimized by reweighted least squares, which replaces the loss
by parabolas that touch it from above; each round is one pass in which tasks
add up the normal equations of all candidates and folds at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 100  # random features
ROUNDS = 12
NEAREST = 1e-3  # errors closer than this to the edge of the free zone weigh no more


@dataclass(frozen=True)
class Candidate:
    """Cost of an error, width of the free zone and reach of the kernel exp(-gamma |x - y|^2)."""

    cost: float
    epsilon: float
    gamma: float


def cosine_features(x: np.ndarray, gamma: float, seed: int, width: int = WIDTH) -> np.ndarray:
    """Columns whose inner products approximate the radial kernel, and a last column of ones."""
    rng = np.random.default_rng(seed)
    direction, shift = rng.normal(size=(x.shape[1], width)), rng.uniform(0, 2 * np.pi, width)
    waves = np.cos(np.sqrt(2 * gamma) * (x @ direction) + shift) * np.sqrt(2 / width)
    return np.column_stack([waves, np.ones(len(x))])


@dataclass(frozen=True)
class KernelModel:
    candidate: Candidate
    weights: np.ndarray
    seed: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        return cosine_features(x, self.candidate.gamma, self.seed) @ self.weights

    def column(self, features: Column) -> Column:
        @F.pandas_udf("double")
        def prediction(batch: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.vstack(batch)) if len(batch) else [], dtype="float64")

        return prediction(features)


def normal_equations(z: np.ndarray, y: np.ndarray, weights: np.ndarray, c: Candidate) -> np.ndarray:
    """Matrix and right side of the least squares that touches the loss at ``weights``."""
    error = y - z @ weights
    above = 0.5 / np.maximum(np.abs(error - c.epsilon), NEAREST)
    below = 0.5 / np.maximum(np.abs(error + c.epsilon), NEAREST)
    both = (above + below)[:, None] * z
    return c.cost * np.column_stack([z.T @ both, z.T @ ((above + below) * y - c.epsilon * (above - below))])


def fit_kernel_regression(train: DataFrame, candidates: Sequence[Candidate], folds: int = 3,
                          seed: int = 42) -> tuple[KernelModel, list[float]]:
    """The candidate with the highest mean R² over the folds, fitted on all rows.

    ``train`` has ``features`` (array of doubles), ``label`` and ``fold``; both
    numbers are best standardized.  Returns the model and each candidate's R².
    """
    rows = train.select("features", "label", "fold")
    fits = [(c, fold) for c in candidates for fold in (*range(folds), None)]
    weights = [np.zeros(WIDTH + 1) for _ in fits]
    penalty = np.diag([*np.ones(WIDTH), 1e-9])

    def maps(batch: pd.DataFrame) -> tuple[dict[float, np.ndarray], np.ndarray, np.ndarray]:
        x = np.vstack(batch["features"])
        return ({g: cosine_features(x, g, seed) for g in {c.gamma for c in candidates}},
                batch["label"].to_numpy(), batch["fold"].to_numpy())

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(fits), WIDTH + 1, WIDTH + 2))
        for batch in batches:
            if len(batch):
                z, y, fold = maps(batch)
                for i, (c, left_out) in enumerate(fits):
                    use = fold != left_out if left_out is not None else slice(None)
                    total[i] += normal_equations(z[c.gamma][use], y[use], weights[i], c)
        yield pd.DataFrame({"fit": range(len(fits)), "sums": [t.ravel() for t in total]})

    def left_out_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                z, y, fold = maps(batch)
                for i, (c, left_out) in enumerate(fits):
                    own = fold == left_out
                    error = y[own] - z[c.gamma][own] @ weights[i]
                    yield pd.DataFrame({"fit": [i], "n": [float(own.sum())], "y": [y[own].sum()],
                                        "yy": [(y[own] ** 2).sum()], "sse": [(error ** 2).sum()]})

    for _ in range(ROUNDS):
        sums = (rows.mapInPandas(add_up, "fit int, sums array<double>").groupBy("fit")
                .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect())
        before = weights
        weights = list(weights)
        for row in sums:  # one for each candidate and fold
            total = np.array(row["sums"]).reshape(WIDTH + 1, WIDTH + 2)
            weights[row["fit"]] = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
        if all(np.linalg.norm(a - b) <= 0.01 * np.linalg.norm(a) for a, b in zip(weights, before)):
            break
    scores: dict[int, float] = {}
    for r in (rows.mapInPandas(left_out_errors, "fit int, n double, y double, yy double, sse double")
              .groupBy("fit").agg(*[F.sum(c).alias(c) for c in ("n", "y", "yy", "sse")]).collect()):
        spread = r["yy"] - r["y"] ** 2 / r["n"] if r["n"] else 0.0
        scores[r["fit"]] = 1 - r["sse"] / spread if spread > 0 else 0.0
    mean = [float(np.mean([scores.get(i, 0.0) for i, (c, fold) in enumerate(fits) if c is one and fold is not None]))
            for one in candidates]
    best = candidates[int(np.argmax(mean))]
    chosen = next(i for i, (c, fold) in enumerate(fits) if c is best and fold is None)
    return KernelModel(best, weights[chosen], seed), mean
