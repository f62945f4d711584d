"""Gaussian mixtures by expectation maximisation, every iteration kept."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.session import cached

#: Added to every diagonal, so that a component of equal points keeps a density.
RIDGE = 1e-6
HISTORY_SCHEMA = "iteration int, component int, weight double, mean array<double>, covariance array<double>, log_lik double"


@dataclass
class Mixture:
    """Components by number, with their share of the points, mean and covariance."""

    numbers: list[int]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_parts(self, rows: np.ndarray) -> np.ndarray:
        """Logarithm of weight times density, a column for every component."""
        out = np.empty((len(rows), len(self.weights)))
        for i, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances)):
            root = np.linalg.cholesky(covariance)
            far = np.linalg.solve(root, (rows - mean).T)
            size = rows.shape[1] * np.log(2 * np.pi) + 2 * np.log(np.diag(root)).sum()
            out[:, i] = np.log(max(weight, 1e-300)) - ((far**2).sum(0) + size) / 2
        return out


def memberships(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the components for every row, and the logarithm of the summed densities."""
    top = logs.max(1, keepdims=True)
    shares = np.exp(logs - top)
    total = shares.sum(1, keepdims=True)
    return shares / total, (top + np.log(total))[:, 0]


def _moments(points: DataFrame, shares, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Weights, means and covariances under the memberships that ``shares(batch, rows)`` gives, and the mean log density.

    Each task sums its points' differences from ``around``, a center per component, so
    that no digits are lost; only sums leave it.
    """
    k, d = around.shape

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, 1 + d + d * d))
        logs = 0.0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.array(batch["features"].tolist())
            own, log = shares(batch, rows)
            logs += float(log.sum())
            for i in range(k):
                far = rows - around[i]
                total[i, 0] += own[:, i].sum()
                total[i, 1 : 1 + d] += own[:, i] @ far
                total[i, 1 + d :] += ((far * own[:, i, None]).T @ far).ravel()
        yield pd.DataFrame({"place": np.arange(k * total.shape[1] + 1), "value": np.append(total.ravel(), logs)})

    sums = points.mapInPandas(summed, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(k * (1 + d + d * d) + 1)
    for row in sums.collect():
        found[row["place"]] = row["value"]
    parts = found[:-1].reshape(k, -1)
    sizes = np.maximum(parts[:, :1], 1e-300)
    shift = parts[:, 1 : 1 + d] / sizes
    square = (parts[:, 1 + d :] / sizes).reshape(k, d, d) - shift[:, :, None] * shift[:, None, :]
    n = parts[:, 0].sum()
    return parts[:, 0] / n, around + shift, square + RIDGE * np.eye(d), found[-1] / n


@dataclass
class MixtureFit:
    """Snapshots of a fit and the mean log likelihood of the points under each."""

    history: list[Mixture]
    log_liks: list[float]

    def history_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            (t, number, float(weight), mean.tolist(), covariance.ravel().tolist(), float(log_lik))
            for t, (mixture, log_lik) in enumerate(zip(self.history, self.log_liks))
            for number, weight, mean, covariance in zip(mixture.numbers, mixture.weights, mixture.means, mixture.covariances)
        ]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)


def fit_mixture(assigned: DataFrame, centers: list[list[float]], least_gain: float = 1e-4, max_iter: int = 100) -> MixtureFit:
    """Fit from the clusters of ``assigned`` (features, cluster), a written table; empty clusters give no component.

    Ends after the first iteration that raises the mean log likelihood by at most
    ``least_gain``.  Every iteration is one pass, which finds the likelihood of one
    snapshot and the sums for the next.
    """
    numbers = sorted(r["cluster"] for r in assigned.select("cluster").distinct().collect())
    around = np.array([centers[i] for i in numbers])

    def hard(batch: pd.DataFrame, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (batch["cluster"].to_numpy()[:, None] == np.array(numbers)).astype(float), np.zeros(len(rows))

    with cached(assigned.select("features", "cluster")) as points:
        *first, _ = _moments(points, hard, around)
        history, log_liks = [Mixture(numbers, *first)], []
        while True:
            last = history[-1]
            *moved, log_lik = _moments(points, lambda _, rows: memberships(last.log_parts(rows)), last.means)
            log_liks.append(log_lik)
            if len(history) > max_iter or len(log_liks) > 1 and log_lik - log_liks[-2] <= least_gain:
                return MixtureFit(history, log_liks)
            history.append(Mixture(numbers, *moved))


def mixture_memberships(points: DataFrame, mixture: Mixture, id_col: str = "reading_id") -> DataFrame:
    """Probability of every component for every point: ``id_col, probabilities``, in the order of the components."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, _ = memberships(mixture.log_parts(np.array(batch["features"].tolist())))
                yield pd.DataFrame({id_col: batch[id_col], "probabilities": own.tolist()})

    kind = points.schema[id_col].dataType.simpleString()
    return points.select(id_col, "features").mapInPandas(scored, f"{id_col} {kind}, probabilities array<double>")
