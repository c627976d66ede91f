"""Gaussian mixture model of game length, with components for early resignations and full-length games."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tengen.operators.statistics import measured
from tengen.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_DEVIATION = 1.0


def _fit_gaussian_mixture(
    histogram: pd.DataFrame, min_games: int, n_iterations: int
) -> pd.DataFrame:
    lengths, counts = (
        histogram[[name]].to_numpy(float) for name in ("game_length", "count")
    )
    if counts.sum() < min_games:
        return pd.DataFrame()

    def compute_moments(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = (weights * lengths).sum(0) / weights.sum(0)
        return means, np.sqrt(
            (weights * (lengths - means) ** 2).sum(0) / weights.sum(0)
        ).clip(min=_MIN_DEVIATION)

    mean, stddev = compute_moments(counts)
    weight = np.array([0.5, 0.5])
    mean = mean + stddev * [-1, 1]
    for _ in range(n_iterations):
        log_density = np.log(weight / stddev) - ((lengths - mean) / stddev) ** 2 / 2
        expected_counts = counts * np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        weight = expected_counts.sum(0) / counts.sum()
        mean, stddev = compute_moments(expected_counts)
    components = pd.DataFrame(
        {
            "component": ["short", "long"],
            "weight": weight,
            "mean": mean,
            "stddev": stddev,
        }
    )
    return components.assign(dataset=histogram["dataset"].iloc[0])


def fit_length_mixture(
    games_df: DataFrame,
    max_length: int = 400,
    min_games: int = 100,
    n_iterations: int = 50,
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each dataset's game lengths from 1 to ``max_length``.

    Fitting uses expectation-maximisation. Games of equal length have identical responsibilities, so Spark builds a
    length histogram in one pass and all iterations run on at most ``max_length`` rows per dataset.
    """

    def fit_dataset(histogram: pd.DataFrame) -> pd.DataFrame:
        return _fit_gaussian_mixture(histogram, min_games, n_iterations)

    return (
        measured(games_df)
        .where(col("game_length").between(1, max_length))
        .groupBy("dataset", "game_length")
        .count()
        .groupBy("dataset")
        .applyInPandas(
            fit_dataset,
            "dataset string, component string, weight double, mean double, stddev double",
        )
    )
