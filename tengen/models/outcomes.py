"""Prediction of a game's winner and length from pre-game features.

Both models are additive: the score sums one effect per factor, such as the dataset, black's rank advantage and
each player. Factors are fitted sequentially to the residuals of the previous ones, with one aggregation each.
Effects based on few games are shrunk toward zero, and unseen or null values have zero effect.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from tengen.functions.ranks import rank_level
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import COLOURS
from tengen.operators.deliveries import get_latest_versions
from tengen.operators.joins import Lookup
from tengen.sources.scratch import save

_PREGAME_COLUMNS = (
    "dataset",
    "black_player",
    "white_player",
    "black_rank",
    "white_rank",
    "handicap",
    "komi",
)
_MAX_ADVANTAGE = 9
_MAX_LOG_ODDS = 10.0


@dataclass(frozen=True)
class _Factor:
    """Signed columns that share one effects table. ``shrinkage`` is the L2 penalty: the sample weight that halves an effect."""

    signs: Mapping[str, int]
    shrinkage: float


def _clip(value: Column, limit: float) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _with_features(
    games_df: DataFrame, target: Column, test_start: datetime
) -> DataFrame:
    rank_diff = rank_level(col("black_rank")) - rank_level(col("white_rank"))
    return games_df.withColumn(
        "advantage", rank_diff + zeroifnull("handicap").cast("long")
    ).select(
        "file_name",
        "dataset",
        "black_player",
        "white_player",
        _clip(col("advantage"), _MAX_ADVANTAGE).alias("advantage"),
        when(zeroifnull("handicap") == 0, col("komi").try_cast("int")).alias(
            "even_komi"
        ),
        target.cast("double").alias("target"),
        (col("event_time") >= test_start).alias("is_test"),
    )


def _fit_and_score(
    examples_df: DataFrame,
    factors: Sequence[_Factor],
    start: Callable[[Column], Column],
    link: Callable[[Column], tuple[Column, Column]],
) -> DataFrame:
    """Fit the factors on the training rows and return the test rows with a ``score`` column.

    ``start`` aggregates the training targets into the intercept. ``link`` is the inverse link function: it maps a
    score to the expected target and its derivative. Each effect is estimated with one penalised Newton step.
    """
    examples = save(
        examples_df, "examples", start=start(when(~col("is_test"), col("target")))
    )
    scored_df = examples.rows.withColumn("score", lit(examples.measured["start"]))
    prediction, derivative = link(col("score"))
    for factor in factors:
        factor_values = unpivot_rows(
            ["value", "sign"],
            ((col(column), sign) for column, sign in factor.signs.items()),
        )
        effect = F.sum(col("sign") * (col("target") - prediction)) / (
            F.sum(derivative) + factor.shrinkage
        )
        effects = save(
            scored_df.filter(~col("is_test"))
            .select("target", "score", factor_values)
            .groupBy("value")
            .agg(effect.alias("effect")),
            "effects",
        )
        lookup = Lookup(examples.rows, *factor.signs)
        for column, sign in factor.signs.items():
            scored_df = lookup.fetch(
                scored_df, column, effects, "value", effect="effect"
            )
            scored_df = scored_df.withColumn(
                "score", col("score") + sign * zeroifnull("effect")
            ).drop("effect")
    return scored_df.filter("is_test")


def _logistic(score: Column) -> tuple[Column, Column]:
    probability = 1 / (1 + exp(-_clip(score, _MAX_LOG_ODDS)))
    return probability, probability * (1 - probability)


def predict_winners(deliveries_df: DataFrame, test_start: datetime) -> DataFrame:
    """Train on decided games before ``test_start``; return the actual winner and black's win probability for the rest."""
    games_df = get_latest_versions(
        deliveries_df, *_PREGAME_COLUMNS, "winner", "event_time"
    )
    decided_df = games_df.filter(
        col("event_time").isNotNull() & col("winner").isin(*COLOURS)
    )
    factors = [
        _Factor({"advantage": 1}, shrinkage=2),
        _Factor({"even_komi": 1}, shrinkage=50),
        _Factor({"black_player": 1, "white_player": -1}, shrinkage=8),
    ]
    scored_df = _fit_and_score(
        _with_features(decided_df, col("winner") == "black", test_start),
        factors,
        start=lambda black_won: log(
            (count_if(black_won == 1) + 1) / (count_if(black_won == 0) + 1)
        ),
        link=_logistic,
    )
    winner = when(col("target") == 1, "black").otherwise("white")
    return scored_df.select(
        "file_name", winner.alias("winner"), _logistic(col("score"))[0].alias("p_black")
    )


def predict_lengths(deliveries_df: DataFrame, test_start: datetime) -> DataFrame:
    """Train on games before ``test_start``; return the actual and predicted length for the rest."""
    games_df = get_latest_versions(
        deliveries_df, *_PREGAME_COLUMNS, "game_length", "event_time"
    )
    valid_df = games_df.filter(
        col("dataset").isNotNull()
        & col("event_time").isNotNull()
        & (col("game_length") >= 0)
    )
    factors = [
        _Factor({"dataset": 1}, shrinkage=1),
        _Factor({"advantage": 1}, shrinkage=5),
        _Factor({"black_player": 1, "white_player": 1}, shrinkage=40),
    ]
    scored_df = _fit_and_score(
        _with_features(valid_df, col("game_length"), test_start),
        factors,
        start=lambda length: zeroifnull(avg(length)),
        link=lambda score: (score, lit(1)),
    )
    predicted_length = greatest("score", lit(0.0))
    return scored_df.select(
        "file_name",
        col("target").cast("int").alias("game_length"),
        predicted_length.alias("predicted_length"),
    )
