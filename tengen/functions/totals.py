"""The seven partial aggregates ("totals") used to derive every length statistic and win share.

Totals of disjoint sets of games are mergeable. Games are therefore aggregated once, at the finest grain needed,
and those few rows are rolled up into daily and per-dataset statistics, baselines and running forecasts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tengen.functions.arithmetic import fraction, integer_divide

LENGTH_LABELS = ("count", "max", "mean", "min")
COLOURS = ("black", "white")
OUTCOMES = (*COLOURS, "none")
LABELS = (*LENGTH_LABELS, *OUTCOMES)

_MERGE_FUNCTIONS = {
    "n_games": F.sum,
    "length_sum": F.sum,
    "length_max": F.max,
    "length_min": F.min,
    "n_black": F.sum,
    "n_white": F.sum,
    "n_none": F.sum,
}
TOTAL_COLUMNS = tuple(_MERGE_FUNCTIONS)


def outcome(winner: Column) -> Column:
    """Return the winner if it is exactly ``black`` or ``white``. Map all other values, including null, to ``none``."""
    return when(winner.isin(*COLOURS), winner).otherwise("none")


def game_totals() -> list[Column]:
    """Return aggregate expressions that compute totals from ``game_length`` and ``winner``."""
    game_outcome = outcome(col("winner"))
    return [
        count("*").alias("n_games"),
        F.sum("game_length").alias("length_sum"),
        F.max("game_length").alias("length_max"),
        F.min("game_length").alias("length_min"),
        *(count_if(game_outcome == name).alias(f"n_{name}") for name in OUTCOMES),
    ]


def weighted_totals(count_col: str) -> list[Column]:
    """Return the ``game_totals`` aggregates with each row weighted by its positive game count in ``count_col``."""
    game_outcome = outcome(col("winner"))
    return [
        F.sum(count_col).alias("n_games"),
        F.sum(col(count_col) * col("game_length")).alias("length_sum"),
        F.max("game_length").alias("length_max"),
        F.min("game_length").alias("length_min"),
        *(
            F.sum(when(game_outcome == name, col(count_col)).otherwise(0)).alias(
                f"n_{name}"
            )
            for name in OUTCOMES
        ),
    ]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that merge multiple rows of totals into one."""
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]


@dataclass(frozen=True)
class Totals:
    """Accessor for a set of total columns. The prefix distinguishes sets in the same row, e.g. hourly and overall."""

    prefix: str = ""

    def __getitem__(self, name: str) -> Column:
        return col(self.prefix + name)

    def pooled_over(self, window: WindowSpec) -> dict[str, Column]:
        """Return a ``withColumns`` mapping that computes this set by merging the unprefixed totals over a window."""
        return {
            self.prefix + name: merge_fn(name).over(window)
            for name, merge_fn in _MERGE_FUNCTIONS.items()
        }

    def mean(self) -> Column:
        """Return the mean game length as published, truncated toward zero."""
        return integer_divide(self["length_sum"], self["n_games"])

    def exact_mean(self) -> Column:
        """Return the unrounded mean game length."""
        return self["length_sum"] / self["n_games"]

    def share(self, name: str) -> Column:
        """Return the fraction of games with the given outcome, as a 32-bit float."""
        return fraction(self[f"n_{name}"], self["n_games"])

    def shares(self, alias_template: str = "{}_share") -> list[Column]:
        """Return all three outcome shares, aliased by formatting ``alias_template`` with each outcome."""
        return [
            self.share(name).alias(alias_template.format(name)) for name in OUTCOMES
        ]

    def figure(self, label: str) -> Column:
        """Return the published metric for one of ``LABELS``: a bigint for lengths, a float for outcomes."""
        if label in OUTCOMES:
            return self.share(label)
        if label == "mean":
            return self.mean()
        return self["n_games" if label == "count" else f"length_{label}"].cast("long")


OWN_TOTALS = Totals()
OVERALL_TOTALS = Totals("overall_")
RUNNING_TOTALS = Totals("running_")
