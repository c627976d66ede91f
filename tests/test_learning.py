"""Test that models beat a naive baseline on held-out games, avoid label leakage, and detect injected patterns."""

import math
import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tengen.models import corpus
from tengen.models.regimes import detect_regimes
from tengen.plans import hourly
from tests import build
from tests.brute_force import load_non_null_deliveries, records
from tests.compare import assert_rows_equal, rows


def test_detects_persistent_shifts_and_ignores_transient_ones(spark):
    rng = random.Random(5)
    scenarios = {
        "steady": lambda hour: (200, 0.5),
        "longer": lambda hour: (200 if hour < 300 else 230, 0.5),
        "darker": lambda hour: (200, 0.4 if hour < 200 else 0.65),
        "one bad day": lambda hour: (120 if 250 <= hour < 274 else 200, 0.5),
    }
    games = []
    for dataset, scenario in scenarios.items():
        for hour in [*range(24 * 24)] * 15:
            mean_length, black_win_rate = scenario(hour)
            winner = "black" if rng.random() < black_win_rate else "white"
            games.append(
                build.make_delivery(
                    int(rng.gauss(mean_length, 50)),
                    build.at(hour),
                    dataset=dataset,
                    winner=winner,
                )
            )

    shifts_df = detect_regimes(build.make_dataframe(spark, "games", games)).filter(
        "regime_no > 1"
    )
    win_rate_shift, length_shift = sorted(
        rows(
            shifts_df.select("dataset", "measure", "starts_at", "shift").filter(
                "measure != 'white'"
            )
        )
    )
    assert (win_rate_shift[:2], length_shift[:2]) == (
        ("darker", "black"),
        ("longer", "length"),
    )
    assert abs(win_rate_shift[2] - build.at(200)) <= timedelta(
        hours=8
    ) and win_rate_shift[3] == pytest.approx(0.25, abs=0.04)
    assert abs(length_shift[2] - build.at(300)) <= timedelta(hours=8) and length_shift[
        3
    ] == pytest.approx(30, abs=4)


def test_regimes_cover_all_games(spark, data_dir):
    game_counts = Counter(
        game["dataset"]
        for game in load_non_null_deliveries(
            data_dir, "dataset", "game_length", "event_time"
        )
    )
    measures = ("length", "black", "white", "none")
    expected = [
        (dataset, measure, n_games)
        for dataset, n_games in game_counts.items()
        for measure in measures
    ]
    assert_rows_equal(
        hourly.detect_regime_changes(spark, data_dir)
        .groupBy("dataset", "measure")
        .sum("n_games"),
        expected,
    )
