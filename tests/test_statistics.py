"""Tests for statistics and their text output, using values that can be verified by hand."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tengen.functions.lines import format_share
from tengen.operators import comparison, forecast, reports, statistics
from tengen.plans import hourly, main_jobs
from tengen.sources.baselines import write_baselines
from tengen.sources.store import Store
from tengen.streaming.runs import StreamRun
from tests import build
from tests.brute_force import group_by, load_non_null_deliveries, hour_of
from tests.build import at, make_delivery
from tests.compare import assert_rows_equal, rows


@pytest.fixture(scope="module")
def eight_games(spark):
    games = [
        ("KGS", 100, "black", at(0, 10)),
        ("KGS", 201, "white", at(0, 30)),
        ("KGS", 300, "white", at(0, 59, 59)),
        ("KGS", 0, "none", at(1)),
        ("KGS", 50, "black", at(3, 15)),
        ("GoGoD", 210, "black", at(0, 20)),
        ("GoGoD", 215, "white", at(0, 40)),
        ("GoGoD", 180, "black", at(1, 5)),
    ]
    return build.make_dataframe(
        spark,
        "games",
        [
            make_delivery(length, time, dataset=dataset, winner=winner)
            for dataset, length, winner, time in games
        ],
    )


def test_length_stats_are_sorted_and_means_truncated(eight_games):
    stats = {"GoGoD": (3, 215, 201, 180), "KGS": (5, 300, 130, 0)}
    labels = ("count", "max", "mean", "min")
    expected = [
        (dataset, *pair)
        for dataset, values in stats.items()
        for pair in zip(labels, values)
    ]
    assert rows(statistics.length_stats(eight_games)) == expected


def test_overall_shares_omit_unobserved_outcomes(eight_games):
    assert rows(
        statistics.winner_shares(eight_games).filter("dataset = 'GoGoD'").drop("share")
    ) == [
        ("GoGoD", "black", 2, 3),
        ("GoGoD", "white", 1, 3),
    ]
    assert (
        comparison.compare_with_overall(statistics.hourly_totals(eight_games)).count()
        == 5 * 7 - 2
    )


def test_forecasts_weight_hours_by_game_count(eight_games):
    forecasts_df = forecast.compute_running_forecasts(
        statistics.hourly_totals(eight_games)
    ).filter("dataset = 'KGS'")
    assert_rows_equal(
        forecasts_df.select(
            "forecast_for",
            "observed_mean",
            "predicted_mean",
            "observed_none",
            "predicted_none",
        ),
        [
            (at(1), 200, 200, 0.0, 0.0),
            (at(2), 0, 150, 1.0, 0.25),
            (at(4), 50, 130, 0.0, 0.2),
        ],
        tolerance=1e-7,
    )


def make_games_with_stats(dataset, longest, shortest, mean, hour=0, **outcome_counts):
    """Build games with the given statistics. The exact mean is just below ``mean + 1`` to catch unintended rounding."""
    winners = [winner for winner, count in outcome_counts.items() for _ in range(count)]
    base_length, remainder = divmod(
        (mean + 1) * len(winners) - 1 - longest - shortest, len(winners) - 2
    )
    lengths = [
        longest,
        shortest,
        *(base_length + (index < remainder) for index in range(len(winners) - 2)),
    ]
    return [
        make_delivery(length, at(hour), dataset=dataset, winner=winner)
        for length, winner in zip(lengths, winners)
    ]


def test_baseline_text_output(spark, out):
    games = make_games_with_stats("KGS", 355, 12, 199, black=101, white=139, none=3)
    games += make_games_with_stats("GoGoD", 355, 50, 205, black=95, white=94, none=4)
    totals_df = statistics.dataset_totals(build.make_dataframe(spark, "games", games))
    with Store(spark, out).commit() as commit:
        write_baselines(commit, statistics.to_baseline_stats(totals_df))

    expected = {
        "length": """(GoGoD,count,193) (GoGoD,max,355) (GoGoD,mean,205) (GoGoD,min,50)
                     (KGS,count,243) (KGS,max,355) (KGS,mean,199) (KGS,min,12)""",
        "winner": """(GoGoD,black,0.49222797) (GoGoD,none,0.020725388) (GoGoD,white,0.48704663)
                     (KGS,black,0.41563785) (KGS,none,0.012345679) (KGS,white,0.5720165)""",
    }
    for kind, text in expected.items():
        (file,) = Path(commit.path(kind)).glob("part-*")
        assert file.read_text().splitlines() == text.split()


def test_hourly_text_output(spark, tmp_path, out):
    # One row per hour: dataset, max/min/mean game length, black/white/undecided counts, and their shares.
    hourly_stats = [
        ("GoGoD", 336, 59, 200, (29, 25, 5), "0.4915254 0.42372882 0.084745765"),
        ("GoGoD", 344, 81, 200, (34, 25, 0), "0.5762712 0.42372882 0.0"),
        ("GoGoD", 357, 111, 213, (32, 25, 3), "0.53333336 0.41666666 0.05"),
        ("GoGoD", 265, 128, 209, (10, 5, 0), "0.6666667 0.33333334 0.0"),
        ("KGS", 329, 32, 202, (23, 35, 0), "0.39655173 0.6034483 0.0"),
        ("KGS", 381, 15, 189, (24, 33, 1), "0.41379312 0.5689655 0.01724138"),
        ("KGS", 317, 0, 185, (19, 35, 0), "0.35185185 0.6481481 0.0"),
        ("KGS", 335, 25, 192, (16, 33, 0), "0.3265306 0.67346936 0.0"),
        ("KGS", 337, 78, 196, (5, 19, 0), "0.20833333 0.7916667 0.0"),
    ]
    games, expected = [], {"length": [], "winner": []}
    for hour, (dataset, longest, shortest, mean, wins, shares) in enumerate(
        hourly_stats
    ):
        outcome_counts = dict(zip(("black", "white", "none"), wins))
        games += make_games_with_stats(
            dataset, longest, shortest, mean, hour, **outcome_counts
        )
        length_stats = {
            "count": sum(wins),
            "max": longest,
            "min": shortest,
            "mean": mean,
        }
        expected["length"] += [
            f"({dataset},{label},{value})" for label, value in length_stats.items()
        ]
        expected["winner"] += [
            f"({dataset},{label},{share})"
            for label, share in zip(outcome_counts, shares.split())
        ]

    main_jobs.online_analysis(
        spark, build.write_tables(tmp_path / "tables", games=games), out
    )
    for kind, lines in expected.items():
        assert_rows_equal(StreamRun(spark, out).store.read_all_lines(kind), zip(lines))


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**31), 2**31 - 1),
            st.integers(0, 400),
            st.sampled_from(["black", "white", "", None]),
        ),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_hourly_rollup_matches_overall_totals_for_any_partitioning(
    spark, game_specs, n_partitions
):
    games = [
        make_delivery(length, at(minutes=minute), winner=winner)
        for length, minute, winner in game_specs
    ]
    games_df = build.make_dataframe(spark, "games", games)
    totals_df = statistics.dataset_totals(games_df)
    overall = {
        label: share if value is None else value
        for _, label, value, share in rows(statistics.unpivot_stats(totals_df))
    }
    hourly_df = statistics.hourly_totals(games_df.repartition(n_partitions))
    last_forecast = (
        forecast.compute_running_forecasts(hourly_df)
        .orderBy("window_start")
        .collect()[-1]
    )

    assert_rows_equal(statistics.roll_up_totals(hourly_df), totals_df)
    assert (
        overall["min"]
        <= overall["mean"]
        == last_forecast.predicted_mean
        <= overall["max"]
    )
    shares = [last_forecast[f"predicted_{name}"] for name in ("black", "white", "none")]
    assert shares == [overall[name] for name in ("black", "white", "none")]
    assert sum(shares) == pytest.approx(1)


def test_winner_comparison_line_format(spark):
    games = make_games_with_stats("KGS", 329, 32, 202, black=23, white=35)
    games += make_games_with_stats(
        "KGS", 355, 12, 199, hour=1, black=78, white=104, none=3
    )
    report_df = reports.build_winner_report(
        statistics.hourly_totals(build.make_dataframe(spark, "games", games))
    )
    line = "stream-1h-stat: (KGS,black,0.39655173)   , batch-stat: (KGS,black,0.41563785), diff: 0.019086123"
    assert ("KGS", at(0), "black", "comparison", line) in rows(report_df)


def shortest(value: np.float32) -> str:
    if value == 0 or value >= np.float32(0.001):
        return np.format_float_positional(value, trim="0")
    return np.format_float_scientific(value, trim="0", exp_digits=1).upper()


def test_format_share_uses_shortest_representation(spark):
    random_shares = 10 ** np.random.default_rng(1).uniform(-13, 0, 5000)
    shares = np.float32(
        [
            0,
            0.001,
            0.00075,
            0.0005,
            *(0.5**power for power in range(45)),
            *random_shares,
        ]
    )
    shares_df = spark.createDataFrame(zip(shares.tolist()), "share float")
    assert [text for (text,) in rows(shares_df.select(format_share(col("share"))))] == [
        *map(shortest, shares)
    ]


def test_winner_report(spark, data_dir, out):
    expected = []
    timestamped_games = load_non_null_deliveries(
        data_dir, "dataset", "game_length", "event_time"
    )
    for dataset, games in group_by(
        timestamped_games, lambda game: game["dataset"]
    ).items():
        hourly_groups = sorted(group_by(games, hour_of).items())
        for winner in ("black", "white", "none"):
            wins = [
                sum(
                    winner
                    == (
                        game["winner"]
                        if game["winner"] in ("black", "white")
                        else "none"
                    )
                    for game in hour_games
                )
                for _, hour_games in hourly_groups
            ]
            overall, running_count = np.float32(sum(wins) / len(games)), 0
            for index, (hour, hour_games) in enumerate(hourly_groups):
                running_count += len(hour_games)
                hourly_share, running_share = np.float32(
                    [
                        wins[index] / len(hour_games),
                        sum(wins[: index + 1]) / running_count,
                    ]
                )
                hourly_text, overall_text, forecast_text = (
                    f"({dataset},{winner},{shortest(share)})"
                    for share in (hourly_share, overall, running_share)
                )
                line = f"Predicted win percentages for the next hour: {forecast_text}"
                expected.append((dataset, hour, winner, "forecast", line))
                if overall:
                    line = f"stream-1h-stat: {hourly_text:25}, batch-stat: {overall_text:20}, diff: {shortest(abs(hourly_share - overall))}"
                    expected.append((dataset, hour, winner, "comparison", line))
    assert_rows_equal(hourly.winner_report_lines(spark, data_dir, out), expected)
    assert_rows_equal(
        Store(spark, out).latest().read_lines("report"), [row[-1:] for row in expected]
    )
