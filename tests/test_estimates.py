"""Test that estimates stay within their error bounds and model fits match row-by-row reference implementations."""

import math
import statistics
from datetime import timedelta

import numpy as np

from tengen.operators import sampling
from tengen.plans import feed_health, hourly, players, streams
from tengen.plans import statistics as plans
from tests import build
from tests.brute_force import group_by, load_non_null_deliveries, hour_of
from tests.compare import assert_rows_equal, rows


def group_by_dataset(games):
    return group_by(games, lambda game: game["dataset"])


def assert_rank_within(estimate, values, quantile, rank_error):
    assert min(values) <= estimate <= max(values)
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )


def test_sample_estimates(spark, data_dir):
    games_by_dataset = group_by_dataset(
        load_non_null_deliveries(data_dir, "dataset", "game_length")
    )
    result = rows(plans.estimate_stats_from_sample(spark, data_dir))
    assert_rows_equal(plans.estimate_stats_from_sample(spark, data_dir), result)
    assert {row[0] for row in result} == games_by_dataset.keys()
    for dataset, n_games, n_sampled, mean, error, *win_rates in result:
        games = games_by_dataset[dataset]
        assert n_games == len(games)
        assert abs(n_sampled - n_games / 100) <= 5 + math.sqrt(n_games) / 2
        assert (error is None) == (n_sampled < 2)
        if not n_sampled:
            assert [mean, *win_rates] == [None] * 3
            continue
        lengths = [game["game_length"] for game in games]
        assert abs(mean - statistics.mean(lengths)) <= 6 * statistics.pstdev(
            lengths
        ) / math.sqrt(n_sampled)
        for colour, win_rate in zip(("black", "white"), win_rates):
            assert abs(
                win_rate - statistics.mean(game["winner"] == colour for game in games)
            ) <= 3 / math.sqrt(n_sampled)


def test_sample_is_independent_of_partitioning_and_row_order(spark, awkward_dir):
    games = build.load(awkward_dir, "games")
    dfs = build.make_dataframe(spark, "games", games).coalesce(1), build.make_dataframe(
        spark, "games", games[::-1]
    ).repartition(7)
    assert_rows_equal(*(sampling.estimate_stats(df, 0.2) for df in dfs))


def test_duplicate_deliveries_are_sampled_independently(spark):
    duplicates_df = build.make_dataframe(
        spark, "games", [build.make_delivery()] * 10_000
    )
    estimate = sampling.estimate_stats(duplicates_df).first()
    assert estimate.n_games == 10_000 and 50 < estimate.n_sampled < 150


def test_distinct_players(spark, data_dir):
    result = {
        row[:2]: row[2:]
        for row in rows(players.approx_distinct_players(spark, data_dir))
    }
    for dataset, games in group_by_dataset(
        load_non_null_deliveries(data_dir, "dataset", "event_time")
    ).items():
        cumulative_players = set()
        for day, daily_games in sorted(
            group_by(games, lambda game: game["event_time"].date()).items()
        ):
            daily_players = {
                game[column]
                for game in daily_games
                for column in ("black_player", "white_player")
            } - {None}
            cumulative_players |= daily_players
            n_games, *estimates = result.pop((dataset, day))
            assert n_games == len(daily_games)
            for estimate, exact_count in zip(
                estimates, (len(daily_players), len(cumulative_players))
            ):
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert not result


def test_delay_quantiles(spark, data_dir):
    result = {
        row[:2]: row[2:]
        for row in rows(feed_health.approx_delay_quantiles(spark, data_dir))
    }
    for dataset, games in group_by_dataset(
        load_non_null_deliveries(data_dir, "dataset", "event_time")
    ).items():
        delays = [
            int((game["arrival_time"] - game["event_time"]) / timedelta(milliseconds=1))
            for game in games
        ]
        for percentile in (50, 90, 95, 99):
            n_games, estimate = result.pop((dataset, percentile))
            assert n_games == len(delays)
            assert_rank_within(estimate, delays, percentile / 100, 0.002)
    assert not result


def test_hourly_length_quantiles(spark, data_dir):
    games = load_non_null_deliveries(data_dir, "dataset", "game_length", "event_time")
    on_time_games = [
        game
        for game in games
        if game["arrival_time"] < hour_of(game) + timedelta(seconds=3660)
    ]
    games_by_window = group_by(
        on_time_games, lambda game: (game["dataset"], hour_of(game))
    )
    for dataset, hour, n_games, median, p90 in rows(
        streams.stream_approx_length_quantiles(spark, data_dir)
    ):
        lengths = [game["game_length"] for game in games_by_window.pop((dataset, hour))]
        assert n_games == len(lengths)
        assert_rank_within(median, lengths, 0.5, 0.01)
        assert_rank_within(p90, lengths, 0.9, 0.01)
    assert not games_by_window


def test_length_mixture(spark, data_dir):
    expected = []
    for dataset, games in group_by_dataset(
        load_non_null_deliveries(data_dir, "dataset", "game_length")
    ).items():
        lengths = np.array(
            [game["game_length"] for game in games if 1 <= game["game_length"] <= 400]
        )
        if len(lengths) < 100:
            continue
        initial_sd = max(1, lengths.std())
        components = [
            (0.5, lengths.mean() + sign * initial_sd, initial_sd) for sign in (-1, 1)
        ]
        for _ in range(50):
            densities = [
                weight / sd * np.exp(-(((lengths - mean) / sd) ** 2) / 2)
                for weight, mean, sd in components
            ]
            components = []
            for posterior in densities / sum(densities):
                mean = np.average(lengths, weights=posterior)
                components.append(
                    (
                        posterior.mean(),
                        mean,
                        max(
                            1,
                            np.average((lengths - mean) ** 2, weights=posterior) ** 0.5,
                        ),
                    )
                )
        expected += [
            (dataset, name, *map(float, component))
            for name, component in zip(("short", "long"), components)
        ]
    assert expected
    assert_rows_equal(plans.length_mixture(spark, data_dir), expected)


def test_smoothed_forecasts(spark, data_dir):
    expected = []
    for dataset, games in group_by_dataset(
        load_non_null_deliveries(data_dir, "dataset", "game_length", "event_time")
    ).items():
        hourly_groups = sorted(group_by(games, hour_of).items())
        series = [
            statistics.fmean(game["game_length"] for game in hourly_games)
            for _, hourly_games in hourly_groups
        ]
        for alpha_percent in (5, 10, 20, 40, 80):
            level, squared_errors = series[0], []
            for value in series[1:]:
                squared_errors.append((value - level) ** 2)
                level += (value - level) * alpha_percent / 100
            rmse = statistics.fmean(squared_errors) ** 0.5 if squared_errors else None
            expected.append((dataset, alpha_percent, len(series), rmse, level))
    assert_rows_equal(hourly.smoothed_length_forecast(spark, data_dir), expected)
