"""Tests that queries handle empty and single-row input tables."""

import pytest

from tengen.plans.catalog import QUERIES
from tests import awkward, build

JOBS_WITHOUT_GAME_INPUT = {"read_saved_baselines", "baseline_staleness"}
JOBS_REJECTING_EMPTY_INPUT = {"run_all_jobs"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return build.write_tables(
        tmp_path_factory.mktemp("empty"), baseline_lines=awkward.baseline_lines()
    )


@pytest.fixture(scope="module")
def one_game_dir(tmp_path_factory):
    event_time = awkward.FIRST_HOUR.replace(day=12)
    return build.write_tables(
        tmp_path_factory.mktemp("one-game"),
        games=[build.make_win("ann", "bo", event_time)],
        sgf_files=[build.make_game_file("GoGoD/1.sgf", b"(;PB[ann])", event_time)],
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in JOBS_WITHOUT_GAME_INPUT | JOBS_REJECTING_EMPTY_INPUT
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("detect_regime_changes", 4),
        ("approx_frequent_sequences", 0),
        ("dataset_contrast", 0),
        ("player_strength", 2),
        ("player_pools", 2),
        ("win_chain_distance", 2),
    ],
)
def test_models_handle_single_game_input(spark, one_game_dir, name, n_rows):
    assert len(QUERIES[name](spark, one_game_dir).collect()) == n_rows
