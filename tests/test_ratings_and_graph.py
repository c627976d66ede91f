"""Test ratings, player pools and win chains against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tengen.models import pair_blocks, ratings
from tengen.operators import components, pools, win_chains
from tengen.plans import players as plans
from tengen.sources.scratch import save
from tests import build
from tests.brute_force import iter_decided_games, group_by, load_non_null_deliveries
from tests.compare import assert_rows_equal, rows


def assert_strengths_fit(result_df, outcomes):
    fitted = {player: stats for player, *stats in rows(result_df)}
    strength = {player: stats[2] for player, stats in fitted.items()}
    expected_wins = Counter(
        {player: 4 * value / (value + 1) for player, value in strength.items()}
    )
    game_counts, win_counts = Counter(), Counter()
    for winner, loser in outcomes:
        win_counts[winner] += 1
        for player in (winner, loser):
            game_counts[player] += 1
            expected_wins[player] += strength[player] / (
                strength[winner] + strength[loser]
            )
    assert fitted.keys() == game_counts.keys()
    for player, (n_games, n_wins, _) in fitted.items():
        assert (n_games, n_wins) == (game_counts[player], win_counts[player])
        assert expected_wins[player] == pytest.approx(n_wins + 2, rel=0.02)


def test_strengths_fit_observed_wins(spark, data_dir):
    outcomes = [(winner, loser) for winner, loser, _ in iter_decided_games(data_dir)]
    assert_strengths_fit(plans.player_strength(spark, data_dir), outcomes)


def test_strengths_converge_on_imbalanced_matchups(spark):
    outcomes = (
        [("a", "b")] * 3000
        + [("b", "c")] * 3000
        + [("x", "y")] * 900
        + [("y", "x")] * 100
    )
    games_df = build.make_dataframe(
        spark, "games", [build.make_win(*outcome) for outcome in outcomes]
    )
    assert_strengths_fit(ratings.strengths(games_df), outcomes)


def test_strengths_fit_when_high_degree_player_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(pair_blocks, "_BLOCK_SIDES", 200)
    rng = random.Random(1)
    names = [f"é{i}" for i in range(150)]
    outcomes = [rng.sample(names, 2) for _ in range(300)] + [
        rng.sample(["bot", name], 2) for name in names
    ]
    games_df = build.make_dataframe(
        spark, "games", [build.make_win(*outcome) for outcome in outcomes]
    )
    assert_strengths_fit(ratings.strengths(games_df), outcomes)


def test_strength_fit_iteration_does_not_shuffle_pairs(spark, as_if_large, monkeypatch):
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_bytes = []

    def save_and_record_shuffle(*args, **kwargs):
        table = save(*args, **kwargs)
        jvm_context.listenerBus().waitUntilEmpty()
        shuffle_bytes.append(
            jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()
        )
        return table

    monkeypatch.setattr(ratings, "save", save_and_record_shuffle)
    rng = random.Random(2)
    pairs = combinations(range(1, 301), 2)
    outcomes = [
        (f"p{a}", f"p{b}") if rng.random() < a / (a + b) else (f"p{b}", f"p{a}")
        for a, b in pairs
    ]
    games_df = build.make_dataframe(
        spark, "games", [build.make_win(*outcome) for outcome in outcomes]
    )
    assert_strengths_fit(ratings.strengths(games_df), outcomes)
    assert 0 < shuffle_bytes[-1] - shuffle_bytes[-2] < 2 * len(outcomes)


def test_daily_ratings(spark, data_dir):
    timestamped_games = [
        game for game in iter_decided_games(data_dir) if game[2]["event_time"]
    ]
    rating, expected = defaultdict(lambda: 1500.0), []
    for day, games in sorted(
        group_by(timestamped_games, lambda game: game[2]["event_time"].date()).items()
    ):
        residuals_by_player = defaultdict(list)
        for winner, loser, _ in games:
            for player, opponent, score in ((winner, loser, 1), (loser, winner, 0)):
                residuals_by_player[player].append(
                    score - 1 / (1 + 10 ** ((rating[opponent] - rating[player]) / 400))
                )
        for player, residuals in residuals_by_player.items():
            rating[player] += 32 * sum(residuals) * min(1, 10 / len(residuals))
            expected.append((player, day, len(residuals), rating[player]))
    assert_rows_equal(plans.player_daily_ratings(spark, data_dir), expected)


def test_player_pools(spark, data_dir):
    pool_by_player = {}
    for game in load_non_null_deliveries(data_dir, "black_player", "white_player"):
        black, white = game["black_player"], game["white_player"]
        if black != white and white not in pool_by_player.get(black, ()):
            smaller, larger = sorted(
                (
                    pool_by_player.setdefault(player, {player})
                    for player in (black, white)
                ),
                key=len,
            )
            larger |= smaller
            pool_by_player |= dict.fromkeys(smaller, larger)
    expected = [
        (player, min(pool), len(pool)) for player, pool in pool_by_player.items()
    ]
    assert_rows_equal(plans.player_pools(spark, data_dir), expected)


def test_player_pools_converge_quickly_on_path_and_star_graphs(
    spark, as_if_large, monkeypatch
):
    ordered, shuffled, star = (
        [f"{pool} {i:04d}" for i in range(2000)] for pool in "abc"
    )
    random.Random(3).shuffle(shuffled)
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((star[-1], vertex) for vertex in star),
    ]
    merge_calls = []
    merge_pass = components._merge_pass

    def merge_pass_spy(links, seed, max_tasks=None):
        merge_calls.append(seed)
        return merge_pass(links, seed, max_tasks)

    monkeypatch.setattr(components, "_merge_pass", merge_pass_spy)
    monkeypatch.setattr(components, "_MIN_LINKS_PER_TASK", 1)

    result_df = pools.player_pools(
        build.make_dataframe(spark, "games", [build.make_win(*edge) for edge in edges])
    )
    assert_rows_equal(
        result_df,
        [(name, f"{name[0]} 0000", 2000) for name in ordered + shuffled + star],
    )
    assert len(merge_calls) < 20


def compute_reference_win_chains(wins):
    losers_by_winner = defaultdict(set)
    game_counts = Counter()
    for winner, loser, *_ in wins:
        losers_by_winner[winner].add(loser)
        game_counts.update([winner, loser])
    frontier = {
        min(game_counts, key=lambda player: (-game_counts[player], player)): (0, None)
    }
    visited, distance = {}, 0
    while frontier:
        visited |= frontier
        distance += 1
        next_hops = {
            player: losers & frontier.keys()
            for player, losers in losers_by_winner.items()
            if player not in visited
        }
        frontier = {
            player: (distance, min(losers))
            for player, losers in next_hops.items()
            if losers
        }
    return [(player, *visited.get(player, (None, None))) for player in game_counts]


def test_win_chains(spark, data_dir):
    assert_rows_equal(
        plans.win_chain_distance(spark, data_dir),
        compute_reference_win_chains(iter_decided_games(data_dir)),
    )


def test_win_chains_converge_quickly_on_long_paths_cycles_and_branches(
    spark, monkeypatch
):
    def path_edges(*names):
        return list(pairwise(names))

    wins = path_edges(*(f"p{i}" for i in range(3000, -1, -1))) + [("p0", "victim")] * 9
    wins += path_edges("x", "y", "z", "x") + path_edges("tail", "u", "v", "u")
    wins += (
        path_edges("fan", "far", "p2000")
        + path_edges("far", "near", "nearer", "p1")
        + [("near", "x"), ("nearer", "u")]
    )
    bidirectional_path = ["p7", *(f"rung {i}" for i in range(500))]
    wins += [
        ("fan", "victim"),
        *path_edges(*bidirectional_path),
        *path_edges(*bidirectional_path[::-1]),
    ]
    games_df = build.make_dataframe(
        spark, "games", [build.make_win(*win) for win in wins]
    )
    save_calls = []
    monkeypatch.setattr(
        win_chains,
        "save",
        lambda *args, **kwargs: save_calls.append(args) or save(*args, **kwargs),
    )
    assert_rows_equal(
        win_chains.compute_win_chains(games_df), compute_reference_win_chains(wins)
    )
    assert len(save_calls) < 40


def test_win_chains_on_sparse_random_graph(spark):
    rng = random.Random(1)
    pairs = [(f"p{i}", f"p{max(i - rng.randint(1, 3), 0)}") for i in range(1, 40)]
    wins = pairs + [pair[::-1] for pair in rng.sample(pairs, 20)]
    wins += [tuple(f"p{i}" for i in rng.sample(range(40), 2)) for _ in range(8)]
    games_df = build.make_dataframe(
        spark, "games", [build.make_win(*win) for win in wins]
    )
    assert_rows_equal(
        win_chains.compute_win_chains(games_df), compute_reference_win_chains(wins)
    )


def test_inactive_player_ratings_are_not_rewritten_daily(spark, monkeypatch):
    games = [build.make_win(f"a{i}", f"b{i}") for i in range(50)]
    games += [build.make_win("ann", "bo", build.at(24 * day)) for day in range(1, 12)]
    games += [build.make_win("a0", "b0", build.at(24 * 12))]
    rows_written = Counter()

    def save_and_count_rows(table, purpose, **kwargs):
        saved = save(table, purpose, **kwargs)
        rows_written[purpose] += saved.rows.count()
        return saved

    monkeypatch.setattr(ratings, "save", save_and_count_rows)
    result = rows(
        ratings.compute_daily_ratings(build.make_dataframe(spark, "games", games))
    )
    assert (
        rows_written["ratings"] == len(result) == 124
        and rows_written["rating-snapshot"] == 4
    )
    assert max(
        rating for player, *_, rating in result if player == "a0"
    ) == pytest.approx(1530.5305)
