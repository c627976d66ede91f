"""Tests for ties and boundary conditions, using small inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from tengen.plans.catalog import QUERIES
from tests import build
from tests.build import at, make_delivery, make_game_file, make_sgf_record
from tests.compare import assert_rows_equal

# The first two days of the test data. DAY_1 is a Friday.
DAY_1 = date(2019, 11, 1)
DAY_2 = date(2019, 11, 2)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, build.write_tables(tmp_path / name, **tables)
    )


def make_page(page_id, html):
    return {"page_id": page_id, "url": "https://example.org/", "html": html}


def test_paths_are_classified_by_first_matching_rule(query):
    expected = [
        ("KGS/2001-05-19-3.sgf", "KGS", "kept", "KGS"),
        ("KGS/19-.sgf", "KGS", "filtered", None),
        ("KGS/-19-.SGF", "KGS", "wrong_suffix", None),
        ("GoGoD/from KGS/.a.sgf", "GoGoD", "kept", "KGS"),
        ("GoGoD/non.sgf", "GoGoD", "kept", "GoGoD"),
        ("GoGoD/None.sgf", "GoGoD", "filtered", None),
        ("KGS-19-/a.txt", None, "outside", None),
    ]
    assert_rows_equal(
        query(
            "scan_corpus_files",
            sgf_files=[make_game_file(row[0], b"") for row in expected],
        ),
        expected,
    )


def test_links_are_extracted_only_from_lines_with_href_and_zip(query):
    html = 'href="HTTP://a.org/x.tar.zip?y=/z", see ftp://b.org.\rhttp://c.org/c.zip\nhref="http://d.org/d.ZIP"'
    expected = [
        (1, 1, "HTTP://a.org/x.tar.zip?y=/z", "x.tar.zip", "x.tar"),
        (1, 2, "ftp://b.org", "", ""),
    ]
    assert_rows_equal(
        query(
            "extract_archive_links",
            index_pages=[make_page(1, html), make_page(2, None)],
        ),
        expected,
    )


def test_archive_is_pending_unless_ingest_log_has_exact_match(query):
    pages = [
        make_page(1, "href=http://z/a.zip http://y/a.zip http://y/b.zip"),
        make_page(2, "href=http://z/a.zip http://z/c"),
    ]
    ingest_log = [{"archive_name": name} for name in ("A.zip", "a.zip ", "b.zip", None)]
    downloads = [build.make_download("a.zip", None)]
    result = query(
        "pending_archives",
        index_pages=pages,
        ingested_archives=ingest_log,
        zip_archives=downloads,
    )
    assert_rows_equal(
        result, [("a.zip", "http://y/a.zip", 2, True), ("c", "http://z/c", 1, False)]
    )


def test_periods_start_at_utc_midnight_and_weeks_on_monday(query):
    games = [
        make_delivery(10, at(0, 0, -1)),
        make_delivery(21, at(71, 59, 59)),
        make_delivery(40, at(72)),
        make_delivery(40, at(72)),
    ]
    expected = [
        ("day", date(2019, 10, 31), 1, 10),
        ("day", date(2019, 11, 3), 1, 21),
        ("day", date(2019, 11, 4), 2, 40),
        ("week", date(2019, 10, 28), 2, 15),
        ("week", date(2019, 11, 4), 2, 40),
        ("month", date(2019, 10, 1), 1, 10),
        ("month", DAY_1, 3, 33),
    ]
    assert_rows_equal(
        query("period_stats", games=games).select(
            "grain", "period_start", "n_games", "length_mean"
        ),
        expected,
    )


def test_histogram_buckets_round_down_and_percentiles_use_nearest_rank(query):
    games = [
        make_delivery(-1),
        make_delivery(0, winner="white"),
        make_delivery(9, winner="Black"),
        make_delivery(10),
        make_delivery(None),
    ]
    expected_buckets = [
        ("KGS", -10, 1, 1, 0, 0, 0.25),
        ("KGS", 0, 2, 0, 1, 1, 0.75),
        ("KGS", 10, 1, 1, 0, 0, 1.0),
    ]
    assert_rows_equal(query("length_histogram", games=games), expected_buckets)
    expected_percentiles = {1: -1, 5: -1, 25: -1, 50: 0, 75: 9, 95: 10, 99: 10}
    assert_rows_equal(
        query("length_percentiles", games=games),
        [("KGS", p, 4, length) for p, length in expected_percentiles.items()],
    )


def test_extreme_games_break_ties_by_file_name_and_apply_corrections(query):
    games = [make_delivery(5, file_name=name) for name in "abcdefghijk"] + [
        make_delivery(9, at(1), file_name="k")
    ]
    rankings = {"longest": "kabcdefghi", "shortest": "abcdefghij"}
    expected = [
        (side, position, name)
        for side, names in rankings.items()
        for position, name in enumerate(names, 1)
    ]
    assert_rows_equal(
        query("extreme_games", games=games).select("side", "position", "file_name"),
        expected,
    )


def test_dataset_comparison_advances_both_cdfs_at_tied_lengths(query):
    first_dataset = [make_delivery(length, dataset="B") for length in (1, 2, 2, 3)]
    second_dataset = [
        make_delivery(2, dataset="a"),
        make_delivery(4, dataset="a", winner=None),
    ]
    assert_rows_equal(
        query("dataset_contrast", games=first_dataset + second_dataset),
        [("B", "a", 4, 2, -1.0, 0.5, 0.5)],
    )


def test_win_shares_require_non_null_handicap_and_finite_komi(query):
    games = [
        make_delivery(1, handicap=0, komi=0.0),
        make_delivery(2, handicap=0, komi=-0.0, winner="draw"),
    ]
    games += [
        make_delivery(handicap=0, komi=komi) for komi in (math.nan, math.inf, None)
    ] + [make_delivery(komi=6.5)]
    assert_rows_equal(
        query("win_shares_by_handicap_komi", games=games),
        [("KGS", 0, 0.0, 2, 1, 0.5, 0.0, 0.5)],
    )


def test_rank_gap_is_one_across_kyu_dan_and_pro_boundaries(query):
    rank_pairs = [
        ("1d", "1k"),
        ("1P", "9d?"),
        ("30k", "30K"),
        ("100k", "1k"),
        ("1d ", "1k"),
    ]
    games = [
        make_delivery(handicap=0, black_rank=black, white_rank=white)
        for black, white in rank_pairs
    ]
    games += [make_delivery(handicap=2, black_rank="1d", white_rank="1k")]
    assert_rows_equal(
        query("win_shares_by_rank_gap", games=games).select("rank_gap", "n_games"),
        [(1, 2), (0, 1)],
    )


def test_staleness_compares_last_valid_baseline_line_with_current_stats(query):
    lines = build.baseline_lines(
        length=["(KGS,max,1)", "(KGS,max,7)", "(KGS,max,x)"], winner=["(KGS,white,0.5)"]
    )
    result = query(
        "baseline_staleness", games=[make_delivery(10)], baseline_lines=lines
    )
    stats_without_baseline = {"count": 1.0, "mean": 10.0, "min": 10.0, "black": 1.0}
    expected = [("max", 7.0, 10.0, 3.0), ("white", 0.5, None, None)]
    expected += [
        (label, None, value, None) for label, value in stats_without_baseline.items()
    ]
    assert_rows_equal(result.drop("kind", "dataset"), expected)


def test_report_lines_pad_short_entries_without_truncating_long_ones(query):
    games = [
        make_delivery(100, at(0), dataset="ten-letter"),
        make_delivery(9, at(1), dataset="ten-letter"),
    ]
    result = query("length_report_lines", games=games).filter(
        "label IN ('mean', 'forecast')"
    )
    expected = [
        (
            at(0),
            "stream-1h-stat: (ten-letter,mean,100), batch-stat: (ten-letter,mean,54), diff: 46",
        ),
        (
            at(1),
            "stream-1h-stat: (ten-letter,mean,9) , batch-stat: (ten-letter,mean,54), diff: 45",
        ),
        (at(0), "Predicted ten-letter mean game length for the next hour: 100"),
        (at(1), "Predicted ten-letter mean game length for the next hour: 54"),
    ]
    assert_rows_equal(result.select("window_start", "line"), expected)


def test_forecast_actuals_are_null_when_next_hour_has_no_games(query):
    games = [
        make_delivery(10, at(0, 59, 59)),
        make_delivery(20, at(1)),
        make_delivery(31, at(1), winner="white"),
        make_delivery(3, at(3)),
    ]
    result = query("hourly_forecast_backfill", games=games)
    expected = [(at(1), 10, 25, 0.5), (at(2), 20, None, None), (at(4), 16, None, None)]
    assert_rows_equal(
        result.select("forecast_for", "predicted_mean", "actual_mean", "actual_white"),
        expected,
    )
    assert_rows_equal(query("feed_gaps", games=games), [("KGS", at(2), at(3), 1, 2, 1)])


def test_last_24h_forecast_looks_back_exactly_24_hours(query):
    games = [
        make_delivery(10, at(0)),
        make_delivery(20, at(24), winner="white"),
        make_delivery(45, at(49)),
    ]
    expected = [
        ("KGS", "running", 2, 20.0, math.sqrt(500), 0.75),
        ("KGS", "last_24h", 1, 10.0, 10.0, 1.0),
        ("KGS", "previous", 2, 17.5, math.sqrt(362.5), 1.0),
    ]
    assert_rows_equal(query("forecast_backtest", games=games), expected)


def test_hour_at_exactly_three_standard_errors_is_not_anomalous(query):
    # A single outlier added to n identical values lies sqrt(n) standard deviations from the overall mean.
    games = [make_delivery(0, at(0), dataset=f"{n}") for n in (9, 16) for _ in range(n)]
    games += [make_delivery(170, at(1), dataset=f"{n}") for n in (9, 16)]
    assert_rows_equal(
        query("unusual_hours", games=games),
        [("16", at(1), "length", 1, 170.0, 10.0, 4.0)],
    )


def test_game_arriving_exactly_at_window_cutoff_is_late(query):
    games = [
        make_delivery(1, at(0), arrival_time=at(1, 0, 59.9)),
        make_delivery(1, at(0), arrival_time=at(1, 1)),
    ]
    losses_by_delay = {
        0: (2, 1, 1),
        10: (2, 1, 1),
        60: (1, 1, 0),
        300: (0, 0, 0),
        3600: (0, 0, 0),
        86400: (0, 0, 0),
    }
    assert_rows_equal(
        query("delay_tolerance_curve", games=games),
        [("KGS", delay, 2, *counts) for delay, counts in losses_by_delay.items()],
    )
    late_row = (games[1]["delivery_id"], games[1]["file_name"], "KGS", at(0), 0)
    assert_rows_equal(
        query("stream_late_games", games=[*games, games[1]]), [late_row, late_row]
    )


def test_lag_is_tracked_across_days_and_one_minute_limit_is_inclusive(query):
    first_delivery = make_delivery(1, at(5), arrival_time=at(23))
    tied_deliveries = [
        make_delivery(1, at(4, 59, seconds), arrival_time=at(24))
        for seconds in (0, -0.5, 60, 999)
    ]
    expected = [("KGS", DAY_1, 1, 0, 0, 0), ("KGS", DAY_2, 4, 2, 1, 60)]
    assert_rows_equal(
        query(
            "arrival_disorder", games=[first_delivery, first_delivery, *tied_deliveries]
        ),
        expected,
    )


def test_classifies_moves_at_and_beyond_board_edge(query):
    files = [
        make_game_file("a.sgf", b"(;SZ[9];B[ii];W[];W[tt];B[sa];W[ta])"),
        make_game_file("b.sgf", b"(;AB[aa])"),
    ]
    expected_moves = [
        (1, "black", "stone", 9, 9),
        (2, "white", "pass", None, None),
        (3, "white", "pass", None, None),
        (4, "black", "stone", 19, 1),
        (5, "white", "invalid", None, None),
    ]
    assert_rows_equal(
        query("extract_moves", sgf_files=files).drop("path"), expected_moves
    )
    assert_rows_equal(
        query("move_sequence_audit", sgf_files=files), [("a.sgf", 5, 2, 1, 3)]
    )


def test_result_type_is_parsed_after_first_plus_sign(query):
    results = ["B+0.5", "b+3", "B+3.", "B+ R", "W+Time", "W+r+1", "0+R"]
    files = [
        make_game_file(f"{n}.sgf", make_sgf_record(["aa"] * n, f"RE[{result}]"))
        for n, result in enumerate(results)
    ]
    expected = [
        ("black", "score", 2, 0, 1.75),
        ("black", "other", 2, 2, None),
        ("white", "time", 1, 4, None),
        ("white", "resign", 1, 5, None),
        ("none", "other", 1, 6, None),
    ]
    assert_rows_equal(
        query("result_breakdown", sgf_files=files).drop("dataset"), expected
    )


def test_ten_year_rolling_mean_covers_current_and_previous_nine_years(query):
    dates_by_length = {10: "about 1990?", 21: "19991231", 40: "2000-01", 99: "31.12.99"}
    files = [
        make_game_file(
            f"{length}.sgf", make_sgf_record(["aa"] * length, f"DT[{raw_date}]")
        )
        for length, raw_date in dates_by_length.items()
    ]
    result = query("yearly_trends", sgf_files=files).select(
        "year", "length_mean", "length_mean_10y"
    )
    assert_rows_equal(result, [(1990, 10, 10), (1999, 21, 15), (2000, 40, 30)])


@pytest.fixture
def rivalry():
    """Return games where Ann wins a, c and d, games c and e share an event time, and b has its winner corrected."""

    def make_game(name, hour, black, white, winner, length, **fields):
        players = {"black_player": black, "white_player": white}
        return make_delivery(
            length, at(hour), file_name=name, winner=winner, **players, **fields
        )

    return [
        make_game("a", 0, "Ann", "Bo", "black", 10, black_rank="1k", white_rank="1d"),
        make_game("b", 1, "Ann", "Bo", "black", 21),
        make_game("b", 1, "Ann", "Bo", "white", 21, black_rank="1K?", white_rank="2d"),
        make_game("c", 3, "Bo", "Ann", "white", 30, black_rank="1d", white_rank="?"),
        make_game("d", 2, "Cy", "Ann", "white", None),
        make_game("e", 3, "Ann", "Bo", "draw", 40),
        make_game("f", 4, "Ann", "Ann", "black", 50, black_rank="1k", white_rank="1d"),
    ]


def test_player_records_and_head_to_head_scores(query, rivalry):
    expected_records = [
        ("Ann", 5, 3, 3, 1, 2, 25),
        ("Bo", 4, 1, 1, 2, 1, 25),
        ("Cy", 1, 1, 0, 1, 1, None),
    ]
    assert_rows_equal(query("player_records", games=rivalry), expected_records)
    expected_scores = [
        ("Ann", "Bo", 4, 2, 1, at(3), None),
        ("Ann", "Cy", 1, 1, 0, at(2), "Ann"),
    ]
    assert_rows_equal(query("head_to_head", games=rivalry), expected_scores)


def test_player_win_streaks_and_running_form(query, rivalry):
    expected_streaks = [
        ("Ann", 2, at(2), at(3), 2),
        ("Bo", 1, at(1), at(1), 0),
        ("Cy", 0, None, None, 0),
    ]
    assert_rows_equal(query("player_win_streaks", games=rivalry), expected_streaks)
    form_df = (
        query("player_running_form", games=rivalry)
        .filter("player = 'Ann'")
        .drop("player", "colour")
    )
    assert_rows_equal(
        form_df,
        [
            ("a", 0, None, None),
            ("b", 1, 1.0, 10),
            ("c", 2, 0.5, 15),
            ("e", 3, 2 / 3, 20),
        ],
    )


def test_returning_to_previous_rank_starts_new_history_period(query, rivalry):
    expected = [
        ("Ann", 1, "1k", at(0), at(4), 3),
        ("Ann", 2, "1d", at(4), None, 1),
        ("Bo", 1, "1d", at(0), at(1), 1),
        ("Bo", 2, "2d", at(1), at(3), 1),
        ("Bo", 3, "1d", at(3), None, 1),
    ]
    assert_rows_equal(query("player_rank_history", games=rivalry), expected)


def test_deduplication_breaks_arrival_time_ties_by_lowest_delivery_id(query):
    games = [
        make_delivery(length, file_name=name)
        for name, length in [("a", 10), ("a", 99), ("b", None), ("b", 99)]
    ]
    assert_rows_equal(
        query("stream_distinct_games", games=games), [("KGS", at(0), 1, 10, 1, 0, 0)]
    )


def test_game_is_counted_in_24_sliding_windows(query):
    games = [
        make_delivery(10, at(0, 59, 59)),
        make_delivery(21, at(23)),
        make_delivery(99, at(0), arrival_time=at(1, 1)),
    ]
    result = query("stream_trailing_day_stats", games=games).select(
        "window_end", "length_mean"
    )
    assert_rows_equal(result, zip(map(at, range(1, 48)), [10] * 23 + [15] + [21] * 23))


def test_ten_percent_deviation_is_not_drift_and_empty_hour_resets_streak(query):
    hourly_means = {
        0: 111,
        1: 111,
        2: 110,
        3: 89,
        4: 89,
        5: 89,
        6: 80,
        8: 80,
        9: 80,
        10: 120,
    }
    games = [make_delivery(mean, at(hour)) for hour, mean in hourly_means.items()]
    lines = ["(KGS,mean,100)"]
    result = query(
        "stream_drift_alerts",
        games=games,
        baseline_lines=build.baseline_lines(length=lines),
    )
    assert_rows_equal(
        result, [("KGS", at(5), "low", 3, 89, 100), ("KGS", at(6), "low", 4, 80, 100)]
    )
