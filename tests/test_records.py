"""Test SGF record queries against a character-by-character reference parser."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tengen.operators import parsing
from tengen.operators.sequences import find_frequent_sequences
from tengen.plans import records as plans
from tengen.sources.tables import read_game_files
from tests import build
from tests.brute_force import (
    SYMMETRIES,
    Game,
    find_start,
    first_game,
    group_by,
    is_point,
    records,
    tokenize,
)
from tests.compare import assert_rows_equal, rows


def parse_records(spark, contents):
    files = [
        build.make_game_file(f"{i:04d}.sgf", content)
        for i, content in enumerate(contents)
    ]
    parsed_df = parsing.parse(build.make_dataframe(spark, "sgf_files", files))
    return [
        row[1:]
        for row in sorted(
            rows(parsed_df.select("path", "game_length", "winner", "reason"))
        )
    ]


def test_parses_length_and_winner_of_known_records(spark):
    # The last four records are intentionally invalid.
    cases = {
        b"(;GM[1]SZ[19]RE[B+R];B[pd];W[dp];B[pp])": (3, "black", None),
        b"(;RE[w+0.5];B[aa];W[];B[tt])": (3, "white", None),
        b"(;HA[2]AB[dd][pp]AW[aa]PB[x]PW[y]RE[W+T];W[cc]WL[30];B[dc]BL[20])": (
            2,
            "white",
            None,
        ),
        b"(;RE[0];B[aa](;W[bb];B[cc])(;W[dd];B[ee];W[ff]))": (3, "none", None),
        rb"(;C[x \] ;B[zz\] ) RE[W+R\]]RE[B+2.5];B[aa])": (1, "black", None),
        b"(;SZ[19])": (0, "none", None),
        b"(;RE[];B[aa])": (1, "none", None),
        b"(;RE[Void];C[hi]B[aa] ; W [bb])": (2, "none", None),
        b"(;RE[ B+R];B[aa])": (1, "none", None),
        b"(;RE[Both lost];B[aa])": (1, "black", None),
        b"(;RE[W+R];B[aa])(;RE[B+R];B[aa];W[bb])": (1, "white", None),
        b"(;RE[B+R];B[aa": (None, None, "cut_short"),
        b"not a record": (None, None, "not_sgf"),
        b"": (None, None, "empty"),
        None: (None, None, "empty"),
    }
    assert parse_records(spark, cases) == list(cases.values())


_SGF_FRAGMENTS = [
    b"(;",
    b"(",
    b")",
    b";",
    b"[",
    b"]",
    b"\\",
    b" ",
    b"\n",
    b"B",
    b"W",
    b"RE",
    b"B[aa]",
    b"w",
    b"\x85",
]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_SGF_FRAGMENTS), min_size=3).map(b"".join), min_size=20
    )
)
def test_parser_matches_reference_on_fuzzed_input(spark, bodies):
    contents = [b"(;" + body + b")" for body in bodies]
    expected = [
        (len(game.moves), game.winner) if game else (None, None)
        for game in map(first_game, contents)
    ]
    assert [row[:2] for row in parse_records(spark, contents)] == expected


def test_headers(spark, data_dir):
    def parse_number(text, pattern, convert):
        return (
            convert(text)
            if text is not None and re.fullmatch(pattern, text.strip(" "), re.ASCII)
            else None
        )

    def parse_date(text):
        try:
            game_date = date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d|", text or "")[0])
        except ValueError:
            return None
        return game_date if game_date.year >= 1600 else None

    expected = []
    for file, game in records(data_dir):
        is_utf8 = file["content"].decode(errors="ignore").encode() == file["content"]
        text_headers = [game.header(name) for name in ("PB", "PW", "BR", "WR", "RE")]
        expected.append(
            (
                file["path"],
                *(
                    text.encode("latin-1").decode() if text and is_utf8 else text
                    for text in text_headers
                ),
                *(
                    parse_number(game.header(name), r"\d{1,3}", int)
                    for name in ("SZ", "HA")
                ),
                parse_number(game.header("KM"), r"[+-]?\d+(\.\d+)?", float),
                parse_date(game.header("DT")),
            )
        )
    assert_rows_equal(plans.extract_game_headers(spark, data_dir), expected)


def test_property_census(spark, data_dir):
    expected = []
    records_by_dataset = group_by(
        records(data_dir),
        lambda record: "KGS" if "KGS" in record[0]["path"] else "GoGoD",
    )
    for dataset, dataset_records in records_by_dataset.items():
        properties = [
            (file["path"], token)
            for file, game in dataset_records
            for token in game.properties
        ]
        for name, occurrences in group_by(
            properties, lambda entry: entry[1].name
        ).items():
            n_files = len({path for path, _ in occurrences})
            lengths = [len(value) for _, token in occurrences for value in token.values]
            expected.append(
                (
                    dataset,
                    name,
                    n_files,
                    len(occurrences),
                    len(lengths),
                    max(lengths),
                    n_files / len(dataset_records),
                )
            )
    assert_rows_equal(plans.property_census(spark, data_dir), expected)


def test_opening_tree(spark, data_dir):
    games_by_opening = {}
    for _, game in records(data_dir):
        if game.header("SZ") not in (None, "19") or {"AB", "AW"} & {
            token.name for token in game.properties
        }:
            continue
        first_moves = game.moves[:10]
        for depth, (colour, point) in enumerate(first_moves, 1):
            if colour != "WB"[depth % 2] or not is_point(point):
                break
            opening = min(
                "".join(transform(point) for _, point in first_moves[:depth])
                for transform in SYMMETRIES
            )
            games_by_opening.setdefault(opening, []).append(game)
    expected = []
    for opening, games in games_by_opening.items():
        if len(games) >= 5:
            wins = Counter(game.winner for game in games)
            mean = sum(len(game.moves) for game in games) // len(games)
            expected.append(
                (
                    opening,
                    len(opening) // 2,
                    len(games),
                    wins["black"],
                    wins["white"],
                    mean,
                )
            )
    assert expected
    assert_rows_equal(plans.opening_tree(spark, data_dir), expected)


def test_finds_duplicate_games(spark, data_dir):
    def canonicalize_moves(record):
        moves = [
            (colour, "" if point == "tt" else point)
            for colour, point in record[1].moves
        ]
        return min(
            tuple((colour, transform(point)) for colour, point in moves)
            for transform in SYMMETRIES
        )

    expected = []
    eligible_records = [
        record for record in records(data_dir) if len(record[1].moves) >= 20
    ]
    for group in group_by(eligible_records, canonicalize_moves).values():
        paths, winners_match = [file["path"] for file, _ in group], len(
            {game.winner for _, game in group}
        ) == 1
        expected += [
            (path, min(paths), len(paths), winners_match)
            for path in paths
            if len(paths) > 1
        ]
    assert expected
    assert_rows_equal(plans.repeated_games(spark, data_dir), expected)


def tokenize_complete_games(text):
    """Yield the tokens of each complete game, stopping at the first unterminated one."""
    position = 0
    while (start := find_start(text, position)) is not None:
        tokens, depth = [], 0
        for token in tokenize(text, start):
            tokens.append(token)
            depth += (token.name == "(") - (token.name == ")")
            if depth == 0:
                break
        if depth:
            return
        position = tokens[-1].end
        yield tokens


def compute_variation_lengths(token_names):
    """Yield the move count of each root-to-leaf path by scanning back from the leaf's closing parenthesis."""
    parentheses = [
        (index, name) for index, name in enumerate(token_names) if name in ("(", ")")
    ]
    for (_, previous), (end, current) in zip(parentheses, parentheses[1:]):
        if previous + current == "()":
            n_moves = skip_depth = 0
            for name in reversed(token_names[:end]):
                skip_depth = max(0, skip_depth + (name == ")") - (name == "("))
                n_moves += name in ("B", "W") and not skip_depth
            yield n_moves


def test_game_tree_inventory(spark, data_dir):
    expected = []
    for file, _ in records(data_dir):
        for game_number, tokens in enumerate(
            tokenize_complete_games(file["content"].decode("latin-1")), 1
        ):
            game = Game.of(tokens)
            names = [token.name for token in tokens]
            lengths = list(compute_variation_lengths(names))
            n_moves = names.count("B") + names.count("W")
            expected.append(
                (
                    file["path"],
                    game_number,
                    len(game.moves),
                    game.winner,
                    n_moves,
                    len(lengths),
                    max(lengths),
                )
            )
    assert_rows_equal(plans.game_tree_inventory(spark, data_dir), expected)


@pytest.mark.parametrize("one_in", [10_000, 50])
def test_frequent_sequence_counts_are_within_error_bounds(spark, data_dir, one_in):
    exact_counts = Counter()
    for _, game in records(data_dir):
        points = [point for _, point in game.moves]
        exact_counts.update(
            "".join(trigram)
            for trigram in zip(points, points[1:], points[2:])
            if all(map(is_point, trigram))
        )
    threshold = exact_counts.total() / one_in

    approx_counts = dict(
        rows(find_frequent_sequences(read_game_files(spark, data_dir), one_in))
    )
    assert {
        sequence for sequence, count in exact_counts.items() if count >= threshold
    } <= approx_counts.keys()
    for sequence, count in approx_counts.items():
        assert exact_counts[sequence] >= threshold / 2
        assert abs(count - exact_counts[sequence]) <= threshold / 2
