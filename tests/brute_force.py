"""Naive reference implementations for reading the input, independent of the library's own."""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import product, takewhile

from tests.build import load

LETTERS = string.ascii_lowercase[:19]
SPACES = " \t\r\n"


def is_point(text: str, size: int = 19) -> bool:
    return len(text) == 2 and all(letter in LETTERS[:size] for letter in text)


def _make_symmetry(flip_x: bool, flip_y: bool, swap_axes: bool):
    def transform(point: str) -> str:
        if not is_point(point):
            return point
        x, y = (
            LETTERS[18 - LETTERS.index(coord)] if flip else coord
            for coord, flip in zip(point, (flip_x, flip_y))
        )
        return y + x if swap_axes else x + y

    return transform


SYMMETRIES = [_make_symmetry(*flags) for flags in product([False, True], repeat=3)]


@dataclass
class Token:
    """An SGF token: a parenthesis, or a property name with its values."""

    name: str
    end: int
    values: list[str] = field(default_factory=list)


def find_start(text: str, position: int = 0) -> int | None:
    for index in range(position, len(text)):
        if text[index] == "(" and text[index + 1 :].lstrip(SPACES).startswith(";"):
            return index
    return None


def tokenize(text: str, index: int) -> Iterator[Token]:
    """Yield parenthesis and property tokens, scanning one character at a time from ``index``."""
    current = None
    while index < len(text):
        char = text[index]
        index += 1
        if char == "[":
            value = []
            while index < len(text) and text[index] != "]":
                index += text[index] == "\\"
                value.append(text[index : index + 1])
                index += 1
            index += 1
            if current:
                current.values.append("".join(value))
        elif char in string.ascii_letters and current and current.end == index - 1:
            current.name, current.end = current.name + char, index
        elif char not in SPACES:
            if current and current.values:
                yield current
            current = Token(char, index) if char in string.ascii_letters else None
            if char in "()":
                yield Token(char, index)


@dataclass
class Game:
    """The main line of a game."""

    properties: list[Token]

    @classmethod
    def of(cls, tokens: list[Token]) -> "Game":
        return cls(
            [
                token
                for token in takewhile(lambda token: token.name != ")", tokens)
                if token.values
            ]
        )

    def header(self, name: str) -> str | None:
        return next(
            (token.values[0] for token in self.properties if token.name == name), None
        )

    @property
    def moves(self) -> list[tuple[str, str]]:
        return [
            (token.name, token.values[0])
            for token in self.properties
            if token.name in ("B", "W")
        ]

    @property
    def winner(self) -> str:
        return {"b": "black", "w": "white"}.get(
            (self.header("RE") or "")[:1].lower(), "none"
        )


def first_game(content: bytes | None) -> Game | None:
    text = (content or b"").decode("latin-1")
    start = find_start(text)
    tokens = [] if start is None else list(tokenize(text, start))
    return Game.of(tokens) if any(token.name == ")" for token in tokens) else None


@cache
def records(data_dir: str) -> list[tuple[dict, Game]]:
    """Return each parseable SGF file paired with its first game."""
    files = [
        file for file in load(data_dir, "sgf_files") if file["path"].endswith(".sgf")
    ]
    return [(file, game) for file in files if (game := first_game(file["content"]))]


@cache
def latest_games(data_dir: str) -> list[dict]:
    sorted_deliveries = sorted(
        load(data_dir, "games"),
        key=lambda row: (row["arrival_time"], row["delivery_id"]),
    )
    return list({row["file_name"]: row for row in sorted_deliveries}.values())


def iter_decided_games(data_dir: str) -> Iterator[tuple[str, str, dict]]:
    """Yield ``(winner, loser, game)`` for each latest game version with a winner and two distinct non-null players."""
    for game in latest_games(data_dir):
        black = game["black_player"]
        white = game["white_player"]
        if (
            None not in (black, white)
            and black != white
            and game["winner"] in ("black", "white")
        ):
            yield (
                (black, white, game)
                if game["winner"] == "black"
                else (white, black, game)
            )


def load_non_null_deliveries(data_dir: str, *columns: str) -> list[dict]:
    """Return the deliveries with no nulls in the given columns."""
    return [
        row
        for row in load(data_dir, "games")
        if all(row[column] is not None for column in columns)
    ]


def group_by(items, key) -> dict:
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def hour_of(row: dict):
    return row["event_time"].replace(minute=0, second=0, microsecond=0)
