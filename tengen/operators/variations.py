"""All games in a file, with their variations.

Nearly every file is one game without variations, and is measured by the same expressions as everywhere else.
Matching nested parentheses is beyond a regular expression, so the remaining files go to a small Python function.
"""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pandas_udf,
    posexplode,
    regexp_count,
    struct,
    when,
)

from tengen.functions import sgf
from tengen.operators.parsing import readable_records
from tengen.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GAME_TREES_SCHEMA = "array<struct<main_line: string, total_moves: int, n_lines: int, longest_line: int>>"

_UNBRANCHED = f"(?:{sgf.skip_pattern('()')})*+"
_GAME_START = re.compile(sgf.GAME_START)
_UP_TO_PARENTHESIS = re.compile(rf"(?s)({_UNBRANCHED})([()])")
_VALUE_WITH_COLOUR = re.compile(rf"(?s)(?:(?<![A-Za-z])([BW]){sgf.SPACE})?{sgf.VALUE}")


def _parse_closed_games(text: str) -> Iterator[tuple[str, int, int, int]]:
    position = 0
    while start := _GAME_START.search(text, position):
        position = start.start() + 1
        moves_so_far = [0]
        main_line = None
        total_moves = 0
        line_lengths = []
        is_leaf = True
        while moves_so_far:
            stretch = _UP_TO_PARENTHESIS.match(text, position)
            if stretch is None:
                return
            position = stretch.end()
            n_moves = sum(map(bool, _VALUE_WITH_COLOUR.findall(stretch[1])))
            total_moves += n_moves
            moves_so_far[-1] += n_moves
            if stretch[2] == "(":
                moves_so_far.append(moves_so_far[-1])
            else:
                main_line = main_line or text[start.start() : position - 1]
                line_length = moves_so_far.pop()
                if is_leaf:
                    line_lengths.append(line_length)
            is_leaf = stretch[2] == "("
        yield main_line, total_moves, len(line_lengths), max(line_lengths)


def _measure_trees(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: list(_parse_closed_games(text)), na_action="ignore")


def build_game_inventory(files: DataFrame) -> DataFrame:
    """One row for each closed game of each record: its main line's length and winner, and the size of its tree."""
    text = sgf.decode_latin1(col("content"))
    main_line = col("main_line")
    is_plain = main_line.rlike(rf"(?s)\A\({_UNBRANCHED}\z") & (
        regexp_count(text, lit(sgf.GAME_START)) == 1
    )
    trees = pandas_udf(_measure_trees, _GAME_TREES_SCHEMA)("branching_text")
    plain_tree = array(struct(main_line, lit(None), lit(1), lit(None))).cast(
        _GAME_TREES_SCHEMA
    )
    return (
        readable_records(files)
        .withColumn("branching_text", when(~is_plain, text))
        .select("path", posexplode(coalesce(trees, plain_tree)).alias("index", "tree"))
        .select("path", "index", "tree.*")
        .withColumn("game_length", sgf.game_length(main_line))
        .select(
            "path",
            (col("index") + 1).alias("game_no"),
            "game_length",
            sgf.winner(sgf.header(main_line, "RE")).alias("winner"),
            coalesce("total_moves", "game_length").alias("total_moves"),
            "n_lines",
            coalesce("longest_line", "game_length").alias("longest_line"),
        )
    )
