"""Queries over game record contents: headers, moves, openings, variations and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tengen.operators import headers, moves, sequences, variations
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import output
from tengen.sources.store import publish_table
from tengen.sources.tables import read_game_files


def extract_game_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the players, ranks, settings, date and result of each record to a typed table."""
    return publish_table(
        headers.game_headers(read_game_files(spark, data_dir)),
        output(spark, output_dir),
        "headers",
    )


def extract_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main line of each record to the moves table."""
    return publish_table(
        moves.move_table(read_game_files(spark, data_dir)),
        output(spark, output_dir),
        "moves",
    )


_MOVES = f"""(
    SELECT path, game_length, [p.value FOR p IN properties IF p.name = 'SZ'][1] AS stated_size,
           generate_subscripts(moves, 1)::INT AS move_no, unnest(moves, recursive := true)
    FROM {sql.RECORDS})"""

EXTRACT_MOVES_SQL = f"""
SELECT path, move_no, if(name = 'B', 'black', 'white') AS colour,
       CASE WHEN value IN ('', 'tt') THEN 'pass' WHEN regexp_full_match(value, '[a-s][a-s]') THEN 'stone'
            ELSE 'invalid' END AS kind,
       if(kind = 'stone', ascii(value[1]) - 96, NULL) AS x, if(kind = 'stone', ascii(value[2]) - 96, NULL) AS y
FROM {_MOVES}"""


def move_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parseable records with off-board or out-of-turn moves, whose game length may be unreliable."""
    return moves.audit_moves(read_game_files(spark, data_dir))


MOVE_SEQUENCE_AUDIT_SQL = f"""
SELECT path, game_length, (count(*) FILTER (off_board))::INT AS n_off_board,
       (count(*) FILTER (out_of_turn))::INT AS n_out_of_turn, min(move_no) AS first_bad_move
FROM (SELECT *, if(regexp_full_match(stated_size, '0?[1-9]|1[0-9]'), try_cast(stated_size AS INT), 19) AS size,
             value NOT IN ('', 'tt') AND NOT (length(value) = 2 AND ascii(value[1]) - 96 BETWEEN 1 AND size
                                              AND ascii(value[2]) - 96 BETWEEN 1 AND size) AS off_board,
             name = lag(name) OVER (PARTITION BY path ORDER BY move_no) AS out_of_turn
      FROM {_MOVES})
WHERE off_board OR out_of_turn GROUP BY ALL"""


def result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each dataset's wins by how the game ended: resignation, time, forfeit or score."""
    return headers.result_breakdown(read_game_files(spark, data_dir))


RESULT_BREAKDOWN_SQL = rf"""
SELECT dataset, winner, ending, count(*) AS n_games, {sql.MEAN} AS length_mean,
       avg(try_cast(detail AS DOUBLE)) FILTER (ending = 'score') AS margin_mean
FROM (SELECT *, regexp_extract(result, '(?s)\+(.*)', 1) AS detail,
             CASE WHEN winner = 'none' THEN 'other' WHEN detail ILIKE 'r%' THEN 'resign'
                  WHEN detail ILIKE 't%' THEN 'time' WHEN detail ILIKE 'f%' THEN 'forfeit'
                  WHEN regexp_full_match(detail, '\d+(\.\d+)?') THEN 'score' ELSE 'other' END AS ending
      FROM {sql.RECORDS})
GROUP BY ALL"""


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean game length and win shares by dataset and year played."""
    return headers.yearly_trends(read_game_files(spark, data_dir))


YEARLY_TRENDS_SQL = rf"""
SELECT dataset, year, count(*) AS n_games, {sql.MEAN} AS length_mean, {sql.SHARES},
       (sum(sum(game_length)) OVER w // sum(count(*)) OVER w)::BIGINT AS length_mean_10y
FROM (SELECT *, try_cast(regexp_extract([p.value FOR p IN properties IF p.name = 'DT'][1], '\d\d\d\d') AS INT) AS year
      FROM {sql.RECORDS})
WHERE year IS NOT NULL GROUP BY dataset, year
WINDOW w AS (PARTITION BY dataset ORDER BY year RANGE 9 PRECEDING)"""


def property_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile SGF property coverage per dataset to show which fields are available for analysis."""
    return headers.property_census(read_game_files(spark, data_dir))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, outcomes and game length per common opening, normalised for rotation and reflection."""
    return moves.opening_tree(read_game_files(spark, data_dir))


def repeated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate games that inflate the statistics, including rotated and mirrored copies."""
    return moves.find_duplicate_games(read_game_files(spark, data_dir))


def game_tree_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all games in each file with their variations, including those beyond the first main line."""
    return variations.build_game_inventory(read_game_files(spark, data_dir))


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate most frequent three-move sequences (heavy hitters) in a long-tailed distribution."""
    return sequences.find_frequent_sequences(read_game_files(spark, data_dir))
