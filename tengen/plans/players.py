"""Player queries: win/loss records, histories, ratings and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tengen.models import ratings
from tengen.operators import players, pools, win_chains
from tengen.plans import sql_parts as sql
from tengen.sources.tables import read_games

_SIDES = sql.player_sides_sql(f"(FROM {sql.LATEST} WHERE black_player <> white_player)")


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game, win, loss and distinct opponent counts, and mean game length."""
    return players.records(read_games(spark, data_dir))


PLAYER_RECORDS_SQL = f"""
SELECT player, count(*) AS n_games, count(*) FILTER (colour = 'black') AS n_as_black,
       count(*) FILTER (outcome = colour) AS n_wins, count(*) FILTER (outcome NOT IN (colour, 'none')) AS n_losses,
       count(DISTINCT opponent) AS n_opponents, {sql.MEAN} AS length_mean
FROM {_SIDES} GROUP BY ALL"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of players who have played each other."""
    return players.head_to_head(read_games(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
SELECT player AS player_a, opponent AS player_b, count(*) AS n_games, count(*) FILTER (outcome = colour) AS wins_a,
       count(*) FILTER (outcome NOT IN (colour, 'none')) AS wins_b, max(event_time) AS last_played,
       last(CASE winner WHEN 'black' THEN black_player WHEN 'white' THEN white_player END
            ORDER BY event_time, file_name) AS last_winner
FROM {_SIDES} WHERE player < opponent AND event_time IS NOT NULL GROUP BY ALL"""


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    return players.win_streaks(read_games(spark, data_dir))


PLAYER_WIN_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT player, event_time, outcome = colour AS won,
           row_number() OVER (PARTITION BY player ORDER BY event_time, file_name) AS n
    FROM {_SIDES} WHERE event_time IS NOT NULL AND outcome <> 'none'),
streaks AS (
    SELECT *, n - coalesce(max(n) FILTER (NOT won) OVER (PARTITION BY player ORDER BY n), 0) AS streak FROM numbered),
best AS (
    SELECT player, max(streak) AS longest_streak, first(n ORDER BY streak DESC, n) AS last_n,
           arg_max(streak, n) AS current_streak
    FROM streaks GROUP BY ALL)
SELECT best.player, longest_streak, min(event_time) AS streak_start, max(event_time) AS streak_end, current_streak
FROM best LEFT JOIN numbered ON numbered.player = best.player AND n > last_n - longest_streak AND n <= last_n
GROUP BY ALL"""


def player_running_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cumulative win share and mean game length before each of their games."""
    return players.running_form(read_games(spark, data_dir))


PLAYER_RUNNING_FORM_SQL = f"""
SELECT file_name, colour, player, count(*) OVER w AS prior_games,
       avg((outcome = colour)::INT) OVER w AS prior_win_share,
       (sum(game_length) OVER w // nullif(prior_games, 0))::BIGINT AS prior_length_mean
FROM {_SIDES} WHERE event_time IS NOT NULL AND game_length IS NOT NULL
WINDOW w AS (PARTITION BY player ORDER BY event_time, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def player_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's rank history as validity intervals (SCD Type 2)."""
    return players.rank_history(read_games(spark, data_dir))


PLAYER_RANK_HISTORY_SQL = rf"""
WITH sightings AS (
    SELECT player, event_time, lower(rtrim(written_rank, '?')) AS rank, count(*) OVER (PARTITION BY player) AS total,
           row_number() OVER (PARTITION BY player ORDER BY event_time, file_name, colour) AS n
    FROM {sql.player_sides_sql(sql.LATEST)}
    WHERE event_time IS NOT NULL AND player IS NOT NULL AND regexp_full_match(written_rank, '\d\d?[kdpKDP]\??'))
SELECT player, row_number() OVER w AS period_no, rank, event_time AS valid_from, lead(event_time) OVER w AS valid_to,
       coalesce(lead(n) OVER w, total + 1) - n AS n_sightings
FROM (FROM sightings QUALIFY rank IS DISTINCT FROM lag(rank) OVER (PARTITION BY player ORDER BY n))
WINDOW w AS (PARTITION BY player ORDER BY n)"""


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct player counts for each dataset."""
    return players.distinct_players(read_games(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each player's strength from pairwise results, adjusting win shares for opponent strength."""
    return ratings.strengths(read_games(spark, data_dir))


def player_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running Elo rating for each player, updated daily."""
    return ratings.compute_daily_ratings(read_games(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the player graph, within which strengths are comparable."""
    return pools.player_pools(read_games(spark, data_dir))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's shortest path to the most active player in the winner-to-loser graph."""
    return win_chains.compute_win_chains(read_games(spark, data_dir))
