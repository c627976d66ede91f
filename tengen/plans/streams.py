"""Streaming jobs, run by replaying the stored tables from start to end."""

from pyspark.sql import DataFrame, SparkSession

from tengen import schemas
from tengen.functions.totals import OWN_TOTALS
from tengen.jobs import ingest, live_tables, online
from tengen.operators.parsing import readable_records
from tengen.operators.sampling import DEFAULT_FRACTION, LIVE_SEED
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import fresh_run
from tengen.sources.tables import read_table
from tengen.streaming.feeds import table_feed

_OUTCOME_COUNTS = ("n_black", "n_white", "n_none")

_IS_TIMED = "dataset IS NOT NULL AND game_length IS NOT NULL AND event_time IS NOT NULL"


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming game files, writing each exactly once to either the games or the rejects table."""
    feed = table_feed(spark, data_dir, "sgf_files", any_order=True)
    return ingest.start_file_ingest(feed, fresh_run(spark, output_dir)).finish()


STREAM_INGEST_FILES_SQL = f"""
SELECT file_name, dataset, if(main_line = '', 'rejected', 'stored') AS status,
       if(main_line = '', NULL, game_length) AS game_length, if(main_line = '', NULL, winner) AS winner, event_time
FROM {sql.RECORD_FILES} WHERE {sql.IS_CORPUS_GAME}"""


def stream_union_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the game and file streams, which progress independently, and aggregate them into hourly totals."""
    feeds = {
        "games": table_feed(spark, data_dir, "games"),
        "files": table_feed(spark, data_dir, "sgf_files").transform(readable_records),
    }
    hourly_df = live_tables.start_merged_hours(
        feeds, fresh_run(spark, output_dir)
    ).finish()
    return hourly_df.select(
        "dataset",
        "window_start",
        "n_games",
        "n_from_files",
        "length_sum",
        *_OUTCOME_COUNTS,
    )


STREAM_UNION_SOURCES_SQL = f"""
SELECT dataset, window_start, count(*) AS n_games, count(path) AS n_from_files, sum(game_length)::BIGINT AS length_sum,
       {sql.OUTCOME_COUNTS}
FROM (FROM {sql.ON_TIME} UNION ALL BY NAME FROM {sql.RECORDS}) GROUP BY ALL"""


def stream_late_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route games that arrive after their hourly window closes to a side table instead of silently dropping them."""
    feed = table_feed(spark, data_dir, "games", any_order=True)
    late_df = live_tables.start_late_capture(
        feed, fresh_run(spark, output_dir)
    ).finish()
    return late_df.select(
        "delivery_id", "file_name", "dataset", "window_start", "late_by_ms"
    )


STREAM_LATE_GAMES_SQL = f"""
SELECT delivery_id, file_name, dataset, window_start,
       (epoch_us(arrival_time) - epoch_us(window_start + INTERVAL 3660 SECOND)) // 1000 AS late_by_ms
FROM {sql.TIMED} WHERE arrival_time >= window_start + INTERVAL 3660 SECOND"""


def stream_distinct_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly totals over the feed, deduplicating redelivered games."""
    job = live_tables.start_distinct_hours(
        table_feed(spark, data_dir, "games"), fresh_run(spark, output_dir)
    )
    return job.finish().select(
        "dataset",
        "window_start",
        "n_games",
        OWN_TOTALS.mean().alias("length_mean"),
        *_OUTCOME_COUNTS,
    )


STREAM_DISTINCT_GAMES_SQL = f"""
SELECT dataset, window_start, count(*) AS n_games, {sql.MEAN} AS length_mean, {sql.OUTCOME_COUNTS}
FROM (FROM {sql.DELIVERIES} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrival_time, delivery_id) = 1)
WHERE {_IS_TIMED} GROUP BY ALL"""


def stream_corrected_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored hourly totals as corrections to earlier games arrive."""
    feed = table_feed(spark, data_dir, "games", any_order=True)
    job = live_tables.start_corrected_hours(feed, fresh_run(spark, output_dir))
    length_cols = ["length_max", "length_min", OWN_TOTALS.mean().alias("length_mean")]
    return job.finish().select(
        "dataset", "window_start", "n_games", *length_cols, *_OUTCOME_COUNTS
    )


STREAM_CORRECTED_HOURS_SQL = f"""
SELECT dataset, window_start, count(*) AS n_games, {sql.EXTREMES}, {sql.MEAN} AS length_mean, {sql.OUTCOME_COUNTS}
FROM {sql.LATEST} WHERE {_IS_TIMED} GROUP BY ALL"""


def stream_live_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the published baselines from the feed to avoid rerunning the offline job."""
    feed = table_feed(spark, data_dir, "games", any_order=True)
    return live_tables.start_live_baseline(feed, fresh_run(spark, output_dir)).finish()


STREAM_LIVE_BASELINE_SQL = (
    f"SELECT dataset, label, value, share FROM {sql.baseline_sql(sql.MEASURED)}"
)


def stream_sample_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    seed: int = LIVE_SEED,
) -> DataFrame:
    """Deterministically sample a fraction of the games in an unbounded stream."""
    games_feed = table_feed(spark, data_dir, "games", any_order=True)
    feed = games_feed.transform(
        lambda df: df.select("delivery_id", *schemas.GAMES.names)
    )
    return live_tables.start_sampling(
        feed, fresh_run(spark, output_dir), fraction, seed
    ).finish()


STREAM_SAMPLE_GAMES_SQL = f"""
SELECT delivery_id, file_name, dataset, game_length, winner, event_time
FROM {sql.DELIVERIES} WHERE ('0x' || md5('69:' || file_name)[:8])::BIGINT < 0.01 * 2 ** 32"""


def stream_trailing_day_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute statistics over a 24-hour window that slides hourly, reducing noise for small datasets."""
    return live_tables.start_trailing_stats(
        table_feed(spark, data_dir, "games"), fresh_run(spark, output_dir)
    ).finish()


STREAM_TRAILING_DAY_STATS_SQL = f"""
SELECT dataset, window_start + to_hours(ahead) AS window_end, count(*) AS n_games, {sql.EXTREMES},
       {sql.MEAN} AS length_mean, {sql.SHARES}
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM {sql.ON_TIME}) GROUP BY ALL"""


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a dataset's hourly mean length deviates from its baseline for three consecutive hours."""
    feed = table_feed(spark, data_dir, "games")
    lines_df = read_table(spark, data_dir, "baseline_lines")
    return online.start_drift_alerts(
        feed, fresh_run(spark, output_dir), lines_df
    ).finish()


STREAM_DRIFT_ALERTS_SQL = f"""
WITH drifting AS (
    SELECT dataset, window_start, if(hour_mean > value, 'high', 'low') AS direction, hour_mean, value AS baseline_mean,
           window_start - to_hours(row_number() OVER (PARTITION BY dataset, direction ORDER BY window_start)) AS run
    FROM (SELECT dataset, window_start, {sql.MEAN} AS hour_mean FROM {sql.ON_TIME} GROUP BY ALL)
    JOIN {sql.SAVED_BASELINES} USING (dataset)
    WHERE kind = 'length' AND label = 'mean' AND 10 * abs(hour_mean - value)::HUGEINT > abs(value))
SELECT dataset, window_start, direction,
       (row_number() OVER (PARTITION BY dataset, direction, run ORDER BY window_start))::INT AS run_hours,
       hour_mean, baseline_mean
FROM drifting QUALIFY run_hours >= 3"""


def stream_player_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionise the game stream by player, counting games, wins and moves per session."""
    job = live_tables.start_player_sessions(
        table_feed(spark, data_dir, "games"), fresh_run(spark, output_dir)
    )
    return job.finish()


STREAM_PLAYER_SESSIONS_SQL = f"""
SELECT player, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_games,
       count(*) FILTER (winner = colour) AS n_wins, coalesce(sum(game_length), 0)::BIGINT AS total_moves
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY player ORDER BY event_time) AS session
      FROM (SELECT *, event_time > lag(event_time) OVER (PARTITION BY player ORDER BY event_time) + INTERVAL 30 MINUTE
                      AS after_pause
            FROM {sql.player_sides_sql(sql.DELIVERIES)}
            WHERE player IS NOT NULL AND arrival_time <= event_time + INTERVAL 60 SECOND))
GROUP BY player, session"""


def stream_approx_length_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add an approximate median and 90th percentile of game length to the streaming hourly statistics."""
    job = live_tables.start_length_quantiles(
        table_feed(spark, data_dir, "games"), fresh_run(spark, output_dir)
    )
    return job.finish()
