"""Queries for feed completeness and latency."""

from pyspark.sql import DataFrame, SparkSession

from tengen.functions.clock import DEFAULT_DELAY_SECONDS, is_late
from tengen.jobs.history import repair_late_hours, upsert_hours
from tengen.operators import deliveries
from tengen.operators.statistics import hourly_totals
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import output
from tengen.sources.tables import read_games


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of hours in which a dataset had no games, and therefore no statistics or forecasts."""
    return deliveries.find_hourly_gaps(hourly_totals(read_games(spark, data_dir)))


FEED_GAPS_SQL = f"""
SELECT dataset, window_start + INTERVAL 1 HOUR AS gap_start, lead(window_start) OVER w AS gap_end,
       date_diff('hour', gap_start, gap_end) AS n_hours, n AS games_before, lead(n) OVER w AS games_after
FROM (SELECT dataset, window_start, count(*) AS n FROM {sql.TIMED} GROUP BY ALL)
WINDOW w AS (PARTITION BY dataset ORDER BY window_start)
QUALIFY n_hours > 0"""


def delay_tolerance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games and hourly windows the streaming jobs would drop at each allowed lateness threshold."""
    return deliveries.compute_lateness_loss_curve(read_games(spark, data_dir))


DELAY_TOLERANCE_CURVE_SQL = f"""
SELECT dataset, delay_seconds, count(*) AS n_games, count(*) FILTER (lost) AS n_lost,
       count(DISTINCT window_start) FILTER (lost) AS n_hours_hit,
       count(DISTINCT window_start) - count(DISTINCT window_start) FILTER (NOT lost) AS n_hours_emptied
FROM (SELECT *, arrival_time >= window_start + to_seconds(3600 + delay_seconds) AS lost
      FROM (SELECT *, unnest([0, 10, 60, 300, 3600, 86400]) AS delay_seconds FROM {sql.TIMED}))
GROUP BY ALL"""


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each day, the assumption that games arrive at most 60 seconds out of order."""
    return deliveries.measure_out_of_order_lag(read_games(spark, data_dir))


ARRIVAL_DISORDER_SQL = f"""
SELECT dataset, arrival_time::DATE AS arrival_day, count(*) AS n_deliveries,
       count(*) FILTER (micros > 0) AS n_out_of_order, count(*) FILTER (micros > 60_000_000) AS n_over_limit,
       max(micros) // 1_000_000 AS max_lag_seconds
FROM (SELECT *, epoch_us(max(event_time) OVER (PARTITION BY dataset ORDER BY arrival_time, delivery_id))
                - epoch_us(event_time) AS micros
      FROM (SELECT DISTINCT * FROM {sql.DELIVERIES} WHERE dataset IS NOT NULL AND event_time IS NOT NULL))
GROUP BY ALL"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's typical and tail delivery latency, to help tune the allowed lateness."""
    return deliveries.compute_delay_quantiles(read_games(spark, data_dir))


def late_hour_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving games into the published hourly results, and return the corrections."""
    games = read_games(spark, data_dir)
    arrived_late = is_late(DEFAULT_DELAY_SECONDS)
    output_root = output(spark, output_dir)
    published = upsert_hours(
        hourly_totals(games.filter(~arrived_late)), f"{output_root}/published"
    )
    return repair_late_hours(
        published,
        games.filter(arrived_late),
        f"{output_root}/repaired",
        load_id="backlog",
    )


LATE_HOUR_CORRECTIONS_SQL = f"""
SELECT dataset, window_start, if(bool_and(late), 'insert', 'update') AS action,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       (sum(game_length) FILTER (NOT late) // nullif(n_on_time, 0))::BIGINT AS published_mean,
       {sql.MEAN} AS corrected_mean, {sql.SHARES}
FROM (SELECT *, arrival_time >= window_start + INTERVAL 3660 SECOND AS late FROM {sql.TIMED})
GROUP BY dataset, window_start HAVING bool_or(late)"""
