"""Queries that backfill hourly totals, comparisons, forecasts and reports from the stored games."""

from pyspark.sql import DataFrame, SparkSession

from tengen.jobs import history
from tengen.models.regimes import detect_regimes
from tengen.operators import comparison, forecast, reports
from tengen.operators.statistics import hourly_totals
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import output
from tengen.sources.tables import read_games, read_table


def _load_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_totals(read_games(spark, data_dir))


def hourly_summary_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored hourly totals for the full history. Hours are upserted, so reruns are idempotent."""
    return history.upsert_hours(
        _load_hourly_totals(spark, data_dir), output(spark, output_dir)
    )


HOURLY_SUMMARY_BACKFILL_SQL = (
    f"SELECT dataset, window_start, {sql.TOTALS} FROM {sql.TIMED} GROUP BY ALL"
)


def hourly_comparison_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every historical hour with its dataset's overall statistics."""
    return comparison.compare_with_overall(_load_hourly_totals(spark, data_dir))


HOURLY_COMPARISON_BACKFILL_SQL = f"""
SELECT dataset, window_start, label, hourly.figure AS hour_value, overall.figure AS overall_value,
       abs(hourly.figure - overall.figure) AS diff
FROM {sql.stats_sql(sql.TIMED, "dataset, window_start")} hourly
JOIN {sql.baseline_sql(sql.TIMED)} overall USING (dataset, label)"""


def hourly_forecast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all historical running-average forecasts and join each with the next hour's actuals."""
    return forecast.join_forecasts_with_actuals(_load_hourly_totals(spark, data_dir))


HOURLY_FORECAST_BACKFILL_SQL = f"""
WITH hours AS {sql.forecasts_sql(sql.TIMED)}
SELECT f.dataset, f.forecast_for, f.predicted_mean, f.predicted_black, f.predicted_white, f.predicted_none,
       a.observed_mean AS actual_mean, a.observed_black AS actual_black, a.observed_white AS actual_white,
       a.observed_none AS actual_none
FROM hours f LEFT JOIN hours a ON a.dataset = f.dataset AND a.window_start = f.forecast_for"""


def length_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report of game length comparisons and forecasts for every historical hour."""
    return history.publish_report(
        reports.build_length_report(_load_hourly_totals(spark, data_dir)),
        output(spark, output_dir),
    )


LENGTH_REPORT_LINES_SQL = f"""
SELECT dataset, window_start, label,
       concat('stream-1h-stat: ', a, repeat(' ', 20 - length(a)), ', batch-stat: ', b, repeat(' ', 20 - length(b)),
              ', diff: ', diff::BIGINT) AS line
FROM (SELECT *, concat('(', dataset, ',', label, ',', hour_value::BIGINT, ')') AS a,
             concat('(', dataset, ',', label, ',', overall_value::BIGINT, ')') AS b
      FROM ({HOURLY_COMPARISON_BACKFILL_SQL}) WHERE label IN ('count', 'max', 'min', 'mean'))
UNION ALL
SELECT dataset, window_start, 'forecast',
       concat('Predicted ', dataset, ' mean game length for the next hour: ', predicted_mean)
FROM {sql.forecasts_sql(sql.TIMED)}"""


def winner_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report of win-share comparisons and forecasts for every historical hour."""
    return history.publish_report(
        reports.build_winner_report(_load_hourly_totals(spark, data_dir)),
        output(spark, output_dir),
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the running-average forecast against trailing 24-hour and previous-hour forecasts."""
    return forecast.backtest(_load_hourly_totals(spark, data_dir))


FORECAST_BACKTEST_SQL = f"""
WITH hours AS (
    SELECT *, lag(window_start) OVER (PARTITION BY dataset ORDER BY window_start) AS previous
    FROM ({HOURLY_SUMMARY_BACKFILL_SQL})),
errors AS (
    SELECT h.dataset, method, h.window_start,
           sum(p.length_sum) / sum(p.n_games) - any_value(h.length_sum / h.n_games) AS length_error,
           sum(p.n_black) / sum(p.n_games) - any_value(h.n_black / h.n_games) AS black_error
    FROM (SELECT *, unnest(['running', 'last_24h', 'previous']) AS method,
                 unnest([TIMESTAMP '-infinity', window_start - INTERVAL 24 HOUR, previous]) AS since
          FROM hours) h
    JOIN hours p ON p.dataset = h.dataset AND p.window_start >= h.since AND p.window_start < h.window_start
    GROUP BY ALL)
SELECT dataset, method, count(*) AS n_hours, avg(abs(length_error)) AS length_mae,
       sqrt(avg(length_error ** 2)) AS length_rmse, avg(abs(black_error)) AS black_mae
FROM errors GROUP BY ALL"""


def smoothed_length_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's mean game length with exponential smoothing, and evaluate each smoothing factor."""
    return forecast.compute_smoothed_forecasts(_load_hourly_totals(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose mean game length or win shares are outliers for their dataset, using a z-test."""
    return comparison.unusual_hours(read_games(spark, data_dir))


UNUSUAL_HOURS_SQL = f"""
WITH measures AS (
    SELECT dataset, window_start, unnest(['length', 'black', 'white', 'none']) AS measure,
           unnest([game_length, (outcome = 'black')::INT, (outcome = 'white')::INT, (outcome = 'none')::INT]) AS x
    FROM {sql.TIMED})
SELECT dataset, window_start, measure, n_games, observed, expected, (observed - expected) * sqrt(n_games) / spread AS z
FROM (SELECT dataset, window_start, measure, count(*) AS n_games, avg(x) AS observed FROM measures GROUP BY ALL)
JOIN (SELECT dataset, measure, avg(x) AS expected, stddev_pop(x) AS spread FROM measures GROUP BY ALL
      HAVING min(x) < max(x)) USING (dataset, measure)
WHERE round(abs(z), 6) > 3"""


def detect_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each dataset's history at change points in game length or win shares, and return each segment's level."""
    return detect_regimes(read_games(spark, data_dir))


def history_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week regime changes in the months before the feed, to assess how long a baseline stays valid."""
    return detect_regimes(read_table(spark, data_dir, "game_history"), n_days=7)
