"""Streaming jobs that incrementally maintain a table. Each ``start_`` function returns a running ``LiveJob``."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tengen.functions.arithmetic import integer_divide
from tengen.functions.clock import (
    DEFAULT_DELAY_SECONDS,
    hour_start,
    is_late,
    micros_past_close,
)
from tengen.functions.totals import outcome, weighted_totals
from tengen.jobs.history import HOUR_KEY
from tengen.jobs.hourly_tables import HourlyTable, distinct_days
from tengen.jobs.merge import MergedGames, upsert_deliveries
from tengen.operators.sampling import DEFAULT_FRACTION, LIVE_SEED, thin
from tengen.operators.statistics import (
    to_baseline_stats,
    dataset_totals,
    hourly_totals,
    roll_up_totals,
    summary_columns,
    filter_timed_games,
)
from tengen.schemas import HOURLY_TOTALS
from tengen.session import cached
from tengen.sources.baselines import write_baselines
from tengen.sources.store import Commit
from tengen.streaming import windows
from tengen.streaming.feeds import Feed
from tengen.streaming.runs import LiveJob, StreamRun

# Versions to retain for tables overwritten on every batch, so in-flight reads of an older version can finish.
VERSIONS_KEPT = 20

_BASELINE = "dataset string, label string, value bigint, share float"
_TALLY_KEY = (*HOUR_KEY, "game_length", "winner")
_TALLIES = (
    "dataset string, window_start timestamp, game_length int, winner string, n bigint"
)


def start_late_capture(
    feed: Feed, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> LiveJob:
    """Write the late deliveries that the hourly jobs drop, with all their columns plus window start and lateness."""
    late_deliveries = filter_timed_games(run.read(feed)).filter(is_late(delay_seconds))
    lateness_columns = {
        "window_start": hour_start("event_time"),
        "late_by_ms": integer_divide(micros_past_close(delay_seconds), 1000),
    }
    return run.start_table(late_deliveries.withColumns(lateness_columns))


def start_sampling(
    feed: Feed,
    run: StreamRun,
    fraction: float = DEFAULT_FRACTION,
    seed: int = LIVE_SEED,
) -> LiveJob:
    """Write a deterministic sample of the feed's games."""
    return run.start_table(thin(run.read(feed), fraction, seed))


def start_merged_hours(
    feeds: Mapping[str, Feed],
    run: StreamRun,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> LiveJob:
    """Write hourly totals across several named feeds. ``run.end_input(name)`` stops a feed from blocking the others."""
    return run.start_table(
        windows.merge_hourly_totals(feeds, run, delay_seconds), small_state=True
    )


def start_trailing_stats(
    feed: Feed,
    run: StreamRun,
    n_hours: int = 24,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> LiveJob:
    """Write statistics over a trailing window of ``n_hours`` that slides hourly."""
    totals = windows.trailing_totals(feed, run, n_hours, delay_seconds)
    return run.start_table(
        totals.select("dataset", "window_end", *summary_columns()), small_state=True
    )


def start_length_quantiles(
    feed: Feed, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> LiveJob:
    """Write the hourly median and 90th percentile of game length."""
    return run.start_table(
        windows.hourly_length_quantiles(feed, run, delay_seconds), small_state=True
    )


def start_player_sessions(
    feed: Feed,
    run: StreamRun,
    gap_minutes: int = 30,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> LiveJob:
    """Write each player's sessions as they close."""
    return run.start_table(
        windows.sessionize_player_games(feed, run, gap_minutes, delay_seconds)
    )


def _make_overwrite_sink(
    run: StreamRun, write_batch: Callable[[DataFrame, Commit], None]
) -> Callable[[DataFrame, str], None]:
    """Build a sink where each batch's commit replaces the previous one, which ``write_batch`` still sees as latest."""

    def publish_batch(batch: DataFrame, tag: str) -> None:
        with run.store.commit(tag) as commit:
            write_batch(batch, commit)
        run.store.retire(VERSIONS_KEPT)

    return publish_batch


def start_live_baseline(feed: Feed, run: StreamRun) -> LiveJob:
    """Publish cumulative baselines after each batch, using the same layout as the offline job."""

    def read_results() -> DataFrame:
        return run.store.read_latest("stats", _BASELINE)

    def write_batch(totals: DataFrame, commit: Commit) -> None:
        write_baselines(commit, to_baseline_stats(totals))

    running_totals = dataset_totals(run.read(feed))
    return run.start_batches(
        running_totals,
        _make_overwrite_sink(run, write_batch),
        read_results,
        "complete",
        small_state=True,
    )


def start_distinct_hours(feed: Feed, run: StreamRun) -> LiveJob:
    """Maintain the ``hours`` table, deduplicating games to their first delivery. Late games are never dropped."""
    hours_table = HourlyTable(run.store, "hours", HOURLY_TOTALS)

    def write_batch(new_games: DataFrame, commit: Commit) -> None:
        with cached(hourly_totals(new_games)) as new_totals:
            affected_days = distinct_days(new_totals)
            hours_table.replace(
                affected_days,
                roll_up_totals(
                    hours_table.read(affected_days).unionByName(new_totals),
                    "window_start",
                ),
                commit,
            )

    first_deliveries = windows.get_first_deliveries(
        run.read(feed), "dataset", "game_length", "winner", "event_time"
    )
    return run.start_batches(
        first_deliveries,
        _make_overwrite_sink(run, write_batch),
        hours_table.read,
        "update",
    )


def _to_count_deltas(games: DataFrame, delta: int) -> DataFrame:
    columns = (
        "dataset",
        hour_start("event_time"),
        "game_length",
        outcome(col("winner")),
        lit(delta).cast("long"),
    )
    return filter_timed_games(games).select(*columns).toDF(*_TALLY_KEY, "n")


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_TALLY_KEY).agg(F.sum("n").alias("n")).filter(col("n") != 0)


def start_corrected_hours(feed: Feed, run: StreamRun) -> LiveJob:
    """Maintain the ``hours`` table, counting only the latest version of each game.

    A max aggregate cannot be retracted when a game is corrected, so game counts are kept by hour, length and winner.
    Each batch subtracts its games' old versions and adds the new ones, then recomputes the affected days' hourly
    totals from the counts without reading any other games. Hours with no remaining games are removed.
    """
    counts_table = HourlyTable(run.store, "tallies", _TALLIES)
    hours_table = HourlyTable(run.store, "hours", HOURLY_TOTALS)

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        games = MergedGames.latest(run.store)
        games.merge(deliveries, commit)
        with cached(games.look_up(deliveries)) as old_versions:
            deltas = _to_count_deltas(old_versions, -1).union(
                _to_count_deltas(upsert_deliveries(old_versions, deliveries), 1)
            )
            net_deltas = commit.write("changes", _sum_count_deltas(deltas))
        affected_days = distinct_days(net_deltas)
        updated_counts = counts_table.replace(
            affected_days,
            _sum_count_deltas(counts_table.read(affected_days).union(net_deltas)),
            commit,
        )
        hours_table.replace(
            affected_days,
            updated_counts.groupBy(*HOUR_KEY).agg(*weighted_totals("n")),
            commit,
        )

    return run.start_batches(
        run.read(feed), _make_overwrite_sink(run, write_batch), hours_table.read
    )
