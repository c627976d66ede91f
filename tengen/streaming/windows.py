"""Stateful streaming aggregations over feeds.

Windows are defined on event time but watermarked on arrival time: an hourly window closes once the feed's arrival
time passes the window end plus the allowed delay. Lateness is therefore a property of the row itself. Results do not
depend on batch sizes or restarts, and a single future-dated game cannot close other windows prematurely.

All state is managed by Spark's built-in aggregations, which partially aggregate in each task before the shuffle.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lit,
    percentile_approx,
    session_window,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from tengen.functions.clock import (
    MIN_TIMESTAMP_MICROS,
    DEFAULT_DELAY_SECONDS,
    MICROS_PER_SECOND,
    validate_delay,
    is_late,
    micros_between,
)
from tengen.functions.totals import TOTAL_COLUMNS, game_totals
from tengen.operators.deliveries import ARRIVAL_ORDER, group_by_game
from tengen.operators.players import appearances
from tengen.operators.statistics import roll_up_totals, filter_timed_games
from tengen.streaming.feeds import Feed, Feeds, as_named_feeds
from tengen.streaming.runs import StreamRun, from_stream_time, to_stream_time


def _drop_late_rows(df: DataFrame, late_condition: Column, name: str) -> DataFrame:
    """Drop late rows, convert ``event_time`` to stream time and apply the arrival-time watermark to it.

    The late row count and latest arrival time are reported under ``name`` in the query progress. Observing them also
    stops Spark from pushing downstream filters below the watermark, where they would drop the end-of-input row.
    """
    latest = coalesce(
        F.max(unix_micros("arrival_time")), lit(MIN_TIMESTAMP_MICROS)
    ).alias("newest_arrival")
    observed_df = df.withColumn("late", late_condition).observe(
        name, count_if("late").alias("n_late"), latest
    )
    on_time_df = observed_df.filter(~col("late")).drop("late", "arrival_time", "clock")
    shifted_df = on_time_df.withColumn("event_time", to_stream_time("event_time"))
    # Spark identifies the watermark column by its metadata.
    return shifted_df.withMetadata("event_time", df.schema["clock"].metadata)


def _union_on_time_rows(
    feeds: Feeds, run: StreamRun, delay_seconds: int, *extra_columns: str
) -> DataFrame:
    """Union the rows from all feeds that arrive before their hourly window closes, with the feed name as ``source``.

    Each feed has its own watermark, so a window stays open until the slowest feed has passed it or ended.
    """
    late_condition = is_late(delay_seconds)
    source_dfs = []
    columns = (
        "dataset",
        "game_length",
        "winner",
        "event_time",
        "arrival_time",
        *extra_columns,
    )
    for name, feed in as_named_feeds(feeds).items():
        watermarked_df = run.clocked(
            feed.transform(lambda df: df.select(*columns)), delay_seconds, name
        )
        source_dfs.append(
            _drop_late_rows(watermarked_df, late_condition, name).withColumn(
                "source", lit(name)
            )
        )
    return reduce(DataFrame.unionByName, source_dfs)


def filter_on_time_games(feeds: Feeds, run: StreamRun, delay_seconds: int) -> DataFrame:
    """Return games that have a dataset, length and event time, and arrive before their hourly window closes."""
    return filter_timed_games(_union_on_time_rows(feeds, run, delay_seconds))


def _aggregate_by_hour(games_df: DataFrame, *aggregates: Column) -> DataFrame:
    return games_df.groupBy("dataset", window("event_time", "1 hour")).agg(*aggregates)


def _with_window_start(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn(
        "window", from_stream_time("window.start")
    ).withColumnRenamed("window", "window_start")


def closed_hours(
    feeds: Feeds, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Compute hourly totals, emitting each window once when it closes."""
    return _with_window_start(
        _aggregate_by_hour(
            filter_on_time_games(feeds, run, delay_seconds), *game_totals()
        )
    )


def closed_hours_and_rejects(
    feeds: Feeds, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Compute ``closed_hours`` for feeds of parsed files, plus one row per rejected file in each window.

    Only reject rows have a ``path`` and a ``reason``. A single query produces both, so each file is parsed once.
    """
    files_df = _union_on_time_rows(feeds, run, delay_seconds, "file_name", "reason")
    path = when(col("reason").isNotNull(), col("file_name")).alias("path")
    return _with_window_start(
        files_df.groupBy("dataset", window("event_time", "1 hour"), path, "reason").agg(
            *game_totals()
        )
    )


def merge_hourly_totals(
    feeds: Mapping[str, Feed],
    run: StreamRun,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Compute ``closed_hours`` across named feeds, with an ``n_from_<name>`` count per feed."""
    counts = [count_if(col("source") == name).alias(f"n_from_{name}") for name in feeds]
    return _with_window_start(
        _aggregate_by_hour(
            filter_on_time_games(feeds, run, delay_seconds), *game_totals(), *counts
        )
    )


def trailing_totals(
    feed: Feed,
    run: StreamRun,
    window_hours: int = 24,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Compute totals over sliding windows of ``window_hours`` that end on each full hour (``window_end``).

    The sliding windows roll up closed hourly windows, so they replicate hourly totals rather than individual games.
    """
    hourly_df = _aggregate_by_hour(
        filter_on_time_games(feed, run, delay_seconds), *game_totals()
    )
    trailing_df = roll_up_totals(
        hourly_df, window("window", f"{window_hours} hours", "1 hour")
    )
    return trailing_df.select(
        "dataset", from_stream_time("window.end").alias("window_end"), *TOTAL_COLUMNS
    )


def hourly_length_quantiles(
    feed: Feed, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Compute the game count and approximate p50 and p90 game length (0.1% rank error) per closed hourly window."""
    quantiles = percentile_approx("game_length", [0.5, 0.9], accuracy=1000)
    aggregates = [
        count("*").alias("n_games"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
    ]
    return _with_window_start(
        _aggregate_by_hour(filter_on_time_games(feed, run, delay_seconds), *aggregates)
    )


def sessionize_player_games(
    feed: Feed,
    run: StreamRun,
    gap_minutes: int = 30,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Sessionize each player's games with a gap of ``gap_minutes``, dropping games delayed beyond ``delay_seconds``.

    Games are first repartitioned by player and hour, so task size does not depend on input file size. Each task then
    merges its partial sessions locally, so a continuously active bot shuffles only one row per hour.
    """
    validate_delay(delay_seconds)
    columns = [
        "black_player",
        "white_player",
        "winner",
        "game_length",
        "event_time",
        "arrival_time",
    ]
    # A game delayed by exactly the allowed amount is still on time, so the watermark delay must be slightly longer.
    watermarked_df = run.clocked(
        feed.transform(lambda df: df.select(*columns)), delay_seconds + 1
    )
    games_df = _drop_late_rows(
        watermarked_df,
        micros_between("event_time", "arrival_time")
        > delay_seconds * MICROS_PER_SECOND,
        "feed",
    )
    return (
        appearances(games_df)
        .filter(col("player").isNotNull())
        .select("player", "event_time", "won", "game_length")
        .repartition("player", floor(unix_seconds("event_time") / 3600))
        .groupBy("player", session_window("event_time", f"{gap_minutes} minutes"))
        .agg(
            from_stream_time(F.min("event_time")).alias("session_start"),
            from_stream_time(F.max("event_time")).alias("session_end"),
            count("*").alias("n_games"),
            count_if("won").alias("n_wins"),
            F.sum(zeroifnull("game_length")).alias("total_moves"),
        )
        .drop("session_window")
    )


def get_first_deliveries(deliveries_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate games to their first delivery, as ``file_name`` and ``columns``. Requires output mode ``update``.

    ``dropDuplicates`` would keep an arbitrary delivery within a micro-batch. This keeps the earliest, and emits it
    only in the batch where the game first appears. State is one row per game and never expires.
    """
    batch_time = current_timestamp()
    games_df = group_by_game(deliveries_df.withColumn("batch_time", batch_time)).agg(
        F.min(struct(*ARRIVAL_ORDER, *columns)).alias("version"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return games_df.filter("is_new").select(
        "file_name", *(f"version.{name}" for name in columns)
    )
