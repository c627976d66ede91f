"""Batch jobs that maintain aggregate tables and text exports of historical games."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tengen.functions.clock import utc_date
from tengen.functions.lines import format_game_line
from tengen.functions.totals import RUNNING_TOTALS
from tengen.operators.deliveries import compute_corrected_hours, describe_corrections
from tengen.operators.forecast import with_running_totals
from tengen.operators.statistics import (
    dataset_totals,
    hourly_totals,
    roll_up_totals,
    filter_timed_games,
)
from tengen.schemas import HOURLY_TOTALS
from tengen.sources.scratch import save
from tengen.sources.store import Commit, Store

HOUR_KEY = ["dataset", "window_start"]


def _upsert_load_totals(
    totals: DataFrame, load_id: str, store: Store, commit: Commit, table_name: str
) -> DataFrame:
    """Upsert a load's totals into the table, replacing any existing rows with the same ``load_id``."""
    current_load = totals.withColumn("load_id", lit(load_id))
    other_loads = store.read_latest(table_name, current_load.schema).filter(
        col("load_id") != load_id
    )
    return commit.write(table_name, other_loads.unionByName(current_load))


def upsert_hours(totals: DataFrame, output_dir: str) -> DataFrame:
    """Upsert hourly totals into the ``hours`` table by ``HOUR_KEY`` and return the updated table."""
    store = Store(totals.sparkSession, output_dir)
    totals = totals.select(*HOURLY_TOTALS.names)
    if not store.is_empty():
        totals = save(totals, "hours").rows
        totals = (
            store.read_latest("hours", HOURLY_TOTALS)
            .join(totals, HOUR_KEY, "left_anti")
            .unionByName(totals)
        )
    with store.commit() as commit:
        return commit.write("hours", totals)


def repair_late_hours(
    published: DataFrame, late_games: DataFrame, output_dir: str, load_id: str
) -> DataFrame:
    """Merge late-arriving games into the published hourly totals and return the corrections for each affected hour.

    ``published`` is the output of the analyze job (``online.read_published_hours``). ``late_games`` is a load of the
    rows it dropped, as written by the late-data capture. The ``hours`` table receives every hour, corrected as needed.
    Late totals are upserted by ``load_id``: new IDs accumulate, and reusing an ID replaces that load's totals.
    """
    store = Store(published.sparkSession, output_dir)
    with store.commit() as commit:
        late = roll_up_totals(
            _upsert_load_totals(
                hourly_totals(late_games), load_id, store, commit, "late_totals"
            ),
            "window_start",
        )
        on_time = published.select(*HOURLY_TOTALS.names).withColumn("late", lit(False))
        combined = on_time.unionByName(late.withColumn("late", lit(True)))
        commit.write("hours", roll_up_totals(combined, "window_start"))
        return commit.write(
            "corrections", describe_corrections(compute_corrected_hours(combined))
        )


def add_to_totals(deliveries: DataFrame, output_dir: str, load_id: str) -> DataFrame:
    """Merge a load into the stored totals per dataset and arrival date, and return each day's cumulative baseline.

    Totals are stored per ``load_id`` and rolled up, so same-day loads accumulate without rereading earlier games.
    Reusing a ``load_id`` replaces that load's totals, which makes reruns idempotent.
    """
    store = Store(deliveries.sparkSession, output_dir)
    load_totals = dataset_totals(deliveries, utc_date("arrival_time").alias("load_day"))
    with store.commit() as commit:
        totals = _upsert_load_totals(load_totals, load_id, store, commit, "totals")
    return with_running_totals(roll_up_totals(totals, "load_day"), "load_day").select(
        "dataset",
        "load_day",
        col("n_games").alias("n_new"),
        *(
            RUNNING_TOTALS[name].alias(name)
            for name in ("n_games", "length_max", "length_min")
        ),
        RUNNING_TOTALS.mean().alias("length_mean"),
        *RUNNING_TOTALS.shares(),
    )


def export_games(games: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``games`` text export with one line per game, and return the games with a ``line`` column."""
    lines = filter_timed_games(games).withColumn("line", format_game_line())
    with Store(games.sparkSession, output_dir).commit() as commit:
        commit.write_lines("games", lines)
    return lines


def publish_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``lines`` table and its time-ordered ``report`` text export, and return the table."""
    with Store(lines.sparkSession, output_dir).commit() as commit:
        stored = commit.write("lines", lines)
        commit.write_lines(
            "report",
            stored.orderBy(
                "window_start", *stored.drop("window_start", "line").columns
            ),
        )
    return stored
