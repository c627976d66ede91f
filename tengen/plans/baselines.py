"""Queries that read the saved baselines, measure their staleness and update them incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tengen.jobs.history import add_to_totals
from tengen.operators.comparison import measure_baseline_staleness
from tengen.operators.deliveries import split_by_arrival
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import output
from tengen.sources.baselines import (
    get_active_entries,
    load_baselines,
    parse_lines,
    read_baselines,
)
from tengen.sources.tables import read_games, read_table


def read_saved_baselines(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    baseline_files: Sequence[str] | None = None,
) -> DataFrame:
    """Parse both saved baselines into typed rows, marking each line as used, blank, malformed or overridden."""
    return load_baselines(
        read_baselines(spark, data_dir, baseline_files), strict=strict
    )


READ_SAVED_BASELINES_SQL = f"""
SELECT kind, line_no,
       CASE WHEN text = '' THEN 'blank' WHEN dataset IS NULL THEN 'malformed' WHEN is_last THEN 'used'
            ELSE 'overridden' END AS status,
       dataset, label, value, share
FROM {sql.PARSED_LINES}"""


def baseline_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the saved baselines and the current games, including missing and obsolete entries."""
    entries = get_active_entries(
        parse_lines(read_table(spark, data_dir, "baseline_lines"))
    )
    return measure_baseline_staleness(read_games(spark, data_dir), entries)


BASELINE_STALENESS_SQL = f"""
SELECT kind, dataset, label, saved.figure AS saved_value, today.figure AS current_value,
       today.figure - saved.figure AS change
FROM {sql.SAVED_BASELINES} saved FULL JOIN {sql.baseline_sql(sql.MEASURED)} today USING (kind, dataset, label)"""


def incremental_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge deliveries into the stored totals in batches, and return the cumulative baseline for each day."""
    totals_dir = output(spark, output_dir)
    batches = split_by_arrival(read_games(spark, data_dir), n_loads)
    snapshots = [
        add_to_totals(batch, totals_dir, f"backlog-{index}")
        for index, batch in enumerate(batches)
    ]
    return snapshots[-1]


INCREMENTAL_BASELINE_SQL = f"""
SELECT dataset, load_day, d.n_games AS n_new, (sum(d.n_games) OVER w)::BIGINT AS n_games,
       max(length_max) OVER w AS length_max, min(length_min) OVER w AS length_min,
       (sum(length_sum) OVER w // sum(d.n_games) OVER w)::BIGINT AS length_mean,
       (sum(n_black) OVER w / sum(d.n_games) OVER w)::FLOAT AS black_share,
       (sum(n_white) OVER w / sum(d.n_games) OVER w)::FLOAT AS white_share,
       (sum(n_none) OVER w / sum(d.n_games) OVER w)::FLOAT AS none_share
FROM (SELECT dataset, arrival_time::DATE AS load_day, {sql.TOTALS} FROM {sql.MEASURED} GROUP BY ALL) d
WINDOW w AS (PARTITION BY dataset ORDER BY load_day)"""
