"""Streaming jobs that report on each hourly window as it closes: analyze, compare, predict and drift alerts.

Each ``start_`` function returns a running ``LiveJob``. State carried between windows is written in the same commit
as the job's output, so the two stay consistent after a restart. With multiple feeds, a window closes once every feed
has advanced past it or ended.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, max_by, struct

from tengen.functions.clock import DEFAULT_DELAY_SECONDS
from tengen.functions.lines import (
    format_comparison_line,
    format_forecast_line,
    format_stat_line,
)
from tengen.operators.comparison import compare_with_baselines, detect_hourly_drift
from tengen.operators.forecast import unpivot_forecasts, compute_running_forecasts
from tengen.operators.statistics import unpivot_stats, roll_up_totals
from tengen.schemas import DATASET_TOTALS, HOURLY_TOTALS
from tengen.session import cached
from tengen.sources.baselines import (
    KINDS,
    get_active_entries,
    load_baselines,
    stat_value,
    publish_stat_files,
    with_stat_lines,
    write_stat_lines,
)
from tengen.sources.console import print_lines
from tengen.sources.store import Commit
from tengen.streaming.feeds import Feeds, as_named_feeds
from tengen.streaming.runs import LiveJob, StreamRun
from tengen.streaming.windows import closed_hours, closed_hours_and_rejects

HOURLY_FILES = {kind: f"hourly_{kind}.txt" for kind in KINDS}

_REJECTS_SCHEMA = "path string, dataset string, reason string, window_start timestamp"
_COMPARISONS_SCHEMA = "dataset string, window_start timestamp, label string, stream_value double, batch_value double, diff double"
_FORECASTS_SCHEMA = (
    "dataset string, window_start timestamp, forecast_for timestamp, "
    "observed_mean bigint, observed_black float, observed_white float, observed_none float, "
    "predicted_mean bigint, predicted_black float, predicted_white float, predicted_none float"
)
_DRIFTS_SCHEMA = "dataset string, window_start timestamp, direction string, run_hours int, hour_mean bigint, baseline_mean bigint"

_SORT_COLUMNS = ("window_start", "dataset", "label")


@dataclass(frozen=True)
class _ReportSpec:
    """Callbacks and output tables for processing each batch of closed hourly windows.

    ``write`` appends to the ``growing`` tables and overwrites the ``replaced`` ones, ``complete`` derives text outputs
    from a commit's tables, and ``announce`` prints a commit's results once it is published.
    """

    write: Callable[[DataFrame, Commit], None]
    results: Callable[[], DataFrame]
    growing: Sequence[str]
    replaced: Sequence[str] = ()
    complete: Callable[[Commit], None] = lambda commit: None
    announce: Callable[[Commit], None] = lambda commit: None


def _start(
    feeds: Feeds,
    run: StreamRun,
    delay_seconds: int,
    *reports: _ReportSpec,
    results: Callable[[], DataFrame] | None = None,
) -> LiveJob:
    """Start a job that writes all reports in a single commit for each batch that closes hourly windows.

    If every feed contains parsed files with a ``reason`` column, rejected files are appended to the ``rejects`` table.
    """
    has_rejects = all(
        "reason" in feed.rows.columns for feed in as_named_feeds(feeds).values()
    )
    append_tables = [name for report in reports for name in report.growing] + (
        ["rejects"] if has_rejects else []
    )
    overwrite_tables = [name for report in reports for name in report.replaced]

    def write_text_outputs(commit: Commit) -> None:
        for report in reports:
            report.complete(commit)

    def write_batch(closed_windows: DataFrame, commit: Commit) -> None:
        if has_rejects:
            is_rejected = col("reason").isNotNull()
            commit.write(
                "rejects",
                closed_windows.filter(is_rejected).select(
                    "path", "dataset", "reason", "window_start"
                ),
            )
            closed_windows = closed_windows.filter(~is_rejected).drop("path", "reason")
        for report in reports:
            report.write(closed_windows, commit)
        write_text_outputs(commit)

    def publish_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch) as closed_windows:
            if closed_windows.count() == 0:
                return
            with run.store.commit(tag) as commit:
                write_batch(closed_windows, commit)
        for report in reports:
            report.announce(commit)
        run.store.compact(append_tables, overwrite_tables, write_text_outputs)

    stream = (closed_hours_and_rejects if has_rejects else closed_hours)(
        feeds, run, delay_seconds
    )
    return run.start_batches(
        stream, publish_batch, results or reports[0].results, small_state=True
    )


def _build_analysis_report(run: StreamRun) -> _ReportSpec:
    def write_batch(hours: DataFrame, commit: Commit) -> None:
        commit.write("hours", hours)

    def write_text_outputs(commit: Commit) -> None:
        write_stat_lines(
            commit, unpivot_stats(commit.read("hours", HOURLY_TOTALS)), _SORT_COLUMNS
        )

    def print_report(commit: Commit) -> None:
        print_lines(
            with_stat_lines(
                unpivot_stats(commit.read("hours", HOURLY_TOTALS)).orderBy(
                    *_SORT_COLUMNS
                )
            )
        )

    return _ReportSpec(
        write_batch,
        lambda: unpivot_stats(read_published_hours(run)),
        ["hours"],
        complete=write_text_outputs,
        announce=print_report,
    )


def _build_comparison_report(
    run: StreamRun, baseline_lines: DataFrame, strict: bool
) -> _ReportSpec:
    baselines = run.pinned(
        "baselines",
        lambda: get_active_entries(load_baselines(baseline_lines, strict=strict)),
    )

    def write_batch(hours: DataFrame, commit: Commit) -> None:
        commit.write("comparisons", compare_with_baselines(hours, baselines))

    def print_report(commit: Commit) -> None:
        line = format_comparison_line(
            *map(col, ("dataset", "label", "stream_value", "batch_value"))
        )
        print_lines(
            commit.read("comparisons", _COMPARISONS_SCHEMA)
            .orderBy(*_SORT_COLUMNS)
            .withColumn("line", line)
        )

    return _ReportSpec(
        write_batch,
        lambda: run.store.read_all("comparisons", _COMPARISONS_SCHEMA),
        ["comparisons"],
        announce=print_report,
    )


def _format_forecast_lines(forecasts: DataFrame) -> DataFrame:
    """Format two lines per hour and metric: the observed value, then the forecast."""
    dataset, label = col("dataset"), col("label")
    lines = array(
        format_stat_line(dataset, label, col("observed")),
        format_forecast_line(dataset, label, col("predicted")),
    )
    return unpivot_forecasts(forecasts.orderBy("window_start", "dataset")).select(
        explode(lines).alias("line")
    )


def _build_prediction_report(run: StreamRun) -> _ReportSpec:
    def write_batch(hours: DataFrame, commit: Commit) -> None:
        previous_totals = run.store.read_latest("totals", DATASET_TOTALS)
        commit.write("forecasts", compute_running_forecasts(hours, previous_totals))
        commit.write(
            "totals",
            roll_up_totals(previous_totals.unionByName(hours.drop("window_start"))),
        )

    def print_report(commit: Commit) -> None:
        print_lines(_format_forecast_lines(commit.read("forecasts", _FORECASTS_SCHEMA)))

    def read_results() -> DataFrame:
        return run.store.read_all("forecasts", _FORECASTS_SCHEMA)

    return _ReportSpec(
        write_batch, read_results, ["forecasts"], ["totals"], announce=print_report
    )


def read_published_hours(run: StreamRun) -> DataFrame:
    """Read all hourly totals emitted by an analyze run."""
    return run.store.read_all("hours", HOURLY_TOTALS)


def read_rejected_files(run: StreamRun) -> DataFrame:
    """Read the files rejected by a run over parsed files, for the windows closed so far."""
    return run.store.read_all("rejects", _REJECTS_SCHEMA)


def publish_hourly_files(run: StreamRun, results_dir: str) -> DataFrame:
    """Consolidate an analyze run's output into the two ``HOURLY_FILES``, overwriting any existing files.

    Returns ``(kind, line_no, line)`` rows read back from the files. Lines are sorted by hour, dataset and label.
    """
    paths = {
        kind: f"{results_dir.rstrip('/')}/{name}" for kind, name in HOURLY_FILES.items()
    }
    return publish_stat_files(
        unpivot_stats(read_published_hours(run)), _SORT_COLUMNS, paths
    )


def start_analysis(
    feeds: Feeds, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> LiveJob:
    """Print hourly length statistics and win rates, and append them to the ``length`` and ``winner`` text outputs.

    The underlying totals are appended to the ``hours`` table, so late games can be merged in afterwards.
    """
    return _start(feeds, run, delay_seconds, _build_analysis_report(run))


def start_comparison(
    feeds: Feeds,
    run: StreamRun,
    baseline_lines: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    strict: bool = False,
) -> LiveJob:
    """Print each hourly metric with its baseline and append the pair to ``comparisons``.

    Both baselines are validated before the job starts (see ``load_baselines``) and pinned for the entire run.
    """
    return _start(
        feeds, run, delay_seconds, _build_comparison_report(run, baseline_lines, strict)
    )


def start_prediction(
    feeds: Feeds, run: StreamRun, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> LiveJob:
    """Print hourly mean length and win rates with the next hour's forecast, and append them to ``forecasts``."""
    return _start(feeds, run, delay_seconds, _build_prediction_report(run))


def combine_job_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Join the analyze, compare and predict results into one row per dataset, hour and label."""
    join_keys = ["dataset", "window_start", "label"]
    observed = results["analyze"].select(*join_keys, stat_value().alias("observed"))
    compared = results["compare"].select(
        *join_keys, col("batch_value").alias("baseline"), "diff"
    )
    predicted = unpivot_forecasts(results["predict"]).select(
        *join_keys, col("predicted").alias("forecast")
    )
    return observed.join(compared, join_keys, "left").join(predicted, join_keys, "left")


def start_all_reports(
    feeds: Feeds,
    run: StreamRun,
    baseline_lines: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    strict: bool = False,
) -> LiveJob:
    """Run analyze, compare and predict in one pass over the feeds. ``combine_job_results`` joins their results."""
    reports = {
        "analyze": _build_analysis_report(run),
        "compare": _build_comparison_report(run, baseline_lines, strict),
        "predict": _build_prediction_report(run),
    }

    def read_results() -> DataFrame:
        return combine_job_results(
            {name: report.results() for name, report in reports.items()}
        )

    return _start(feeds, run, delay_seconds, *reports.values(), results=read_results)


def start_drift_alerts(
    feeds: Feeds,
    run: StreamRun,
    baseline_lines: DataFrame,
    min_hours: int = 3,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> LiveJob:
    """Append to ``alerts`` each hour where a dataset's mean length has been off baseline for at least ``min_hours``."""
    baselines = run.pinned(
        "baselines",
        lambda: get_active_entries(load_baselines(baseline_lines, kinds=["length"])),
    )

    def write_batch(hours: DataFrame, commit: Commit) -> None:
        previous_drifts = run.store.read_latest("last_drifts", _DRIFTS_SCHEMA)
        drifts = detect_hourly_drift(hours, baselines, previous_drifts)
        commit.write("alerts", drifts.filter(col("run_hours") >= min_hours))
        latest_drift = max_by(struct("*"), "window_start").alias("last")
        commit.write(
            "last_drifts",
            previous_drifts.unionByName(drifts)
            .groupBy("dataset")
            .agg(latest_drift)
            .select("last.*"),
        )

    alert_report = _ReportSpec(
        write_batch,
        lambda: run.store.read_all("alerts", _DRIFTS_SCHEMA),
        ["alerts"],
        ["last_drifts"],
    )
    return _start(feeds, run, delay_seconds, alert_report)
