"""Entry point for running the four main jobs on a directory tree of game files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tengen import schemas
from tengen.functions import paths
from tengen.functions.clock import DEFAULT_DELAY_SECONDS, validate_delay
from tengen.jobs import online
from tengen.jobs.ingest import ingest_files
from tengen.jobs.offline import analyse_offline
from tengen.operators.parsing import MODIFIED, check_event_time
from tengen.operators.sampling import DEFAULT_FRACTION, LIVE_SEED, check_fraction
from tengen.sources.baselines import (
    KINDS,
    read_baseline_files,
    read_published_baselines,
)
from tengen.sources.store import Store
from tengen.streaming.feeds import Feeds, stored_feed
from tengen.streaming.runs import LiveJob, StreamRun

LIVE_JOB_NAMES = ("analyze", "compare", "predict")
JOB_NAMES = ("offline", *LIVE_JOB_NAMES)


def parse_job_names(jobs: str) -> list[str]:
    """Parse ``all`` or a comma-separated list into distinct job names in execution order, ignoring case and spaces."""
    names = {name.strip().lower() for name in jobs.split(",")}
    if names == {"all"}:
        return list(JOB_NAMES)
    if unknown := sorted(names.difference(JOB_NAMES)):
        raise ValueError(
            f"Unknown jobs {unknown}; give 'all' or some of {', '.join(JOB_NAMES)}"
        )
    return [name for name in JOB_NAMES if name in names]


def baselines_for(
    spark: SparkSession, output_dir: str, baseline_files: Sequence[str] | None = None
) -> DataFrame:
    """Read baseline lines from the given length and winner files, or else the offline output in ``output_dir``."""
    if baseline_files is None:
        return read_published_baselines(spark, f"{output_dir}/offline")
    return read_baseline_files(spark, dict(zip(KINDS, baseline_files, strict=True)))


def start_live_job(
    name: str,
    feeds: Feeds,
    run: StreamRun,
    read_baselines: Callable[[], DataFrame],
    delay_seconds: int,
) -> LiveJob:
    """Start one of ``LIVE_JOB_NAMES``, or ``all`` of them in one pass. Only ``compare`` and ``all`` read baselines."""
    if name in ("compare", "all"):
        start_job = (
            online.start_comparison if name == "compare" else online.start_all_reports
        )
        return start_job(feeds, run, read_baselines(), delay_seconds, run.strict)
    return {"analyze": online.start_analysis, "predict": online.start_prediction}[name](
        feeds, run, delay_seconds
    )


def run_jobs(
    files: DataFrame,
    output_dir: str,
    jobs: str = "all",
    fraction: float = DEFAULT_FRACTION,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    strict: bool = False,
    event_time: str = MODIFIED,
    baseline_files: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Run the selected jobs sequentially, each writing to ``output_dir/<job>``, and return their results by name.

    Inputs are validated as far as possible before the first job starts. The streaming jobs replay games in
    ``event_time`` order (see ``ingest_files``) from a shared sample that is parsed once. Compare reads its baselines
    with ``baselines_for``, and analyze finishes by consolidating its lines into two files in ``output_dir``.
    """
    spark = files.sparkSession
    job_names = parse_job_names(jobs)
    check_fraction(fraction)
    validate_delay(delay_seconds)
    check_event_time(files, event_time)
    offline_dir = f"{output_dir}/offline"
    read_baselines = partial(baselines_for, spark, output_dir, baseline_files)
    if "compare" in job_names and (baseline_files or "offline" not in job_names):
        read_baselines()
    if files.filter(paths.corpus(col("path")).isNotNull()).isEmpty():
        raise FileNotFoundError(
            f"There are no games to analyze: neither {' nor '.join(paths.CORPORA)} exists"
        )

    results = {}
    if "offline" in job_names:
        results["offline"] = analyse_offline(
            files, offline_dir, fraction, strict=strict
        )
    live_job_names = [name for name in job_names if name in LIVE_JOB_NAMES]
    if not live_job_names:
        return results

    # The streaming jobs draw their own sample, so the offline job's games can only be reused for the full dataset.
    games_dir = offline_dir
    if fraction < 1 or event_time != MODIFIED or "offline" not in job_names:
        games_dir = f"{output_dir}/live_games"
        ingest_files(files, games_dir, fraction, LIVE_SEED, strict, event_time)
    feed = stored_feed(
        spark, Store(spark, games_dir).latest().path("games"), schemas.GAMES
    )

    for name in live_job_names:
        run = StreamRun(spark, f"{output_dir}/{name}", fresh=True, strict=strict)
        results[name] = start_live_job(
            name, feed, run, read_baselines, delay_seconds
        ).finish()
        if name == "analyze":
            online.publish_hourly_files(run, output_dir)
    return results
