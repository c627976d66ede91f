"""Entry points for running the offline, analyze, compare and predict jobs, individually or together."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tengen.functions.clock import DEFAULT_DELAY_SECONDS
from tengen.functions.totals import OUTCOMES, RUNNING_TOTALS, game_totals
from tengen.jobs import online
from tengen.jobs.archives import collect_archives, unpacked_files
from tengen.jobs.ingest import ingest_files
from tengen.jobs.offline import analyse_offline, analyse_samples
from tengen.jobs.runner import run_jobs
from tengen.operators.forecast import with_running_totals
from tengen.operators.parsing import PLAYED_ON
from tengen.operators.statistics import hourly_totals, summary_columns
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import fresh_run, output
from tengen.sources.baselines import read_baselines
from tengen.sources.store import Store
from tengen.sources.tables import read_game_files, read_table, table_path
from tengen.streaming.corpora import (
    read_corpus_feeds_from_table,
    read_corpus_feeds_from_tree,
)
from tengen.streaming.feeds import table_feed


def offline_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute, save and print each dataset's game length statistics and win shares from all of its game files."""
    return analyse_offline(
        read_game_files(spark, data_dir),
        output(spark, output_dir),
        fraction=1,
        strict=strict,
    )


OFFLINE_ANALYSIS_SQL = (
    f"SELECT dataset, label, value, share FROM {sql.baseline_sql(sql.CORPUS_GAMES)}"
)


def offline_analysis_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = (1, 10),
) -> DataFrame:
    """Run the offline job on exact-size samples of each corpus, parsing only the sampled files."""
    output_root = output(spark, output_dir)
    sample_dirs = {
        percent / 100: f"{output_root}/percent-{percent}" for percent in percents
    }
    stats = analyse_samples(read_game_files(spark, data_dir), sample_dirs)
    results = (
        stats[percent / 100].select(lit(percent).alias("percent"), "*")
        for percent in percents
    )
    return reduce(DataFrame.union, results)


_SAMPLED_GAMES = f"""(
    FROM {sql.CORPUS_GAMES} JOIN (
        SELECT path, "percent"
        FROM (SELECT path, unnest([1, 10]) AS "percent" FROM sgf_files WHERE {sql.IS_CORPUS_GAME})
        WINDOW corpus AS (PARTITION BY "percent", split_part(path, '/', 1))
        QUALIFY row_number() OVER (corpus ORDER BY md5('42:' || path), path) <= count(*) OVER corpus * "percent" // 100
    ) USING (path))"""

OFFLINE_ANALYSIS_SAMPLED_SQL = f"""
SELECT "percent", dataset, label, value, share FROM {sql.baseline_sql(_SAMPLED_GAMES, '"percent", dataset')}"""


def online_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Stream the games, printing and saving length statistics and win shares as each hourly window closes."""
    feed = table_feed(spark, data_dir, "games")
    return online.start_analysis(
        feed, fresh_run(spark, output_dir), delay_seconds
    ).finish()


_LIVE_STATS = sql.stats_sql(sql.ON_TIME, "dataset, window_start")

ONLINE_ANALYSIS_SQL = (
    f"SELECT dataset, window_start, label, value, share FROM {_LIVE_STATS}"
)


def online_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    baseline_files: Sequence[str] | None = None,
) -> DataFrame:
    """Stream the games and print the difference between each hourly metric and the saved baseline."""
    feed = table_feed(spark, data_dir, "games")
    baseline_lines = read_baselines(spark, data_dir, baseline_files)
    return online.start_comparison(
        feed, fresh_run(spark, output_dir), baseline_lines, delay_seconds
    ).finish()


ONLINE_COMPARISON_SQL = f"""
SELECT dataset, window_start, label, live.figure AS stream_value, saved.figure AS batch_value,
       abs(live.figure - saved.figure) AS diff
FROM {_LIVE_STATS} live JOIN {sql.SAVED_BASELINES} saved USING (kind, dataset, label)"""


def online_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Stream the games and, after each hour, forecast the next one's mean length and win shares from running totals."""
    feed = table_feed(spark, data_dir, "games")
    return online.start_prediction(
        feed, fresh_run(spark, output_dir), delay_seconds
    ).finish()


ONLINE_PREDICTION_SQL = f"""
SELECT dataset, window_start, forecast_for, COLUMNS('^observed_'), COLUMNS('^predicted_')
FROM {sql.forecasts_sql(sql.ON_TIME)}"""


def run_all_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the offline, analyze, compare and predict jobs on all game files, and join their hourly results."""
    return online.combine_job_results(
        run_jobs(
            read_game_files(spark, data_dir),
            output(spark, output_dir),
            "all",
            fraction=1,
        )
    )


_FORECAST = """
       CASE label WHEN 'mean' THEN predicted_mean::DOUBLE WHEN 'black' THEN predicted_black
                  WHEN 'white' THEN predicted_white WHEN 'none' THEN predicted_none END AS forecast"""

RUN_ALL_JOBS_SQL = f"""
WITH parsed AS MATERIALIZED {sql.CORPUS_GAMES}
SELECT dataset, window_start, label, live.figure AS observed, saved.figure AS baseline,
       abs(live.figure - saved.figure) AS diff, {_FORECAST}
FROM {sql.stats_sql("parsed", "dataset, window_start")} live
LEFT JOIN {sql.baseline_sql("parsed")} saved USING (dataset, label)
JOIN {sql.forecasts_sql("parsed")} USING (dataset, window_start)"""


def follow_corpora(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_files: Sequence[str] | None = None,
    data_root: str | None = None,
) -> DataFrame:
    """Run analyze, compare and predict in a single pass, with one stream per corpus to keep the corpora in sync.

    Files are read from the directories under ``data_root`` if given, otherwise from the ``sgf_files`` table.
    Win-share differences are rounded to 32-bit floats to match the printed output.
    """
    baseline_lines = read_baselines(spark, data_dir, baseline_files)
    run = fresh_run(spark, output_dir)
    feeds = (
        read_corpus_feeds_from_tree(run, data_root)
        if data_root
        else read_corpus_feeds_from_table(run, table_path(data_dir, "sgf_files"))
    )
    diff = col("diff")
    rounded_diff = when(
        col("label").isin(*OUTCOMES), diff.cast("float").cast("double")
    ).otherwise(diff)
    return (
        online.start_all_reports(feeds, run, baseline_lines)
        .finish()
        .withColumn("diff", rounded_diff)
    )


FOLLOW_CORPORA_SQL = f"""
WITH parsed AS MATERIALIZED {sql.CORPUS_GAMES}
SELECT dataset, window_start, label, live.figure AS observed, saved.figure AS baseline,
       if(kind = 'winner', abs(observed - baseline)::FLOAT::DOUBLE, abs(observed - baseline)) AS diff, {_FORECAST}
FROM {sql.stats_sql("parsed", "dataset, window_start")} live
LEFT JOIN {sql.SAVED_BASELINES} saved USING (kind, dataset, label)
JOIN {sql.forecasts_sql("parsed")} USING (dataset, window_start)"""


def analyze_by_event_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event_time: str = PLAYED_ON,
) -> DataFrame:
    """Compute hourly statistics and forecasts using the date played, or another file timestamp, as the event time.

    Files in a freshly extracted corpus share one modification time, so using it would put all games in one hour.
    """
    games = ingest_files(
        read_game_files(spark, data_dir),
        output(spark, output_dir),
        event_time=event_time,
    )
    forecast_columns = RUNNING_TOTALS.mean().alias(
        "predicted_mean"
    ), *RUNNING_TOTALS.shares("predicted_{}")
    return with_running_totals(hourly_totals(games)).select(
        "dataset", "window_start", *summary_columns(), *forecast_columns
    )


ANALYZE_BY_EVENT_TIME_SQL = rf"""
WITH dated AS MATERIALIZED (
    SELECT dataset, game_length, outcome, try_cast(day AS DATE)::TIMESTAMP AS window_start
    FROM (SELECT *, [p.value FOR p IN properties IF p.name = 'DT'][1][:10] AS day FROM {sql.CORPUS_GAMES})
    WHERE regexp_full_match(day, '\d{{4}}-\d\d-\d\d') AND day >= '1600' AND try_cast(day AS DATE) IS NOT NULL)
SELECT dataset, window_start, COLUMNS('^n_games|^length_|_share$'), COLUMNS('^predicted_')
FROM (SELECT dataset, window_start, count(*) AS n_games, {sql.EXTREMES}, {sql.MEAN} AS length_mean, {sql.SHARES}
      FROM dated GROUP BY ALL)
JOIN {sql.forecasts_sql("dated")} USING (dataset, window_start)"""


def publish_hourly_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run analyze on the feed, and gather its lines into ``hourly_length.txt`` and ``hourly_winner.txt``."""
    results_dir = output(spark, output_dir)
    run = fresh_run(spark, f"{results_dir}/analyze")
    online.start_analysis(table_feed(spark, data_dir, "games"), run).finish()
    return online.publish_hourly_files(run, results_dir)


def collect_and_analyze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract new archives listed on the index pages, then run the offline job on the existing and new files."""
    output_root = output(spark, output_dir)
    existing_files = read_game_files(spark, data_dir)
    tables = (
        read_table(spark, data_dir, name)
        for name in ("index_pages", "ingested_archives", "zip_archives")
    )
    collect_archives(*tables, data_root=f"{output_root}/data")
    new_files = unpacked_files(spark, f"{output_root}/data", existing_files)
    analyse_offline(
        existing_files.unionByName(new_files), f"{output_root}/offline", fraction=1
    )

    games = Store(spark, f"{output_root}/offline").latest().read("games")
    n_games, *metric_columns = summary_columns()
    return (
        games.join(new_files.select("path"), col("file_name") == col("path"), "left")
        .groupBy("dataset")
        .agg(*game_totals(), count("path").alias("n_new"))
        .select("dataset", n_games, "n_new", *metric_columns)
    )
