"""Command-line interface: ``python -m tengen {run,follow,publish,collect,query,list}``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tengen import schemas
from tengen.functions.clock import DEFAULT_DELAY_SECONDS
from tengen.jobs.archives import collect_archives, unpacked_files
from tengen.jobs.online import publish_hourly_files
from tengen.jobs.runner import (
    JOB_NAMES,
    LIVE_JOB_NAMES,
    baselines_for,
    run_jobs,
    start_live_job,
)
from tengen.operators.parsing import MODIFIED, PLAYED_ON
from tengen.operators.sampling import DEFAULT_FRACTION, thin
from tengen.plans.catalog import QUERIES
from tengen.session import open_session
from tengen.sources.file_tree import as_archives, read_tree, scan_tree
from tengen.sources.store import publish_table, read_parts
from tengen.streaming.corpora import read_corpus_feeds_from_tree
from tengen.streaming.feeds import live_feed
from tengen.streaming.runs import StreamRun

_ANALYSING_JOBS = ("analyze", "all")
_EVENT_TIME_HELP = f"what puts a game in its hour: {MODIFIED}, {PLAYED_ON}, or another time column of the files"


def _read_game_files(spark: SparkSession, source: str, path: str) -> DataFrame:
    if source == "table":
        return spark.read.parquet(path).withColumn(
            MODIFIED, col(MODIFIED).cast("timestamp")
        )
    return {"tree": read_tree, "hadoop-tree": scan_tree, "collected": unpacked_files}[
        source
    ](spark, path)


def _run_command(args: argparse.Namespace) -> None:
    files = _read_game_files(open_session(), args.source, args.files)
    run_jobs(
        files,
        args.output,
        args.jobs,
        args.fraction,
        args.delay,
        args.strict,
        args.event_time,
        args.baselines,
    )


def _follow_command(args: argparse.Namespace) -> None:
    spark = open_session()
    run = StreamRun(
        spark,
        f"{args.output}/{args.job}",
        args.fresh,
        args.every,
        args.state_partitions,
        args.strict,
    )
    if args.source == "tree":
        feeds = read_corpus_feeds_from_tree(
            run, args.feed, args.fraction, args.max_files
        )
    else:
        deliveries = live_feed(spark, args.feed, max_files_per_batch=args.max_files)
        feeds = deliveries.transform(
            lambda games: games if args.fraction == 1 else thin(games, args.fraction)
        )
    job = start_live_job(
        args.job,
        feeds,
        run,
        lambda: baselines_for(spark, args.output, args.baselines),
        args.delay,
    )
    if not args.finish:
        job.follow()
        return
    job.finish()
    if args.job in _ANALYSING_JOBS:
        publish_hourly_files(run, args.output)


def _publish_command(args: argparse.Namespace) -> None:
    run = StreamRun(open_session(), f"{args.output}/{args.job}")
    if not run.folder.exists():
        raise FileNotFoundError(f"The job {args.job!r} has not run in {args.output}")
    publish_hourly_files(run, args.output)


def _collect_command(args: argparse.Namespace) -> None:
    spark = open_session()
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(args.pages)
    log = read_parts(spark, args.log, schemas.ARCHIVE_LOG)
    report = collect_archives(
        pages, log, as_archives(read_tree(spark, args.downloads)), args.data_root
    )
    report.groupBy("status").count().orderBy("status").show()


def _query_command(args: argparse.Namespace) -> None:
    query, spark = QUERIES[args.name], open_session()
    query_params = inspect.signature(query).parameters
    cli_options = {"event_time": args.event_time, "baseline_files": args.baselines}
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - query_params:
        raise ValueError(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    if "output_dir" in query_params:
        options["output_dir"] = args.output
    result = query(spark, args.data, **options)
    if args.output and "output_dir" not in query_params:
        result = publish_table(result, args.output, args.name)
    result.show(args.show, truncate=False)


def _list_command(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tengen", description="Analyze collections and feeds of Go game records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    baselines = argparse.ArgumentParser(add_help=False)
    baselines.add_argument(
        "--baselines",
        nargs=2,
        metavar=("LENGTH", "WINNER"),
        help="baseline files to compare with",
    )

    common = argparse.ArgumentParser(add_help=False, parents=[baselines])
    common.add_argument(
        "--output", required=True, help="folder that gets a subfolder for each job"
    )
    common.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_DELAY_SECONDS,
        help="seconds that an hour stays open",
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="fail on unusable files, baselines or dropped rows",
    )

    run = subparsers.add_parser(
        "run", parents=[common], help="run the main jobs on game files"
    )
    run.add_argument("files", help="the data root, or a Parquet table of files")
    run.add_argument(
        "--source",
        choices=["tree", "hadoop-tree", "table", "collected"],
        default="tree",
    )
    run.add_argument(
        "--jobs", default="all", help=f"'all', or some of {','.join(JOB_NAMES)}"
    )
    run.add_argument(
        "--fraction",
        type=float,
        default=DEFAULT_FRACTION,
        help="part of each corpus to use",
    )
    run.add_argument("--event-time", default=MODIFIED, help=_EVENT_TIME_HELP)
    run.set_defaults(action=_run_command)

    follow = subparsers.add_parser(
        "follow", parents=[common], help="run a live job on games as they land"
    )
    follow.add_argument("job", choices=[*LIVE_JOB_NAMES, "all"])
    follow.add_argument(
        "feed", help="folder in which Parquet files of deliveries land, or a data root"
    )
    follow.add_argument(
        "--source", choices=["deliveries", "tree"], default="deliveries"
    )
    follow.add_argument(
        "--fraction",
        type=float,
        default=1.0,
        help="approximate part of the games to use",
    )
    follow.add_argument(
        "--fresh", action="store_true", help="start over instead of resuming"
    )
    follow.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: close all hours and exit",
    )
    follow.add_argument(
        "--every", type=int, default=0, help="seconds between micro-batches"
    )
    follow.add_argument("--max-files", type=int, help="most files in a micro-batch")
    follow.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of a new run's state; fixed from then on",
    )
    follow.set_defaults(action=_follow_command)

    publish = subparsers.add_parser(
        "publish", help="gather the hours that have closed so far into two text files"
    )
    publish.add_argument("job", choices=_ANALYSING_JOBS)
    publish.add_argument(
        "--output", required=True, help="the folder that the job was given"
    )
    publish.set_defaults(action=_publish_command)

    collect = subparsers.add_parser(
        "collect", help="unpack the new archives that index pages list"
    )
    collect.add_argument("pages", help="Parquet table of fetched index pages")
    collect.add_argument("downloads", help="folder of downloaded archives")
    collect.add_argument("data_root", help="where the files and the log are kept")
    collect.add_argument(
        "--log",
        action="append",
        default=[],
        help="Parquet log of archives ingested elsewhere",
    )
    collect.set_defaults(action=_collect_command)

    query = subparsers.add_parser(
        "query", parents=[baselines], help="run a named query on a folder of tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data", help="folder of input tables")
    query.add_argument("--output", help="folder to store the results in")
    query.add_argument("--event-time", help=_EVENT_TIME_HELP)
    query.add_argument("--show", type=int, default=20, help="rows to display")
    query.set_defaults(action=_query_command)

    subparsers.add_parser("list", help="describe the named queries").set_defaults(
        action=_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid arguments or missing input, exit with an error message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"tengen: {error}")
