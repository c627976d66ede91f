"""Command-line interface: ``python -m tengen.llm <job> <data> <output>``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tengen.llm import queries
from tengen.session import open_session, settings
from tengen.sources.scratch import SCRATCH_WRITE_CONF, working_tables
from tengen.sources.store import Store

JOBS = {
    "quality": queries.quality_verdicts,
    "near-duplicates": queries.duplicate_groups,
    "benchmark-overlap": queries.benchmark_overlap,
    "pseudonyms": queries.pseudonymised_texts,
    "toxicity": queries.toxicity_scores,
    "likelihood": queries.likelihood_scores,
    "fingerprints": queries.chunk_fingerprints,
    "token-counts": queries.token_counts,
    "token-files": queries.stored_tokens,
    "packing": queries.packed_pieces,
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, publish its result as a table named after the job, and clean up temporary tables.

    For ``token-files``, the ``tokens`` store is written in the same commit.
    """
    job = JOBS[name]
    if job is queries.pseudonymised_texts:
        queries.require_pseudonym_key(spark)
    with settings(spark, SCRATCH_WRITE_CONF), working_tables(), Store(
        spark, output_dir
    ).commit(name) as commit:
        options = (
            {"output": commit.path("tokens")} if job is queries.stored_tokens else {}
        )
        return commit.write(name, job(spark, data_dir, **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tengen.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument(
            "data", help="folder of the tables documents, labels and benchmark"
        )
        subparser.add_argument("output", help="folder to store the result in")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid configuration or missing input, exit with an error message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        result = run_job(open_session(), args.job, args.data, args.output)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"tengen.llm: {error}")
    print(f"Stored {result.count()} rows in {args.output}")
