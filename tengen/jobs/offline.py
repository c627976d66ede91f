"""The offline batch job that computes baselines from game files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tengen.jobs.ingest import parse_game_files, write_games_and_rejects
from tengen.operators.sampling import (
    DEFAULT_FRACTION,
    OFFLINE_SEED,
    corpus_samples,
    sample_corpus_files,
)
from tengen.operators.statistics import to_baseline_stats, dataset_totals
from tengen.session import cached
from tengen.sources.baselines import stat_kind, with_stat_lines, write_baselines
from tengen.sources.console import print_lines
from tengen.sources.store import Store


def _publish_stats(parsed: DataFrame, output_dir: str, strict: bool) -> DataFrame:
    with Store(parsed.sparkSession, output_dir).commit() as commit:
        stats = write_baselines(
            commit,
            to_baseline_stats(
                dataset_totals(write_games_and_rejects(parsed, commit, strict))
            ),
        )
    print_lines(
        with_stat_lines(stats)
        .coalesce(1)
        .orderBy(stat_kind(col("label")), "dataset", "label")
    )
    return stats


def analyse_offline(
    files: DataFrame,
    output_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = OFFLINE_SEED,
    strict: bool = False,
) -> DataFrame:
    """Save, print and return each dataset's length statistics and win rates, computed from a sample of each corpus.

    A single commit replaces all previous results: the sorted ``length`` and ``winner`` text outputs and the ``stats``,
    ``games`` and ``rejects`` tables. With ``strict``, an unreadable file raises ``ValueError`` instead.
    """
    return _publish_stats(
        parse_game_files(sample_corpus_files(files, fraction, seed)), output_dir, strict
    )


def analyse_samples(
    files: DataFrame,
    output_dirs: Mapping[float, str],
    seed: int = OFFLINE_SEED,
    strict: bool = False,
) -> dict[float, DataFrame]:
    """Run the ``analyse_offline`` analysis for several sample fractions, each with its own output directory.

    The smaller samples are subsets of the largest, so only the largest is parsed.
    """
    sample_filters = corpus_samples(files, list(output_dirs), seed)
    largest_sample = parse_game_files(
        files.filter(sample_filters[max(sample_filters)])
    ).withColumn("path", col("file_name"))
    with cached(largest_sample):
        return {
            fraction: _publish_stats(
                largest_sample.filter(in_sample).drop("path"),
                output_dirs[fraction],
                strict,
            )
            for fraction, in_sample in sample_filters.items()
        }
