"""Read and write the ``length`` and ``winner`` statistics as text files of ``(dataset,label,number)`` lines.

The offline job's two outputs are the baselines that streaming hourly statistics are compared against. They may be
edited by hand, so each line is validated on read.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    trim,
    when,
)

from tengen.functions.lines import format_stat_line
from tengen.functions.totals import OUTCOMES
from tengen.sources.locations import Location
from tengen.sources.scratch import scratch_dir
from tengen.sources.store import Commit, Store
from tengen.sources.tables import read_table

logger = logging.getLogger(__name__)

KINDS = ("length", "winner")

_NUMBER_PATTERNS = {
    "length": r"[+-]?[0-9]{1,18}",
    "winner": r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
}


def stat_kind(label: Column) -> Column:
    """Map a statistic's label to its kind, ``length`` or ``winner``."""
    return when(label.isin(*OUTCOMES), "winner").otherwise("length")


def stat_value() -> Column:
    """Coalesce ``value`` and ``share`` into one column of type double."""
    return coalesce(col("value").cast("double"), col("share").cast("double"))


def with_stat_lines(stats_df: DataFrame) -> DataFrame:
    """Add a ``line`` column with each statistic formatted as text."""
    return stats_df.withColumn(
        "line", format_stat_line(col("dataset"), col("label"), stat_value())
    )


def write_stat_lines(
    commit: Commit, stats_df: DataFrame, sort_cols: Sequence[str]
) -> None:
    """Write statistics to the ``length`` and ``winner`` text outputs, each sorted by ``sort_cols``."""
    lines_df = with_stat_lines(stats_df)
    for kind in KINDS:
        commit.write_lines(
            kind, lines_df.filter(stat_kind(col("label")) == kind).orderBy(*sort_cols)
        )


def write_baselines(commit: Commit, stats_df: DataFrame) -> DataFrame:
    """Write per-dataset statistics to the ``stats`` table and two sorted text files; return the table.

    There are at most seven rows per dataset, so each text output is coalesced to a single file.
    """
    stored_df = commit.write("stats", stats_df)
    write_stat_lines(commit, stored_df.coalesce(1), ["dataset", "label"])
    return stored_df


def publish_stat_files(
    stats_df: DataFrame, sort_cols: Sequence[str], paths: Mapping[str, str]
) -> DataFrame:
    """Write one sorted text file per kind in ``paths`` and read them back as ``(kind, line_no, line)`` rows.

    The output is small: a few lines per dataset and hour, regardless of the number of games.
    """
    spark, file_dfs = stats_df.sparkSession, []
    for kind, path in paths.items():
        staging_dir = Location(spark, scratch_dir(spark, "text"))
        kind_df = (
            stats_df.filter(stat_kind(col("label")) == kind)
            .repartition(1)
            .sortWithinPartitions(*sort_cols)
        )
        with_stat_lines(kind_df).select("line").write.option(
            "maxRecordsPerFile", 0
        ).text(staging_dir.path)
        (part_file,) = (
            name for name in staging_dir.names() if name.startswith("part-")
        )
        (staging_dir / part_file).copy_to(Location(spark, path))
        staging_dir.remove()
        lines = posexplode(regexp_extract_all("value", lit(r"([^\n]*)\n"), 1)).alias(
            "index", "line"
        )
        file_dfs.append(
            spark.read.text(path, wholetext=True).select(lit(kind).alias("kind"), lines)
        )
    return reduce(DataFrame.union, file_dfs).select(
        "kind", (col("index") + 1).cast("long").alias("line_no"), "line"
    )


def read_baseline_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``(kind, line_no, line)`` rows from a text file or part-file directory for each kind in ``paths``.

    Baselines have only a few lines per dataset, so each is read whole to assign line numbers. An empty baseline
    yields one blank line.
    """
    file_dfs = []
    for kind, path in paths.items():
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"The {kind} baseline is missing: {path}")
        parts_df = spark.read.text(path, wholetext=True).select(
            struct("_metadata.file_path", "value").alias("part")
        )
        text = array_join(sort_array(collect_list("part"))["value"], "")
        file_dfs.append(
            parts_df.coalesce(1).agg(lit(kind).alias("kind"), text.alias("text"))
        )
    lines = split(regexp_replace("text", r"(?:\r\n|\r|\n)\z", ""), r"\r\n|\r|\n")
    return (
        reduce(DataFrame.union, file_dfs)
        .select("kind", posexplode(lines).alias("index", "line"))
        .select("kind", (col("index") + 1).alias("line_no"), "line")
    )


def read_baselines(
    spark: SparkSession, data_dir: str, baseline_files: Sequence[str] | None = None
) -> DataFrame:
    """Read baseline lines from the given length and winner files, defaulting to the ``baseline_lines`` table."""
    if baseline_files is None:
        return read_table(spark, data_dir, "baseline_lines")
    return read_baseline_files(spark, dict(zip(KINDS, baseline_files, strict=True)))


def read_published_baselines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read baseline lines from the latest commit in a job's output directory."""
    commit = Store(spark, output_dir).latest()
    return read_baseline_files(spark, {kind: commit.path(kind) for kind in KINDS})


def _parse_fields(lines_df: DataFrame) -> DataFrame:
    """Add the trimmed ``text`` column and the parsed fields, which are null unless the line is well-formed."""
    kind, text = col("kind"), trim("line")
    matches = [
        when(kind == name, text.rlike(rf"\A\([^,]++,[^,]++,{number_pattern}\)\z"))
        for name, number_pattern in _NUMBER_PATTERNS.items()
    ]
    fields = when(coalesce(*matches), split(substring(text, 2, length(text) - 2), ","))
    return lines_df.withColumns(
        {
            "text": text,
            "dataset": get(fields, 0),
            "label": get(fields, 1),
            "value": when(kind == "length", get(fields, 2).try_cast("long")),
            "share": when(kind == "winner", get(fields, 2).try_cast("float")),
        }
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and assign a status: ``used``, ``overridden`` by a later line, ``blank`` or ``malformed``."""
    is_last = col("line_no") == F.max("line_no").over(
        Window.partitionBy("kind", "dataset", "label")
    )
    status = (
        when(col("text") == "", "blank")
        .when(col("dataset").isNull(), "malformed")
        .when(is_last, "used")
        .otherwise("overridden")
    )
    return _parse_fields(lines_df).select(
        "kind", "line_no", status.alias("status"), "dataset", "label", "value", "share"
    )


def load_baselines(
    lines_df: DataFrame, kinds: Sequence[str] = KINDS, strict: bool = False
) -> DataFrame:
    """Validate and parse baseline lines.

    Raises ``FileNotFoundError`` if any of ``kinds`` has no lines. Malformed lines raise ``ValueError`` if
    ``strict`` is set and are logged otherwise.
    """
    malformed_line_no = when(
        (col("text") != "") & col("dataset").isNull(), col("line_no")
    )
    checks_df = (
        _parse_fields(lines_df)
        .filter(col("kind").isin(*kinds))
        .groupBy("kind")
        .agg(count(malformed_line_no), F.min(malformed_line_no))
    )
    checks_by_kind = {
        kind: (n_malformed, first_line_no)
        for kind, n_malformed, first_line_no in checks_df.collect()
    }
    for kind in kinds:
        if kind not in checks_by_kind:
            raise FileNotFoundError(
                f"The {kind} baseline is missing; run the offline job first"
            )
        n_malformed, first_line_no = checks_by_kind[kind]
        message = f"{n_malformed} malformed baseline lines, the first at {kind} line {first_line_no}"
        if n_malformed and strict:
            raise ValueError(message)
        if n_malformed:
            logger.warning("Skipping %s", message)
    return parse_lines(lines_df)


def get_active_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the last valid baseline entry for each key as ``(kind, dataset, label, value, share)``."""
    return parsed_df.filter(col("status") == "used").drop("line_no", "status")
