"""Jobs that extract downloaded archives.

Extracted files are stored as table rows with their path relative to the data root, because billions of small files
would cost more to list than to parse. An archive's rows and its log entry are committed atomically, so an
interrupted run logs nothing and the next run reprocesses its archives without creating duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count_if,
    current_timestamp,
    lit,
    row_number,
    when,
)

from tengen import schemas
from tengen.functions.paths import is_corpus_game
from tengen.operators import parsing
from tengen.operators.archives import (
    get_linked_archives,
    get_new_archives,
    filter_archives_by_name,
)
from tengen.session import cached, settings
from tengen.sources import zips
from tengen.sources.scratch import save
from tengen.sources.store import Commit, Store


def _write_entries(archives: DataFrame, commit: Commit) -> DataFrame:
    """Extract archives once into ``entries``, partitioned by ``kind``. The member partition is a table of files."""
    entries = zips.unpack(archives)
    # One concurrent writer per kind avoids sorting the file contents before the write.
    with settings(
        entries.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        entries.write.partitionBy("kind").parquet(commit.path("entries"))
    (commit.folder / "entries" / f"kind={zips.MEMBER}").make_folder()
    return commit.read("entries", entries.schema)


def unpacked_files(
    spark: SparkSession, data_root: str, existing: DataFrame | None = None
) -> DataFrame:
    """Read the files that ``collect_archives`` stored under ``data_root``, deduplicated by path.

    Paths in ``existing`` are excluded. If several archives contain a path, the first archive by name takes precedence.
    Deduplication uses only the names, so file contents are shuffled only if there are very many duplicates.
    """
    schema = f"archive_name string, {schemas.FILES.toDDL()}"
    members = Store(spark, data_root).read_all(f"entries/kind={zips.MEMBER}", schema)
    file_keys = members.select("path", "archive_name")
    if existing is not None:
        file_keys = file_keys.unionByName(
            existing.select("path"), allowMissingColumns=True
        )
    precedence = row_number().over(
        Window.partitionBy("path").orderBy(asc_nulls_first("archive_name"))
    )
    duplicates = file_keys.withColumn("precedence", precedence).filter(
        col("precedence") > 1
    )
    deduplicated = members.join(
        save(duplicates, "outranked-members").rows,
        ["path", "archive_name"],
        "left_anti",
    )
    return deduplicated.select(*schemas.FILES.names)


def _merge_with_stored_log(log: DataFrame, store: Store) -> DataFrame:
    return log.unionByName(store.read_latest("log", schemas.ARCHIVE_LOG)).distinct()


def _write_log(previous_log: DataFrame, entries: DataFrame, commit: Commit) -> None:
    valid_archives = entries.filter(col("kind") == zips.SOUND)
    commit.write(
        "log",
        previous_log.union(valid_archives.select("archive_name", current_timestamp())),
    )


def expand_archives(archives: DataFrame, log: DataFrame, output_dir: str) -> DataFrame:
    """Extract archives that are not in the log and return the resulting table of files.

    Corrupt archives and unsafe entries are recorded in the ``rejects`` table.
    """
    kind = col("kind")
    with Store(archives.sparkSession, output_dir).commit() as commit:
        entries = _write_entries(get_new_archives(archives, log), commit)
        rejects = entries.filter(kind.isin(zips.DAMAGED, zips.UNSUPPORTED, zips.UNSAFE))
        commit.write(
            "rejects", rejects.select("archive_name", "entry", kind.alias("reason"))
        )
    return entries.filter(kind == zips.MEMBER).select(
        "archive_name", *schemas.FILES.names
    )


def collect_archives(
    pages: DataFrame, log: DataFrame, downloads: DataFrame, data_root: str
) -> DataFrame:
    """Extract new archives linked from index pages, update the log, and return each linked archive's status.

    The status is ``skipped`` (already logged), ``missing`` (not downloaded), ``unpacked``, or otherwise ``damaged``.
    The ``entries`` table distinguishes corrupt archives from unsupported compression methods.
    """
    store = Store(pages.sparkSession, data_root)
    log = _merge_with_stored_log(log, store)
    logged = log.select("archive_name", lit(True).alias("logged")).distinct()
    linked = save(
        get_linked_archives(pages)
        .select("archive_name")
        .join(logged, "archive_name", "left"),
        "linked",
    ).rows
    with store.commit() as commit:
        entries = _write_entries(
            filter_archives_by_name(downloads, linked.filter(col("logged").isNull())),
            commit,
        )
        _write_log(log, entries, commit)

    archive_stats = entries.groupBy("archive_name").agg(
        bool_or(col("kind") == zips.SOUND).alias("sound"),
        count_if(col("kind") == zips.MEMBER).alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
    )
    status = (
        when(col("logged"), "skipped")
        .when(col("sound").isNull(), "missing")
        .when(col("sound"), "unpacked")
        .otherwise("damaged")
    )
    report = linked.join(archive_stats, "archive_name", "left").fillna(0)
    return report.select("archive_name", status.alias("status"), "n_files", "n_bytes")


def ingest_archives(archives: DataFrame, log: DataFrame, output_dir: str) -> DataFrame:
    """Append games from new, valid archives to the ``games`` table, update the log, and return the new games.

    Members are parsed in the task that extracts them, so their content is never persisted or shuffled. Corrupt
    archives, unsafe entries and unparseable members are recorded in the ``rejects`` table.
    """
    store = Store(archives.sparkSession, output_dir)
    log = _merge_with_stored_log(log, store)
    kind = col("kind")
    is_member = kind == zips.MEMBER
    entries = zips.unpack(get_new_archives(archives, log)).filter(
        ~is_member | is_corpus_game(col("path"))
    )
    with store.commit() as commit, cached(
        parsing.parse(entries).drop("content")
    ) as parsed:
        games = commit.write(
            "games", parsing.select_games(parsed.filter(is_member), "archive_name")
        )
        reason = when(is_member, col("reason")).when(kind != zips.SOUND, kind)
        commit.write(
            "rejects",
            parsing.select_rejects(
                parsed.select("archive_name", "entry", reason.alias("reason"))
            ),
        )
        _write_log(log, parsed, commit)
    return games
