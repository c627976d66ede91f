"""Discover archives linked from index pages, find those pending ingestion, and audit the ingested ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    sha2,
    when,
)

from tengen.functions import paths
from tengen.functions.links import extract_download_links, url_file_name
from tengen.operators.joins import Lookup
from tengen.sources import zips
from tengen.sources.scratch import save


def archive_links(pages: DataFrame) -> DataFrame:
    """Extract each page's download links and their file names, numbered in document order."""
    links = pages.select(
        "page_id",
        posexplode(extract_download_links(col("html"))).alias("index", "link"),
    )
    return links.select(
        "page_id",
        (col("index") + 1).alias("link_no"),
        "link",
        url_file_name(col("link")).alias("archive_name"),
    ).withColumn("base_name", paths.strip_extension(col("archive_name")))


def get_linked_archives(pages: DataFrame) -> DataFrame:
    """Return one row per linked archive, with its lexicographically first link and its distinct page count."""
    return (
        archive_links(pages)
        .filter(col("archive_name") != "")
        .groupBy("archive_name")
        .agg(F.min("link").alias("link"), count_distinct("page_id").alias("n_pages"))
    )


def exclude_ingested(archives: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Return the rows whose ``archive_name`` is not in the ingest log."""
    return archives.join(
        ingest_log.select("archive_name").distinct(), "archive_name", "left_anti"
    )


def filter_archives_by_name(archives: DataFrame, names: DataFrame) -> DataFrame:
    """Return the archives whose ``archive_name`` is in ``names``.

    The names are materialized first so that Spark knows their size and can broadcast them to avoid shuffling content.
    """
    return archives.join(
        save(names.select("archive_name"), "archive-names").rows,
        "archive_name",
        "left_semi",
    )


def get_new_archives(archives: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Return the archives not in the ingest log. The anti join reads only names, regardless of the log's size."""
    return filter_archives_by_name(archives, exclude_ingested(archives, ingest_log))


def pending_archives(
    pages: DataFrame, ingest_log: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return the linked archives that are not in the ingest log, with a ``downloaded`` flag."""
    downloaded = downloads.select("archive_name", lit(True).alias("downloaded"))
    pending = exclude_ingested(get_linked_archives(pages), ingest_log)
    return pending.join(downloaded, "archive_name", "left").fillna(
        {"downloaded": False}
    )


def _digest_columns(prefix: str) -> list[Column]:
    """Return size and SHA-256 columns for ``content``, to avoid shuffling the content itself."""
    return [
        length("content").cast("long").alias(f"{prefix}_bytes"),
        sha2("content", 256).alias(f"{prefix}_hash"),
    ]


def audit_extraction(
    archives: DataFrame, ingest_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Report ``missing``, ``different`` or ``extra`` files in the folders of valid, ingested archives."""
    # Nearly all archives are in the log, so also unpacking the rest is cheaper than shuffling content to exclude them.
    digests = zips.unpack(archives).select(
        "archive_name", "kind", "path", *_digest_columns("archive")
    )
    entries = save(
        digests.join(
            ingest_log.select("archive_name").distinct(), "archive_name", "left_semi"
        ),
        "entries",
    ).rows
    members = entries.filter(col("kind") == zips.MEMBER).drop("kind")

    valid_archives = entries.filter(col("kind") == zips.SOUND)
    folders = save(
        valid_archives.select(
            "archive_name", paths.archive_folder(col("archive_name")).alias("folder")
        ),
        "folders",
    )
    folder_files = (
        files.filter(col("path").startswith(f"{paths.AMATEUR_CORPUS}/"))
        .select("path", *_digest_columns("file"))
        .withColumn("folder", explode(paths.parent_folders(col("path"))))
    )
    extracted_files = Lookup(folder_files, "folder").fetch(
        folder_files, "folder", folders, "folder", archive_name="archive_name"
    )

    problem = (
        when(col("folder").isNull(), "missing")
        .when(col("archive_hash").isNull(), "extra")
        .when(~col("archive_hash").eqNullSafe(col("file_hash")), "different")
    )
    return (
        members.join(
            extracted_files.filter(col("archive_name").isNotNull()),
            ["archive_name", "path"],
            "full",
        )
        .select(
            "archive_name",
            "path",
            problem.alias("problem"),
            "archive_bytes",
            "file_bytes",
        )
        .filter(col("problem").isNotNull())
    )
