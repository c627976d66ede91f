"""Queries that discover archives on index pages, extract their files and ingest their games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from tengen.jobs import archives as jobs
from tengen.operators import archives
from tengen.plans.outputs import output
from tengen.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract download links and their archive names from the fetched index pages."""
    return archives.archive_links(read_table(spark, data_dir, "index_pages"))


EXTRACT_ARCHIVE_LINKS_SQL = r"""
SELECT *, regexp_extract(regexp_extract(link, '://([^?#]*)', 1), '/([^/]*)$', 1) AS archive_name,
       regexp_replace(archive_name, '\.[^.]*$', '') AS base_name
FROM (SELECT page_id, generate_subscripts(links, 1)::INT AS link_no, unnest(links) AS link
      FROM (SELECT page_id,
                   flatten([regexp_extract_all(line, '(?i:https?|ftp|file)://[-\w+&@#/%?=~|!:,.;]*[-\w+&@#/%=~|]')
                            FOR line IN regexp_split_to_array(html, '\r\n|\r|\n')
                            IF contains(line, '.zip') AND contains(line, 'href=')]) AS links
            FROM index_pages))"""


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the linked archives that have not been ingested yet."""
    return archives.pending_archives(
        *_read_tables(
            spark, data_dir, "index_pages", "ingested_archives", "zip_archives"
        )
    )


PENDING_ARCHIVES_SQL = f"""
SELECT archive_name, min(link) AS link, count(DISTINCT page_id) AS n_pages,
       archive_name IN (SELECT archive_name FROM zip_archives) AS downloaded
FROM ({EXTRACT_ARCHIVE_LINKS_SQL}) ANTI JOIN ingested_archives USING (archive_name)
WHERE archive_name <> '' GROUP BY archive_name"""


def collect_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract newly linked archives into the data root ``output_dir``, log them and report every archive's status."""
    tables = _read_tables(
        spark, data_dir, "index_pages", "ingested_archives", "zip_archives"
    )
    return jobs.collect_archives(*tables, data_root=output(spark, output_dir))


def expand_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract downloaded archives that are not yet ingested into a file table, and list the extracted files."""
    tables = _read_tables(spark, data_dir, "zip_archives", "ingested_archives")
    return jobs.expand_archives(*tables, output(spark, output_dir)).select(
        "archive_name",
        "path",
        col("size_bytes").alias("n_bytes"),
        md5("content").alias("content_md5"),
    )


def ingest_new_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest games directly from newly downloaded archives, processing each archive only once."""
    tables = _read_tables(spark, data_dir, "zip_archives", "ingested_archives")
    return jobs.ingest_archives(*tables, output(spark, output_dir))


def archive_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested archives with missing, modified or extra files, e.g. after an interrupted extraction."""
    return archives.audit_extraction(
        *_read_tables(spark, data_dir, "zip_archives", "ingested_archives", "sgf_files")
    )
