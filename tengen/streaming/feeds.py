"""Streaming sources for games and game files.

Every feed has an ``arrival_time`` column. Micro-batches must be ordered by it, but rows within a batch need not be.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tengen import schemas
from tengen.functions.clock import MIN_TIMESTAMP_MICROS
from tengen.functions.paths import is_record
from tengen.sources.file_tree import BINARY_FILES, as_files_table, read_tree
from tengen.sources.locations import Location
from tengen.sources.scratch import save
from tengen.sources.tables import TABLE_SCHEMAS, table_path

# By default Spark skips files over a week older than the newest, which can miss copies that keep their timestamps.
_UNLIMITED_FILE_AGE = "36500d"

BACKFILL_BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame. It is ``complete`` if all its rows already exist and arrive in one micro-batch.

    ``sweep`` ingests files that Spark's file source skips. Jobs call it at startup, periodically and before finishing.
    ``backlog_bytes`` is the size of the Parquet files present when the feed is opened.
    """

    rows: DataFrame
    complete: bool = False
    sweep: Callable[[], None] | None = None
    backlog_bytes: int = 0

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a new feed with a stateless transformation applied."""
        return replace(self, rows=func(self.rows))


# A single feed, or multiple named feeds that advance independently.
Feeds = Feed | Mapping[str, Feed]


def as_named_feeds(feeds: Feeds) -> Mapping[str, Feed]:
    """Return the feeds keyed by name. A single feed is named ``feed``."""
    return {"feed": feeds} if isinstance(feeds, Feed) else feeds


def _with_arrival_time(df: DataFrame) -> DataFrame:
    """Add the ``arrival_time`` column if missing, from ``modification_time`` or else ``event_time``."""
    time_column = next(
        name
        for name in ("arrival_time", "modification_time", "event_time")
        if name in df.columns
    )
    return df.withColumn("arrival_time", col(time_column))


def _folder_reader(
    spark: SparkSession, schema: StructType | str, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader
        if max_files_per_batch is None
        else reader.option("maxFilesPerTrigger", max_files_per_batch)
    )


def _backlog_bytes(spark: SparkSession, path: str) -> int:
    location = Location(spark, path)
    return location.size_bytes() if location.exists() else 0


def live_feed(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.DELIVERIES,
    max_files_per_batch: int | None = None,
) -> Feed:
    """Stream rows from Parquet files as they land in a directory."""
    df = _folder_reader(spark, schema, max_files_per_batch).parquet(path)
    return Feed(_with_arrival_time(df), backlog_bytes=_backlog_bytes(spark, path))


def _is_skipped_by_file_source() -> Column:
    return col("path").rlike("(^|/)[._]") | (col("size_bytes") == 0)


def live_file_tree(
    spark: SparkSession,
    data_root: str,
    staging_dir: str,
    max_files_per_batch: int | None = None,
    subdir: str = "",
) -> Feed:
    """Stream game files as they land under ``data_root`` or its ``subdir``. Paths are relative to the root.

    Spark's file source skips empty files and names that start with ``.`` or ``_``. The feed's ``sweep`` lists the
    tree and appends those game files to a table in ``staging_dir``, from which each is streamed exactly once. They
    arrive out of order, so they do not advance the feed's watermark.
    """
    reader = _folder_reader(spark, BINARY_FILES, max_files_per_batch).format(
        "binaryFile"
    )
    raw_df = reader.option("recursiveFileLookup", True).load(
        f"{data_root.rstrip('/')}/{subdir}"
    )
    Location(spark, staging_dir).make_folder()
    staged_df = _folder_reader(spark, schemas.FILES, None).parquet(staging_dir)

    def stage_skipped_files() -> None:
        skipped_df = read_tree(spark, data_root, subdir).filter(
            is_record(col("path")) & _is_skipped_by_file_source()
        )
        existing_df = spark.read.schema(schemas.FILES).parquet(staging_dir)
        new_files = save(
            skipped_df.join(existing_df, "path", "left_anti"),
            "swept",
            n_files=count("*"),
        )
        if new_files.measured["n_files"]:
            new_files.rows.write.mode("append").parquet(staging_dir)
        new_files.release()

    visible_df = as_files_table(raw_df, data_root).filter(~_is_skipped_by_file_source())
    backdated_df = staged_df.withColumn(
        "arrival_time", timestamp_micros(lit(MIN_TIMESTAMP_MICROS))
    )
    return Feed(
        _with_arrival_time(visible_df).unionByName(backdated_df),
        sweep=stage_skipped_files,
    )


def stored_feed(
    spark: SparkSession, path: str, schema: StructType, any_order: bool = False
) -> Feed:
    """Stream an existing Parquet table: a single file, a flat directory or a partitioned directory.

    The files are unordered, so they are read as one micro-batch, which satisfies arrival ordering without a sort.
    With ``any_order``, batches are bounded in size instead, so an interrupted job can resume partway through.
    """
    backlog_bytes = _backlog_bytes(spark, path)
    if not Location(spark, path).is_folder():
        # A streaming source path must be a directory or a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = _folder_reader(spark, schema, None)
    if any_order:
        reader = reader.option("maxBytesPerTrigger", BACKFILL_BATCH_BYTES)
    df = reader.parquet(path).select(*schema.names)
    return Feed(
        _with_arrival_time(df), complete=not any_order, backlog_bytes=backlog_bytes
    )


def table_feed(
    spark: SparkSession, data_dir: str, table_name: str, any_order: bool = False
) -> Feed:
    """Read an input table as a feed."""
    return stored_feed(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name], any_order
    )
