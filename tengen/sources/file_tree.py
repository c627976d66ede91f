"""Read a directory tree as a DataFrame of files, with paths relative to its root."""

import os
import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pandas_udf,
    substr,
    timestamp_micros,
    zeroifnull,
)

from tengen import schemas
from tengen.session import register_pickle_by_value
from tengen.sources.locations import Location
from tengen.sources.scratch import read_union, save

register_pickle_by_value(__name__)

BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"

_LISTING_SCHEMA = (
    "path string, is_folder boolean, modified_micros bigint, size_bytes bigint"
)

# Roughly what one task can open and read from an object store in a few minutes.
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 << 20


def as_files_table(binary_files_df: DataFrame, root: str) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the ``FILES`` schema, with paths relative to ``root``."""
    prefix = Location(binary_files_df.sparkSession, root).uri().rstrip("/") + "/"
    relative_path = substr("path", lit(len(prefix) + 1))
    return binary_files_df.select(
        relative_path, "modificationTime", "length", "content"
    ).toDF(*schemas.FILES.names)


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read files under ``root`` on any Hadoop file system using Spark's ``binaryFile`` source.

    This source lists the whole tree in one process, and skips empty files and names that start with ``.`` or
    ``_``. Prefer ``read_tree`` when Arrow supports the file system.
    """
    return as_files_table(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root),
        root,
    )


def _open_root(root: str) -> fs.FileSystem:
    file_system, path = (
        fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    )
    return fs.SubTreeFileSystem(path, file_system)


def _to_listing_batches(entries: Iterable[fs.FileInfo]) -> Iterator[pd.DataFrame]:
    rows = (
        (entry.path, not entry.is_file, (entry.mtime_ns or 0) // 1000, entry.size or 0)
        for entry in entries
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    )
    for chunk in batched(rows, _FILES_PER_TASK):
        yield pd.DataFrame(
            chunk, columns=["path", "is_folder", "modified_micros", "size_bytes"]
        )


def _list_folders(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    file_system = _open_root(root)
    for batch in batches:
        for folder in batch["path"]:
            yield from _to_listing_batches(
                file_system.get_file_info(fs.FileSelector(folder))
            )


def _list_local_paths(
    root: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for folder in batch["path"]:
            with os.scandir(os.path.join(root, folder)) as entries:
                for chunk in batched(entries, _FILES_PER_TASK):
                    yield pd.DataFrame(
                        {
                            "path": [
                                posixpath.join(folder, entry.name) for entry in chunk
                            ]
                        }
                    )


def _stat_paths(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    file_system = _open_root(root)
    for batch in batches:
        yield from _to_listing_batches(
            file_system.get_file_info(batch["path"].tolist())
        )


def _entries(root: str, folders_df: DataFrame, n_tasks: int) -> DataFrame:
    """List the files and subdirectories directly under the given directories.

    Object stores return sizes and modification times with the listing. Local file systems need a stat call per
    entry, so paths are listed first and repartitioned to spread those calls across tasks, even for a flat tree.
    """
    if "://" in root:
        return folders_df.mapInPandas(partial(_list_folders, root), _LISTING_SCHEMA)
    paths_df = folders_df.mapInPandas(partial(_list_local_paths, root), "path string")
    return paths_df.repartition(n_tasks, "path").mapInPandas(
        partial(_stat_paths, root), _LISTING_SCHEMA
    )


def _read_content(root: str, path_col: str) -> Column:
    def read_files(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        file_system = _open_root(root)

        def read_file(path: str) -> bytes | None:
            try:
                with file_system.open_input_file(path) as file:
                    return file.readall()
            except FileNotFoundError:
                return None

        for paths in batches:
            yield paths.map(read_file)

    return pandas_udf(read_files, "binary")(path_col)


def read_tree(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively read files from a shared disk or an Arrow-supported URI (``s3://``, ``gs://``, ``hdfs://``).

    Listing is distributed across tasks, one directory level per pass. A file is opened only if its content is used
    and its path passes all filters. Files deleted after listing have null content. If ``folder`` is set, only that
    subtree is listed; paths remain relative to ``root``.
    """
    root = root if "://" in root else os.path.abspath(root)
    if _open_root(root).get_file_info("").type != fs.FileType.Directory:
        raise FileNotFoundError(f"There is no folder {root}")
    parallelism = spark.sparkContext.defaultParallelism
    levels = []
    folders_df = spark.range(1).select(lit(folder).alias("path"))
    n_folders = 1
    while n_folders:
        level = save(
            _entries(
                root,
                folders_df.repartition(min(parallelism, n_folders), "path"),
                parallelism,
            ),
            "listing",
            n_folders=count_if("is_folder"),
            n_tasks=zeroifnull(
                F.sum(1 / _FILES_PER_TASK + col("size_bytes") / _BYTES_PER_TASK)
            ),
        )
        levels.append(level)
        folders_df = level.rows.where("is_folder").select("path")
        n_folders = level.measured["n_folders"]

    n_tasks = max(parallelism, int(sum(level.measured["n_tasks"] for level in levels)))
    files_df = read_union(levels).where(~col("is_folder")).repartition(n_tasks, "path")
    columns = [
        "path",
        timestamp_micros("modified_micros"),
        "size_bytes",
        _read_content(root, "path"),
    ]
    return files_df.select(*columns).toDF(*schemas.FILES.names)


def as_archives(files_df: DataFrame) -> DataFrame:
    """Return the top-level files of a download directory as an archives table."""
    return files_df.where(~col("path").contains("/")).withColumnRenamed(
        "path", "archive_name"
    )
