"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tengen.session import settings
from tengen.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Clean up upstream shuffle files, which are unused once a table is written. Keep Arrow batches small, since each
# one has several off-heap copies while it is transferred to Python.
SCRATCH_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Directories created by ``save`` in the innermost active ``working_tables`` scope.
_scoped_locations: ContextVar[list[Location]] = ContextVar("made_in_block")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tengen-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tengen/{prefix}-{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table on shared storage, with the metrics observed during its write."""

    rows: DataFrame
    location: Location
    measured: dict[str, Any]

    @cached_property
    def size_bytes(self) -> int:
        """The total size of the table's files."""
        return self.location.size_bytes()

    def release(self) -> None:
        """Delete the directory that ``save`` created for this table. Its rows cannot be read afterwards."""
        self.location.remove()


def save(
    rows: DataFrame, prefix: str, partition_by: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Materialize a DataFrame by writing it to scratch storage and reading it back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    ``metrics`` are aggregates over all rows, computed in the same pass as the write.
    """
    spark = rows.sparkSession
    location = Location(spark, scratch_dir(spark, prefix))
    _scoped_locations.get([]).append(location)
    observation = Observation()
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    with settings(spark, SCRATCH_WRITE_CONF):
        rows.write.parquet(location.path, partitionBy=partition_by)
    observed_metrics = observation.get if metrics else {}
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(location.path),
        location,
        observed_metrics,
    )


def release(*tables: MaterializedTable) -> None:
    """Delete materialized tables that are no longer needed."""
    for table in tables:
        table.release()


@contextmanager
def working_tables() -> Iterator[Callable[[MaterializedTable], MaterializedTable]]:
    """Delete the tables saved in this scope on exit, including on failure.

    Yields a function that retains a table by moving it to the parent scope, and returns that table.
    """
    parent_locations = _scoped_locations.get([])
    locations = []

    def retain(table: MaterializedTable) -> MaterializedTable:
        locations.remove(table.location)
        parent_locations.append(table.location)
        return table

    token = _scoped_locations.set(locations)
    try:
        yield retain
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.remove()


def read_union(tables: list[MaterializedTable]) -> DataFrame:
    """Read materialized tables that share a schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.location.path for table in tables)
    )


@dataclass(frozen=True)
class FilteredTables:
    """A filtered union of materialized tables. Their total size is an upper bound on the filtered size."""

    tables: list[MaterializedTable]
    condition: Column

    @property
    def rows(self) -> DataFrame:
        """The rows that match the filter condition."""
        return read_union(self.tables).filter(self.condition)

    @property
    def size_bytes(self) -> int:
        """The total size of the tables' files, before filtering."""
        return sum(table.size_bytes for table in self.tables)
