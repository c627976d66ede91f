"""Atomic commits for job output.

A job writes its tables to a new directory and then adds a marker file with the directory's name::

    output/000002-5f1c9a7e-batch-7/games/part-....parquet
    output/000002-5f1c9a7e-batch-7/rejects/part-....parquet
    output/_commits/000002-5f1c9a7e-batch-7

Readers discover commits through the markers, so they never see partial writes. Snapshot tables are read from the
latest commit, and append-only tables from all commits. No data is renamed or overwritten, which also makes this
safe on object stores. Only one job may write to an output directory at a time.

Long-running jobs compact their commits as they go. ``000001_000016-...`` then covers commits 1 to 16.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tengen.sources.locations import Location

_MARKERS = "_commits"
_COMMIT_NAME = re.compile(r"(?P<numbers>\d+(?:_\d+)?)-[0-9a-f]{8}-(?P<tag>[\w.-]+)")

COMMITS_PER_MERGE = 16


def _parse_commit_range(name: str) -> range:
    """Return the range of commit numbers covered by the named commit."""
    bounds = _COMMIT_NAME.fullmatch(name)["numbers"].split("_")
    return range(int(bounds[0]), int(bounds[-1]) + 1)


def _get_active_commits(markers: list[str]) -> list[str]:
    """Return the commits not superseded by compaction, oldest first."""
    active = []
    for name in sorted(
        filter(_COMMIT_NAME.fullmatch, markers),
        key=lambda n: (_parse_commit_range(n).start, -len(_parse_commit_range(n))),
    ):
        if (
            not active
            or _parse_commit_range(name).start >= _parse_commit_range(active[-1]).stop
        ):
            active.append(name)
    return active


def read_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories as one DataFrame. With no paths, return one that the optimizer knows is empty."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.limit(0)


@dataclass(frozen=True)
class Commit:
    """Tables and text outputs published atomically, along with the earlier commits they depend on."""

    folder: Location
    builds_on: set[str] = field(default_factory=set)

    @property
    def name(self) -> str:
        """The name of the commit directory."""
        return self.folder.path.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return (self.folder / name).path

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as a Parquet table and read it back."""
        rows.write.parquet(self.path(name))
        return self.read(name, rows.schema)

    def write_lines(self, name: str, rows: DataFrame) -> None:
        """Write the ``line`` column as UTF-8 text files, one per partition."""
        rows.select("line").write.text(self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the named table."""
        reader = self.folder.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(
            self.path(name)
        )

    def read_lines(self, name: str) -> DataFrame:
        """Read the named text output into a ``line`` column."""
        return self.folder.spark.read.text(self.path(name)).toDF("line")


class Store:
    """The commit log of an output directory. Tracks commits found on opening and those made by this instance."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.root = Location(spark, output_dir)
        self._names = _get_active_commits((self.root / _MARKERS).names())
        self._own: list[Commit] = []

    def is_empty(self) -> bool:
        """Return whether the store has no commits."""
        return not self._names

    def has(self, tag: str) -> bool:
        """Return whether a commit has this tag. Jobs use this to detect loads or batches already applied."""
        return any(
            _COMMIT_NAME.fullmatch(name)["tag"] == tag for name in reversed(self._names)
        )

    def latest(self) -> Commit:
        """Return the latest commit. Raises ``FileNotFoundError`` if there is none."""
        if self.is_empty():
            raise FileNotFoundError(f"No results have been saved in {self.root.path}")
        return Commit(self.root / self._names[-1])

    def _paths(self, name: str) -> list[str]:
        """Return the path of the named output in each commit, oldest first."""
        return [
            Commit(self.root / commit_name).path(name) for commit_name in self._names
        ]

    def read_latest(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a snapshot table from the latest commit. The result is empty before the first commit."""
        return read_parts(self.root.spark, self._paths(name)[-1:], schema)

    def read_all(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table from all commits. The result is empty before the first commit."""
        return read_parts(self.root.spark, self._paths(name), schema)

    def read_all_lines(self, name: str) -> DataFrame:
        """Read an append-only text output from all commits into a ``line`` column."""
        return self.root.spark.read.text(self._paths(name)).toDF("line")

    @contextmanager
    def _publishing(self, commit_range: str, tag: str) -> Iterator[Commit]:
        name = f"{commit_range}-{uuid.uuid4().hex[:8]}-{tag}"
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"A tag is made of letters, digits, '_', '.' and '-', unlike {tag!r}"
            )
        commit = Commit(self.root / name)
        yield commit
        (self.root / _MARKERS).add_file(name, "")
        self._names = _get_active_commits([*self._names, name])
        self._own.append(commit)

    def commit(self, tag: str = "run") -> AbstractContextManager[Commit]:
        """Atomically publish everything written in the ``with`` block, unless it raises."""
        return self._publishing(
            f"{_parse_commit_range(self._names[-1]).stop if self._names else 1:06d}",
            tag,
        )

    def compact(
        self,
        appended: Sequence[str],
        snapshots: Sequence[str] = (),
        complete: Callable[[Commit], None] | None = None,
    ) -> None:
        """Merge the latest ``COMMITS_PER_MERGE`` commits whenever they cover ranges of equal length.

        This tiered compaction keeps the commit count low. The merged commit holds all their rows for the ``appended``
        tables, the latest version of the ``snapshots``, and any outputs the ``complete`` callback derives from those.
        Superseded commits stay readable until the next compaction.
        """
        previously_active = set(self._names)
        while len(recent := self._names[-COMMITS_PER_MERGE:]) == COMMITS_PER_MERGE:
            first = _parse_commit_range(recent[0])
            last = _parse_commit_range(recent[-1])
            if len(first) > len(last):
                break
            with self._publishing(
                f"{first[0]:06d}_{last[-1]:06d}", _COMMIT_NAME.match(recent[-1])["tag"]
            ) as merged:
                for name in (*appended, *snapshots):
                    paths = self._paths(name)[
                        -COMMITS_PER_MERGE if name in appended else -1 :
                    ]
                    merged.write(
                        name, self.root.spark.read.parquet(*paths).hint("rebalance")
                    )
                if complete:
                    complete(merged)
            self._delete_own_except(previously_active.union(self._names))

    def retire(self, n_keep: int) -> None:
        """Delete the commits made by this instance, except the last ``n_keep`` and their dependencies."""
        self._delete_own_except(
            {
                name
                for commit in self._own[-n_keep:]
                for name in (commit.name, *commit.builds_on)
            }
        )

    def _delete_own_except(self, retained_names: set[str]) -> None:
        for commit in [
            commit for commit in self._own if commit.name not in retained_names
        ]:
            self._own.remove(commit)
            self._names = [name for name in self._names if name != commit.name]
            (self.root / _MARKERS / commit.name).remove()
            commit.folder.remove()


def publish_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Commit a single table as the output directory's latest snapshot, and return it."""
    with Store(rows.sparkSession, output_dir).commit() as commit:
        return commit.write(name, rows)
