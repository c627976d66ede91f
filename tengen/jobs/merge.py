"""The merged games table, deduplicated to the latest version of each game.

Each load is written as a new part and compacted with the most recent parts that are not much larger than it. This
gives O(log n) parts and O(log n) rewrites per game, and avoids rewriting large parts for a small load.
Parts are bucketed by a hash of the file name, so looking up a few games reads only the matching buckets.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tengen import schemas
from tengen.operators.deliveries import ARRIVAL_ORDER, group_by_game
from tengen.sources.locations import Location
from tengen.sources.store import Commit, Store, read_parts

GAMES_PER_BUCKET = 1_000_000

_VERSION = (
    *ARRIVAL_ORDER,
    *(
        name
        for name in schemas.DELIVERIES.names
        if name not in (*ARRIVAL_ORDER, "file_name")
    ),
)
_COLUMNS = schemas.MERGED_GAMES.names
_PARTS_FILE = "parts.json"


class _Part(NamedTuple):
    commit: str
    n_rows: int
    n_buckets: int


def _bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("file_name"), lit(n_buckets)).alias("bucket")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version and earliest arrival time of each game."""
    aggregations = F.max(struct(*_VERSION)).alias("version"), F.min(
        "first_arrival"
    ).alias("first_arrival")
    return (
        group_by_game(versions)
        .agg(*aggregations)
        .select("file_name", "version.*", "first_arrival")
        .select(*_COLUMNS)
    )


def upsert_deliveries(games: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``games`` with the deliveries upserted. Row order and duplicates do not affect the result."""
    return _get_latest_versions(
        games.unionByName(
            deliveries.withColumn("first_arrival", col("arrival_time")).select(
                *_COLUMNS
            )
        )
    )


@dataclass(frozen=True)
class MergedGames:
    """A snapshot of the table: its parts under the store's root, oldest and largest first."""

    root: Location
    parts: Sequence[_Part]

    @classmethod
    def latest(cls, store: Store) -> MergedGames:
        """Load the snapshot from the store's latest commit."""
        manifest = (
            []
            if store.is_empty()
            else json.loads((store.latest().folder / _PARTS_FILE).read_text())
        )
        return cls(store.root, [_Part(*part) for part in manifest])

    def _buckets(
        self, parts: Sequence[_Part], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the parts, optionally pruned to the buckets that cover ``bucket_ids`` from a finer bucketing."""
        paths = []
        for part in parts:
            part_dir = self.root / part.commit / "games"
            ids_to_read = range(part.n_buckets) if bucket_ids is None else bucket_ids
            bucket_dirs = {
                f"bucket={bucket_id % part.n_buckets}" for bucket_id in ids_to_read
            }.intersection(part_dir.names())
            paths += [(part_dir / name).path for name in sorted(bucket_dirs)]
        return read_parts(self.root.spark, paths, schemas.MERGED_GAMES)

    def read(self) -> DataFrame:
        """Read all games. Only games that appear in a newer part need deduplication."""
        oldest = self._buckets(self.parts[:1])
        newer = self._buckets(self.parts[1:])
        upserted = _get_latest_versions(
            oldest.join(newer, "file_name", "left_semi").unionByName(newer)
        )
        return (
            oldest.join(newer, "file_name", "left_anti")
            .select(*_COLUMNS)
            .unionByName(upserted)
        )

    def look_up(self, deliveries: DataFrame) -> DataFrame:
        """Return the stored games that match the deliveries on ``file_name``."""
        max_buckets = max((part.n_buckets for part in self.parts), default=1)
        bucket_ids = [
            row.bucket
            for row in deliveries.select(_bucket_id(max_buckets)).distinct().collect()
        ]
        file_names = deliveries.select("file_name").distinct()
        return _get_latest_versions(
            self._buckets(self.parts, bucket_ids).join(
                file_names, "file_name", "left_semi"
            )
        )

    def merge(self, deliveries: DataFrame, commit: Commit) -> MergedGames:
        """Write the deliveries to the commit as a new part and return the new snapshot."""
        retained_parts = list(self.parts)
        parts_to_compact = []
        n_rows = deliveries.count()
        while retained_parts and retained_parts[-1].n_rows <= 2 * n_rows:
            parts_to_compact.append(retained_parts.pop())
            n_rows += parts_to_compact[-1].n_rows
        # Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
        parts = [
            *retained_parts,
            _Part(
                commit.name,
                n_rows,
                n_buckets=1 << (n_rows // GAMES_PER_BUCKET).bit_length(),
            ),
        ]
        merged = upsert_deliveries(self._buckets(parts_to_compact), deliveries).select(
            "*", _bucket_id(parts[-1].n_buckets)
        )
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            commit.path("games")
        )
        commit.folder.add_file(_PARTS_FILE, json.dumps(parts))
        commit.builds_on.update(part.commit for part in parts)
        return MergedGames(self.root, parts)


def merge_load(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Atomically upsert a load of deliveries and return the full table.

    The table has all the delivery columns, so the player and latest-version operators accept it in place of deliveries.
    """
    store = Store(deliveries.sparkSession, output_dir)
    with store.commit() as commit:
        return MergedGames.latest(store).merge(deliveries, commit).read()
