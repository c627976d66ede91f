"""Hourly tables updated by streaming jobs, partitioned by day so that updates rewrite only the affected partitions."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tengen.functions.clock import utc_date
from tengen.sources.store import Commit, Store, read_parts


def distinct_days(rows: DataFrame) -> list[str]:
    """Collect the distinct UTC dates of ``window_start``."""
    return [
        day
        for (day,) in rows.select(utc_date("window_start").cast("string"))
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class HourlyTable:
    """A table partitioned by the UTC date of ``window_start``.

    Each commit includes a ``<name>.json`` manifest that maps every day to its current partition directory.
    """

    store: Store
    name: str
    schema: StructType | str

    def _folders(self) -> dict[str, str]:
        if self.store.is_empty():
            return {}
        return json.loads(
            (self.store.latest().folder / f"{self.name}.json").read_text()
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally limited to the partitions for ``days``."""
        manifest, root = self._folders(), self.store.root
        selected_days = manifest.keys() if days is None else manifest.keys() & days
        return read_parts(
            root.spark,
            [(root / manifest[day]).path for day in sorted(selected_days)],
            self.schema,
        )

    def replace(
        self, days: Iterable[str], rows: DataFrame, commit: Commit
    ) -> DataFrame:
        """Overwrite the partitions for ``days`` with ``rows``, and return the rows read back from storage."""
        rows_with_day = rows.withColumn("day", utc_date("window_start").cast("string"))
        rows_with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
            commit.path(self.name)
        )
        manifest = self._folders()
        for day in days:
            manifest.pop(day, None)
        for partition_dir in (commit.folder / self.name).names():
            if partition_dir.startswith("day="):
                manifest[partition_dir.removeprefix("day=")] = (
                    f"{commit.name}/{self.name}/{partition_dir}"
                )
        commit.folder.add_file(
            f"{self.name}.json", json.dumps(manifest, indent=1, sort_keys=True)
        )
        commit.builds_on.update(
            partition_dir.partition("/")[0] for partition_dir in manifest.values()
        )
        return commit.read(self.name, rows_with_day.schema).drop("day")
