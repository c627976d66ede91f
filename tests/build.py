"""Builders for small test input tables."""

import io
import os
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tengen.sources.tables import TABLE_SCHEMAS, table_path
from tests.compare import rows

START = datetime(2019, 11, 1)

_ids = count(1)


def at(hours: int = 0, minutes: int = 0, seconds: float = 0) -> datetime:
    """Return the naive UTC timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_delivery(
    game_length: int | None = 200, event_time: datetime | None = START, **overrides
) -> dict:
    """Build an on-time delivery row for a new game, then apply ``overrides``."""
    delivery_id = next(_ids)
    defaults = {
        "delivery_id": delivery_id,
        "file_name": f"game-{delivery_id}.sgf",
        "dataset": "KGS",
        "winner": "black",
        "arrival_time": event_time or START,
    }
    return defaults | {"game_length": game_length, "event_time": event_time} | overrides


def make_win(winner: str, loser: str, event_time: datetime = START) -> dict:
    return make_delivery(event_time=event_time, black_player=winner, white_player=loser)


def make_game_file(
    path: str, content: bytes | None, modification_time: datetime = START
) -> dict:
    return {
        "path": path,
        "modification_time": modification_time,
        "size_bytes": len(content or b""),
        "content": content,
    }


def make_download(name: str, content: bytes | None) -> dict:
    return {"archive_name": name} | make_game_file(name, content)


def baseline_lines(**lines_by_kind: list[str]) -> list[dict]:
    return [
        {"kind": kind, "line_no": line_no, "line": line}
        for kind, lines in lines_by_kind.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_sgf_record(points: Iterable[str], headers: str = "RE[B+R]") -> bytes:
    """Build an SGF record in which black and white alternate playing the given points."""
    moves = "".join(
        f";{'BW'[index % 2]}[{point}]" for index, point in enumerate(points)
    )
    return f"(;{headers}{moves})".encode()


def make_zip(
    entries: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet files and return the data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])[part::3]),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def write_tree(root: Path, files: list[dict]) -> str:
    """Write each row of a file table to disk under ``root``, preserving its modification time."""
    for file in files:
        path = root / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (0, file["modification_time"].replace(tzinfo=UTC).timestamp()))
    return str(root)


def load(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows as dicts, with timestamps as naive UTC."""
    table = pq.read_table(table_path(data_dir, name))
    return [dict(zip(table.column_names, row)) for row in rows(table)]


class LandingFolder:
    """A landing directory to which a table's part files are written atomically."""

    def __init__(self, folder: Path, name: str = "games") -> None:
        folder.mkdir()
        self.path = str(folder)
        self._folder = folder
        self._name = name
        self._parts = count()

    def land(self, *records: dict) -> None:
        temp_path = self._folder / ".landing"
        pq.write_table(make_arrow_table(self._name, list(records)), temp_path)
        temp_path.rename(self._folder / f"part-{next(self._parts)}.parquet")
