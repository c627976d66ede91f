"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per parsed game record.
GAMES = _build_schema(
    file_name=StringType(),
    dataset=StringType(),
    game_length=IntegerType(),
    winner=StringType(),
    event_time=TimestampType(),
)

# One row per game delivery from the feed. Games may be redelivered with corrections.
DELIVERIES = _build_schema(
    delivery_id=LongType(),
    file_name=StringType(),
    dataset=StringType(),
    game_length=IntegerType(),
    winner=StringType(),
    event_time=TimestampType(),
    arrival_time=TimestampType(),
    black_player=StringType(),
    white_player=StringType(),
    black_rank=StringType(),
    white_rank=StringType(),
    handicap=IntegerType(),
    komi=DoubleType(),
)

# One row per game: its latest delivery and its first arrival time.
MERGED_GAMES = StructType([*DELIVERIES, StructField("first_arrival", TimestampType())])

# One row per historical game that predates the feed.
GAME_HISTORY = _build_schema(
    game_id=LongType(),
    dataset=StringType(),
    game_length=IntegerType(),
    winner=StringType(),
    event_time=TimestampType(),
)

# One row per file; the path is relative to the data root.
FILES = _build_schema(
    path=StringType(),
    modification_time=TimestampType(),
    size_bytes=LongType(),
    content=BinaryType(),
)

ARCHIVES = _build_schema(
    archive_name=StringType(),
    modification_time=TimestampType(),
    size_bytes=LongType(),
    content=BinaryType(),
)

ARCHIVE_LOG = _build_schema(archive_name=StringType(), ingested_at=TimestampType())

INDEX_PAGES = _build_schema(page_id=LongType(), url=StringType(), html=StringType())

BASELINE_LINES = _build_schema(
    kind=StringType(), line_no=IntegerType(), line=StringType()
)

# Aggregate columns written by the jobs; see functions.totals.
_TOTALS = {
    "n_games": LongType(),
    "length_sum": LongType(),
    "length_max": IntegerType(),
    "length_min": IntegerType(),
    "n_black": LongType(),
    "n_white": LongType(),
    "n_none": LongType(),
}
DATASET_TOTALS = _build_schema(dataset=StringType(), **_TOTALS)
HOURLY_TOTALS = _build_schema(
    dataset=StringType(), window_start=TimestampType(), **_TOTALS
)


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``ValueError`` unless the DataFrame has exactly the expected columns and types, in any order."""
    actual_fields = sorted(field.simpleString() for field in df.schema)
    expected_fields = sorted(field.simpleString() for field in expected_schema)
    if actual_fields != expected_fields:
        missing = [column for column in expected_fields if column not in actual_fields]
        unexpected = [
            column for column in actual_fields if column not in expected_fields
        ]
        raise ValueError(
            f"The input does not match the schema: missing {missing}, unexpected {unexpected}"
        )
