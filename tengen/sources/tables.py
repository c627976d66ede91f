"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tengen import schemas

TABLE_SCHEMAS = {
    "games": schemas.DELIVERIES,
    "game_history": schemas.GAME_HISTORY,
    "sgf_files": schemas.FILES,
    "zip_archives": schemas.ARCHIVES,
    "index_pages": schemas.INDEX_PAGES,
    "ingested_archives": schemas.ARCHIVE_LOG,
    "baseline_lines": schemas.BASELINE_LINES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of parsed game deliveries."""
    return read_table(spark, data_dir, "games")


def read_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw SGF files."""
    return read_table(spark, data_dir, "sgf_files")
