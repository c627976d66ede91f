"""Game ingestion queries: file selection, parsing, validation, upserts, sampling and export."""

from pyspark.sql import DataFrame, SparkSession

from tengen.jobs import history, ingest
from tengen.jobs.merge import merge_load
from tengen.operators import parsing, sampling
from tengen.operators.deliveries import split_by_arrival
from tengen.plans import sql_parts as sql
from tengen.plans.outputs import output
from tengen.sources.tables import read_game_files, read_games, read_table, table_path


def scan_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file by path, returning its dataset if the jobs would ingest it or the reason it is excluded."""
    return parsing.classify_paths(read_table(spark, data_dir, "sgf_files"))


SCAN_CORPUS_FILES_SQL = f"""
SELECT path, nullif(regexp_extract(path, '^(KGS|GoGoD)/', 1), '') AS corpus,
       CASE WHEN corpus IS NULL THEN 'outside' WHEN path NOT LIKE '%.sgf' THEN 'wrong_suffix'
            WHEN {sql.IS_CORPUS_GAME} THEN 'kept' ELSE 'filtered' END AS verdict,
       CASE WHEN verdict = 'kept' THEN if(contains(path, 'KGS'), 'KGS', 'GoGoD') END AS dataset
FROM sgf_files"""


def ingest_game_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the corpus files once into a typed games table, writing unparseable files to a rejects table."""
    return ingest.ingest_files(
        read_game_files(spark, data_dir), output(spark, output_dir)
    )


INGEST_GAME_FILES_SQL = f"SELECT file_name, dataset, game_length, winner, event_time FROM {sql.CORPUS_GAMES}"


def rejected_game_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable corpus files with a rejection reason, so that they can be fetched again."""
    return ingest.quarantine_files(
        read_game_files(spark, data_dir), output(spark, output_dir)
    ).drop("content")


REJECTED_GAME_FILES_SQL = f"""
SELECT path, dataset,
       CASE WHEN content IS NULL OR content = '' THEN 'empty' WHEN from_start = '' THEN 'not_sgf'
            ELSE 'cut_short' END AS reason,
       coalesce(octet_length(content), 0) AS n_bytes
FROM {sql.RECORD_FILES} WHERE {sql.IS_CORPUS_GAME} AND main_line = ''"""


def validate_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed's schema, split the feed into valid and quarantined rows, and list the invalid deliveries."""
    raw_deliveries = spark.read.parquet(table_path(data_dir, "games"))
    return ingest.validate_deliveries(raw_deliveries, output(spark, output_dir))


VALIDATE_GAMES_SQL = """
SELECT delivery_id, file_name, reasons, count(*) AS n_rows
FROM (SELECT *, concat_ws(',', if(dataset IS NULL, 'null_dataset', NULL), if(game_length IS NULL, 'null_length', NULL),
                          if(game_length < 0, 'negative_length', NULL), if(event_time IS NULL, 'null_time', NULL),
                          if(winner IN ('black', 'white', 'none'), NULL, 'bad_winner')) AS reasons
      FROM games)
WHERE reasons <> '' GROUP BY ALL"""


def upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert deliveries in batches into a deduplicated table that holds the latest version of each game."""
    table_dir = output(spark, output_dir)
    snapshots = [
        merge_load(batch, table_dir)
        for batch in split_by_arrival(read_games(spark, data_dir), n_loads)
    ]
    version_columns = "delivery_id", "dataset", "game_length", "winner", "event_time"
    return snapshots[-1].select("file_name", *version_columns, "first_arrival")


UPSERT_GAMES_SQL = f"""
SELECT file_name, delivery_id, dataset, game_length, winner, event_time, first_arrival
FROM {sql.LATEST}
JOIN (SELECT file_name, min(arrival_time) AS first_arrival FROM {sql.DELIVERIES} GROUP BY ALL) USING (file_name)"""


def sample_games_exact(
    spark: SparkSession,
    data_dir: str,
    fraction: float = sampling.DEFAULT_FRACTION,
    seed: int = sampling.OFFLINE_SEED,
) -> DataFrame:
    """Draw a reproducible sample of an exact fraction of each dataset's games."""
    return sampling.sample_games(read_games(spark, data_dir), fraction, seed)


SAMPLE_GAMES_EXACT_SQL = """
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || file_name), file_name) AS sample_rank
FROM (SELECT DISTINCT dataset, file_name FROM games WHERE dataset IS NOT NULL)
QUALIFY sample_rank <= count(*) OVER (PARTITION BY dataset) // 100"""


def export_game_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the games as text records."""
    return history.export_games(
        read_games(spark, data_dir), output(spark, output_dir)
    ).select("delivery_id", "line")


EXPORT_GAME_LINES_SQL = f"""
SELECT delivery_id,
       printf('(%s,%s,%d,%s,%s)', file_name, dataset, game_length, outcome, strftime(event_time, '%Y-%m-%d %H:%M:%S'))
           AS line
FROM {sql.TIMED}"""
