"""Jobs that ingest games and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit, zeroifnull

from tengen import schemas
from tengen.operators import parsing
from tengen.operators.deliveries import rule_violations
from tengen.operators.sampling import OFFLINE_SEED, sample_corpus_files
from tengen.session import cached
from tengen.sources.store import Commit, Store
from tengen.streaming.feeds import Feed
from tengen.streaming.runs import LiveJob, StreamRun

_REJECTS_SCHEMA = "path string, dataset string, reason string, event_time timestamp"


def parse_game_files(files: DataFrame, event_time: str = parsing.MODIFIED) -> DataFrame:
    """Parse each file into the game columns plus a rejection ``reason``, which is null for valid files."""
    return parsing.parse(files, event_time).select(*schemas.GAMES.names, "reason")


def write_games_and_rejects(
    parsed: DataFrame, commit: Commit, strict: bool = False
) -> DataFrame:
    """Write the commit's ``games`` and ``rejects`` tables, parsing each file only once, and return the games."""
    invalid_files = parsing.select_rejects(parsed).select(
        col("file_name").alias("path"), "dataset", "reason", "event_time"
    )
    with cached(parsed):
        rejects = commit.write("rejects", invalid_files)
        if strict and (example := rejects.first()):
            raise ValueError(
                f"{example.path} is unusable ({example.reason}); see {commit.path('rejects')} for all"
            )
        return commit.write("games", parsing.select_games(parsed))


def ingest_files(
    files: DataFrame,
    output_dir: str,
    fraction: float = 1.0,
    seed: int = OFFLINE_SEED,
    strict: bool = False,
    event_time: str = parsing.MODIFIED,
) -> DataFrame:
    """Overwrite the ``games`` and ``rejects`` tables with the parsed corpus files and return the games.

    ``event_time`` is the name of a timestamp column in ``files``, or ``played_on``. With ``strict``, a file that is
    unreadable or has no event time raises ``ValueError`` and the existing tables are left unchanged.
    """
    parsed = parse_game_files(sample_corpus_files(files, fraction, seed), event_time)
    with Store(files.sparkSession, output_dir).commit() as commit:
        return write_games_and_rejects(parsed, commit, strict)


def start_file_ingest(feed: Feed, run: StreamRun) -> LiveJob:
    """Parse corpus files as they arrive, appending each to the ``games`` or ``rejects`` table exactly once.

    The job's results are the union of both tables, with ``status`` set to ``stored`` or ``rejected``.
    """

    def read_results() -> DataFrame:
        stored = run.store.read_all("games", schemas.GAMES).withColumn(
            "status", lit("stored")
        )
        rejected = run.store.read_all("rejects", _REJECTS_SCHEMA).withColumn(
            "status", lit("rejected")
        )
        combined = stored.unionByName(
            rejected.withColumnRenamed("path", "file_name"), allowMissingColumns=True
        )
        return combined.select(
            "file_name", "dataset", "status", "game_length", "winner", "event_time"
        )

    def publish_batch(batch: DataFrame, tag: str) -> None:
        with run.store.commit(tag) as commit:
            write_games_and_rejects(batch, commit)
        run.store.compact(["games", "rejects"])

    return run.start_batches(
        parse_game_files(parsing.filter_corpus_files(run.read(feed))),
        publish_batch,
        read_results,
    )


def quarantine_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write unreadable corpus files, with their content and reason, to the ``quarantine`` table and return it."""
    rejects = parsing.select_rejects(parsing.parse(parsing.filter_corpus_files(files)))
    n_bytes = zeroifnull(length("content")).cast("long").alias("n_bytes")
    with Store(files.sparkSession, output_dir).commit() as commit:
        return commit.write(
            "quarantine",
            rejects.select("path", "dataset", "reason", n_bytes, "content"),
        )


def validate_deliveries(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Split deliveries into the ``clean`` and ``quarantine`` tables and return one row per invalid delivery.

    Raises ``ValueError`` if the input does not match the deliveries schema.
    """
    schemas.require_schema(deliveries, schemas.DELIVERIES)
    checked = deliveries.withColumn("reasons", rule_violations())
    with Store(deliveries.sparkSession, output_dir).commit() as commit:
        commit.write("clean", checked.filter(col("reasons") == "").drop("reasons"))
        quarantined = commit.write("quarantine", checked.filter(col("reasons") != ""))
    return quarantined.groupBy("delivery_id", "file_name", "reasons").agg(
        count("*").alias("n_rows")
    )
