"""Parse a table of files into a table of games. Parsing runs in the scan stage, with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, length, when

from tengen import schemas
from tengen.functions import paths, sgf
from tengen.functions.clock import utc_midnight

# A game's event time comes from a file column (modification time by default) or from the date it was played.
MODIFIED = "modification_time"
PLAYED_ON = "played_on"


def classify_paths(files: DataFrame) -> DataFrame:
    """Return each file's corpus, its verdict (``kept`` or the reason for exclusion) and the dataset it maps to."""
    path = col("path")
    verdict = (
        when(paths.corpus(path).isNull(), "outside")
        .when(~paths.is_record(path), "wrong_suffix")
        .when(~paths.is_corpus_game(path), "filtered")
        .otherwise("kept")
    )
    return files.select(
        "path",
        paths.corpus(path).alias("corpus"),
        verdict.alias("verdict"),
        when(paths.is_corpus_game(path), paths.dataset(path)).alias("dataset"),
    )


def filter_corpus_files(files: DataFrame) -> DataFrame:
    """Filter to the full-board records of both corpora. Either corpus may be absent."""
    return files.filter(paths.is_corpus_game(col("path")))


def filter_record_files(files: DataFrame) -> DataFrame:
    """Filter to game record files by file name, regardless of directory."""
    return files.filter(paths.is_record(col("path")))


def check_event_time(files: DataFrame, event_time: str) -> None:
    """Raise ``ValueError`` unless ``event_time`` is ``PLAYED_ON`` or names a timestamp or date column in ``files``."""
    choices = [
        name for name, dtype in files.dtypes if dtype in ("timestamp", "date")
    ] + [PLAYED_ON]
    if event_time not in choices:
        raise ValueError(
            f"Unknown event time {event_time!r}; give one of {', '.join(choices)}"
        )


def _resolve_event_time(files: DataFrame, event_time: str) -> Column:
    check_event_time(files, event_time)
    if event_time not in files.columns:
        return utc_midnight(sgf.played_on(sgf.header(col("main_line"), "DT")))
    return (
        utc_midnight(col(event_time))
        if dict(files.dtypes)[event_time] == "date"
        else col(event_time)
    )


def _with_game_columns(files: DataFrame, event_time: str = MODIFIED) -> DataFrame:
    main_line = col("main_line")
    return files.withColumns(
        {
            "file_name": col("path"),
            "dataset": paths.dataset(col("path")),
            "game_length": when(main_line.isNotNull(), sgf.game_length(main_line)),
            "winner": when(
                main_line.isNotNull(), sgf.winner(sgf.header(main_line, "RE"))
            ),
            "event_time": _resolve_event_time(files, event_time),
        }
    )


def readable_records(files: DataFrame) -> DataFrame:
    """Return the parseable records from any directory, with ``main_line`` and the game columns added.

    Spark prunes any columns that are not used downstream.
    """
    main_line = explode(sgf.first_main_line(sgf.decode_latin1(col("content"))))
    return _with_game_columns(
        filter_record_files(files).withColumn("main_line", main_line)
    )


def parse(files: DataFrame, event_time: str = MODIFIED) -> DataFrame:
    """Add the game columns to every file, plus a rejection ``reason`` that is null for valid files.

    Unparseable files are marked ``empty``, ``not_sgf`` or ``cut_short`` and have a null length and winner.
    Parseable files that lack the selected event time are marked ``no_event_time``.
    """
    content = col("content")
    text = sgf.decode_latin1(content)
    reason = (
        when(
            col("main_line").isNotNull(),
            when(col("event_time").isNull(), "no_event_time"),
        )
        .when(content.isNull() | (length(content) == 0), "empty")
        .when(sgf.has_game(text), "cut_short")
        .otherwise("not_sgf")
    )
    with_main_line = files.withColumn(
        "main_line", explode_outer(sgf.first_main_line(text))
    )
    return (
        _with_game_columns(with_main_line, event_time)
        .withColumn("reason", reason)
        .drop("main_line")
    )


def select_games(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid games from the output of ``parse``."""
    return parsed.filter(col("reason").isNull()).select(
        *extra_columns, *schemas.GAMES.names
    )


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected files from the output of ``parse``."""
    return parsed.filter(col("reason").isNotNull())
