"""File metadata derived from paths relative to the data root. All checks are case-sensitive and use the whole path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

# Corpus directory names, the game record extension, and each corpus's path marker for board size.
AMATEUR_CORPUS = "KGS"
PROFESSIONAL_CORPUS = "GoGoD"
RECORD_SUFFIX = ".sgf"
AMATEUR_FULL_BOARD_MARKER = "-19-"
PROFESSIONAL_OTHER_BOARD_MARKER = "Non"

CORPORA = (AMATEUR_CORPUS, PROFESSIONAL_CORPUS)


def _is_in_folder(path: Column, folder: str) -> Column:
    return path.startswith(f"{folder}/")


def corpus(path: Column) -> Column:
    """Return the top-level directory if it is a known corpus, otherwise null."""
    return coalesce(*(when(_is_in_folder(path, name), name) for name in CORPORA))


def dataset(path: Column) -> Column:
    """Return the file's dataset: amateur if that corpus name appears anywhere in the path, otherwise professional."""
    return when(path.contains(AMATEUR_CORPUS), AMATEUR_CORPUS).otherwise(
        PROFESSIONAL_CORPUS
    )


def is_record(path: Column) -> Column:
    """Return whether the path has the game record extension."""
    return path.endswith(RECORD_SUFFIX)


def is_corpus_game(path: Column) -> Column:
    """Return whether the file is eligible job input: a full-board game record in a known corpus."""
    is_amateur = _is_in_folder(path, AMATEUR_CORPUS) & path.contains(
        AMATEUR_FULL_BOARD_MARKER
    )
    is_professional = _is_in_folder(path, PROFESSIONAL_CORPUS) & ~path.contains(
        PROFESSIONAL_OTHER_BOARD_MARKER
    )
    return is_record(path) & (is_amateur | is_professional)


def parent_folders(path: Column) -> Column:
    """Return a file's parent directories below the top level, e.g. ``a/b`` and ``a/b/c`` for ``a/b/c/d.sgf``."""
    prefixes = transform(
        split(path, "/"),
        lambda _, i: call_function("substring_index", path, lit("/"), i + 1),
    )
    return F.filter(prefixes, lambda prefix, i: (i > 0) & (prefix != path))


def strip_extension(archive_name: Column) -> Column:
    """Remove the last file extension from an archive name."""
    return regexp_replace(archive_name, r"\.[^.]*+\z", "")


def archive_folder(archive_name: Column) -> Column:
    """Return an archive's extraction directory, relative to the data root and without a trailing slash."""
    return concat(lit(f"{AMATEUR_CORPUS}/"), strip_extension(archive_name))
