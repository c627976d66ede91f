"""Test archive extraction, collection, ingestion and auditing."""

import io
import zipfile

import pytest
from pyspark.sql.functions import col

from tengen import schemas
from tengen.jobs import archives as jobs
from tengen.plans import archives as plans
from tengen.sources import zips
from tengen.sources.store import Store
from tests import build
from tests.brute_force import first_game
from tests.compare import assert_rows_equal, md5, rows, run_sql


def read_archive_members(archive: dict) -> dict[str, bytes] | None:
    """Return file contents keyed by path relative to the data root, or ``None`` if the archive is corrupt."""
    try:
        with zipfile.ZipFile(
            io.BytesIO(archive["content"]), metadata_encoding="utf-8"
        ) as zip_file:
            entries = {
                info.filename: zip_file.read(info) for info in zip_file.infolist()
            }
    except Exception:
        return None
    safe_names = [
        name
        for name in entries
        if "/" not in (name[0], name[-1]) and "/../" not in f"/{name}/"
    ]
    return {get_extraction_folder(archive) + name: entries[name] for name in safe_names}


def get_extraction_folder(archive: dict) -> str:
    return f"KGS/{archive['archive_name'].rsplit('.', 1)[0]}/"


def load_archives(data_dir: str, logged: bool) -> list[dict]:
    ingested = {
        entry["archive_name"] for entry in build.load(data_dir, "ingested_archives")
    }
    return [
        archive
        for archive in build.load(data_dir, "zip_archives")
        if (archive["archive_name"] in ingested) == logged
    ]


def test_expand_archives(spark, data_dir, out):
    new_archives = load_archives(data_dir, logged=False)
    expected = [
        (archive["archive_name"], path, len(data), md5(data))
        for archive in new_archives
        for path, data in (read_archive_members(archive) or {}).items()
    ]
    assert_rows_equal(plans.expand_archives(spark, data_dir, out), expected)

    corrupt_df = (
        Store(spark, out).latest().read("rejects").filter(col("reason") == zips.DAMAGED)
    )
    assert_rows_equal(
        corrupt_df.select("archive_name"),
        [(a["archive_name"],) for a in new_archives if read_archive_members(a) is None],
    )


def test_collect_archives(spark, data_dir, out):
    ingested = {
        entry["archive_name"] for entry in build.load(data_dir, "ingested_archives")
    }
    unpacked = {
        archive["archive_name"]: read_archive_members(archive)
        for archive in load_archives(data_dir, logged=False)
    }
    expected, expected_files = [], []
    for name in set(
        run_sql(plans.EXTRACT_ARCHIVE_LINKS_SQL, data_dir)["archive_name"].to_pylist()
    ) - {""}:
        if unpacked.get(name) is None:
            expected.append(
                (
                    name,
                    (
                        "skipped"
                        if name in ingested
                        else "damaged" if name in unpacked else "missing"
                    ),
                    0,
                    0,
                )
            )
        else:
            expected.append(
                (
                    name,
                    "unpacked",
                    len(unpacked[name]),
                    sum(map(len, unpacked[name].values())),
                )
            )
            expected_files += unpacked[name].items()
            ingested.add(name)
    assert_rows_equal(plans.collect_archives(spark, data_dir, out), expected)

    rerun_df = plans.collect_archives(spark, data_dir, out)
    assert rerun_df.filter("status = 'unpacked'").isEmpty()
    assert_rows_equal(
        jobs.unpacked_files(spark, out).select("path", "content"), expected_files
    )
    assert {
        name for name, _ in rows(Store(spark, out).latest().read("log"))
    } == ingested


def expected_games(data_dir: str) -> list[tuple]:
    return [
        (
            archive["archive_name"],
            path,
            "KGS",
            len(game.moves),
            game.winner,
            archive["modification_time"],
        )
        for archive in load_archives(data_dir, logged=False)
        for path, data in (read_archive_members(archive) or {}).items()
        if path.endswith(".sgf") and "-19-" in path and (game := first_game(data))
    ]


def test_ingest_new_archives(spark, data_dir):
    assert_rows_equal(
        plans.ingest_new_archives(spark, data_dir), expected_games(data_dir)
    )


def test_reruns_after_interruption_ingest_each_game_exactly_once(
    spark, awkward_dir, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "_write_log", interrupt)
        plans.ingest_new_archives(spark, awkward_dir, out)
    assert Store(spark, out).is_empty()

    plans.ingest_new_archives(spark, awkward_dir, out)
    rejects_df = Store(spark, out).latest().read("rejects")
    assert_rows_equal(
        rejects_df.filter(col("archive_name").isin("bzip-19-.zip", "cut-19-.zip")).drop(
            "archive_name"
        ),
        [
            ("games/cut.sgf", "cut_short"),
            ("empty.sgf", "empty"),
            ("/rooted.sgf", "unsafe_entry"),
            ("games/../../escape.sgf", "unsafe_entry"),
            (None, "damaged_archive"),
        ],
    )

    assert plans.ingest_new_archives(spark, awkward_dir, out).isEmpty()
    assert_rows_equal(
        Store(spark, out).read_all("games", schemas.GAMES),
        [row[1:] for row in expected_games(awkward_dir)],
    )


def test_extraction_audit(spark, data_dir):
    extracted = {
        file["path"]: file["content"] for file in build.load(data_dir, "sgf_files")
    }
    expected = []
    for archive in load_archives(data_dir, logged=True):
        if (members := read_archive_members(archive)) is None:
            continue
        for path in members.keys() | {
            path
            for path in extracted
            if path.startswith(get_extraction_folder(archive))
        }:
            problem = (
                "missing"
                if path not in extracted
                else "extra" if path not in members else "different"
            )
            if problem != "different" or extracted[path] != members[path]:
                sizes = [
                    None if files.get(path) is None else len(files[path])
                    for files in (members, extracted)
                ]
                expected.append((archive["archive_name"], path, problem, *sizes))
    assert_rows_equal(plans.archive_extraction_audit(spark, data_dir), expected)


def test_large_archive_is_fully_extracted(spark):
    entries = [(f"{index}.sgf", str(index).encode()) for index in range(25_000)]
    unpacked_df = zips.unpack(
        build.make_dataframe(
            spark,
            "zip_archives",
            [build.make_download("big.zip", build.make_zip(entries))],
        )
    )
    assert_rows_equal(
        unpacked_df.filter(col("kind") == zips.MEMBER).select("entry", "content"),
        entries,
    )
