"""Tests for multi-job runs, event-time and baseline options, and per-corpus watermarks."""

import struct
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tengen import cli
from tengen.jobs import online, runner
from tengen.jobs.ingest import ingest_files
from tengen.plans import archives, main_jobs
from tengen.sources.store import Store
from tengen.streaming.corpora import read_corpus_feeds_from_tree
from tengen.streaming.runs import StreamRun
from tests import build
from tests.build import at, make_delivery, make_game_file, make_sgf_record
from tests.compare import assert_rows_equal, rows, run_sql

pytestmark = pytest.mark.usefixtures("stop_leftover_queries")


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    return lambda *args: cli.main(args)


@pytest.fixture
def baseline_files(tmp_path):
    (tmp_path / "length.txt").write_text("(KGS,max,7)\n")
    (tmp_path / "winner.txt").write_text("(KGS,black,0.25)\n")
    return str(tmp_path / "length.txt"), str(tmp_path / "winner.txt")


def make_amateur_game_file(hour, prefix="a"):
    return make_game_file(
        f"KGS/-19-/{prefix}{hour}.sgf", make_sgf_record(["aa"] * hour), at(hour, 30)
    )


def make_professional_game_file(hour):
    return make_game_file(
        f"GoGoD/{hour}.sgf", make_sgf_record(["aa"] * hour), at(hour, 30)
    )


def counts(results_df):
    return results_df.filter("label = 'count'").select("dataset", "window_start")


def test_lagging_corpus_is_counted_after_restart(spark, tmp_path, out, baseline_files):
    root = tmp_path / "data"
    (root / "KGS").mkdir(parents=True)

    def start_job():
        run = StreamRun(spark, out, strict=True)
        baseline_lines = runner.baselines_for(spark, out, baseline_files)
        return online.start_all_reports(
            read_corpus_feeds_from_tree(run, str(root)), run, baseline_lines
        )

    build.write_tree(
        root, [make_professional_game_file(0), make_professional_game_file(9)]
    )
    job = start_job()
    assert job.catch_up().isEmpty()
    job.stop()

    # The last two files are intentionally malformed.
    edge_case_files = [
        make_amateur_game_file(2, "_"),
        make_game_file("KGS/-19-/empty.sgf", b""),
        make_game_file("KGS/-19-/cut.sgf", b"(;B["),
    ]
    build.write_tree(
        root, [make_amateur_game_file(1), make_amateur_game_file(5), *edge_case_files]
    )
    job = start_job()
    closed_windows = [("GoGoD", at(0)), ("KGS", at(1)), ("KGS", at(2))]
    assert_rows_equal(counts(job.catch_up()), closed_windows)
    assert_rows_equal(
        counts(job.finish()), [*closed_windows, ("KGS", at(5)), ("GoGoD", at(9))]
    )
    rejected_df = online.read_rejected_files(job.run).select("path", "reason")
    assert_rows_equal(
        rejected_df,
        [("KGS/-19-/empty.sgf", "empty"), ("KGS/-19-/cut.sgf", "cut_short")],
    )


@pytest.mark.parametrize("strict", [False, True])
def test_files_arriving_after_window_closes_are_reported(spark, tmp_path, out, strict):
    def start_job():
        run = StreamRun(spark, out, strict=strict)
        return online.start_analysis(
            read_corpus_feeds_from_tree(run, str(tmp_path / "data")), run
        )

    build.write_tree(tmp_path / "data", [make_amateur_game_file(9)])
    job = start_job()
    job.catch_up()
    job.stop()
    build.write_tree(
        tmp_path / "data", [make_amateur_game_file(1), make_amateur_game_file(2)]
    )
    job = start_job()
    if strict:
        with pytest.raises(ValueError, match="2 rows came after"):
            job.finish()
    else:
        assert_rows_equal(counts(job.finish()), [("KGS", at(9))])
    assert (job.n_late, job.n_dropped) == (0, 2)


def test_accepts_explicit_baseline_paths(
    spark, tmp_path, out, baseline_files, command, capsys
):
    tables_dir = build.write_tables(tmp_path / "tables", games=[make_delivery(10)])
    root = build.write_tree(tmp_path / "data", [make_amateur_game_file(10)])
    comparison_df = main_jobs.online_comparison(
        spark, tables_dir, baseline_files=baseline_files
    )
    assert_rows_equal(
        comparison_df.select("label", "diff"), [("max", 3.0), ("black", 0.75)]
    )
    expected_stdout = capsys.readouterr().out
    command(
        "run",
        root,
        "--output",
        out,
        "--jobs",
        "compare",
        "--fraction",
        "1",
        "--baselines",
        *baseline_files,
    )
    assert capsys.readouterr().out == expected_stdout
    command("query", "read_saved_baselines", tables_dir, "--baselines", *baseline_files)
    assert capsys.readouterr().out.count("used") == 2
    with pytest.raises(FileNotFoundError, match="winner baseline"):
        main_jobs.follow_corpora(
            spark,
            tables_dir,
            baseline_files=[baseline_files[0], f"{out}/absent"],
            data_root=root,
        )


def test_played_on_event_time_supports_pre_epoch_dates(spark, tmp_path, out, command):
    days = [
        "1600-01-01",
        "1969-12-31,1970-01-01",
        "1970-01-01",
        "1599-12-31",
        "2023-02-29",
        "1999",
    ]
    files = [
        make_game_file(f"GoGoD/{n}.sgf", make_sgf_record(["aa"] * n, f"DT[{day}]"))
        for n, day in enumerate(days)
    ]
    options = "--jobs", "analyze", "--fraction", "1", "--event-time", "played_on"
    command(
        "run", build.write_tree(tmp_path / "data", files), "--output", out, *options
    )

    hourly_df = online.read_published_hours(StreamRun(spark, f"{out}/analyze")).select(
        "window_start", "length_max"
    )
    assert_rows_equal(
        hourly_df,
        [
            (datetime(1600, 1, 1), 0),
            (datetime(1969, 12, 31), 1),
            (datetime(1970, 1, 1), 2),
        ],
    )
    rejected_df = (
        Store(spark, f"{out}/live_games")
        .latest()
        .read("rejects")
        .select("path", "reason")
    )
    assert_rows_equal(
        rejected_df, [(f"GoGoD/{n}.sgf", "no_event_time") for n in (3, 4, 5)]
    )


def test_event_time_accepts_any_temporal_column(spark, out):
    files_df = build.make_dataframe(
        spark, "sgf_files", [make_amateur_game_file(1)]
    ).withColumn("fetched", lit("2019-11-02").cast("date"))
    assert_rows_equal(
        ingest_files(files_df, out, event_time="fetched").select("event_time"),
        [(at(24),)],
    )
    for column in ("absent", "size_bytes"):
        with pytest.raises(ValueError, match="Unknown event time"):
            runner.run_jobs(files_df, out, event_time=column)


def test_published_files_contain_all_hourly_stats_in_order(spark, data_dir, out):
    stats = sorted(
        rows(run_sql(main_jobs.ONLINE_ANALYSIS_SQL, data_dir)),
        key=lambda row: (row[1], row[0], row[2]),
    )
    lines = {"length": [], "winner": []}
    for dataset, _, label, value, share in stats:
        kind, stat_value = (
            ("length", value) if share is None else ("winner", np.float32(share))
        )
        lines[kind].append(f"({dataset},{label},{stat_value!s})")
    expected = [
        (kind, line_number, line)
        for kind in lines
        for line_number, line in enumerate(lines[kind], 1)
    ]
    assert_rows_equal(main_jobs.publish_hourly_results(spark, data_dir, out), expected)
    assert Path(out, "hourly_winner.txt").read_bytes().decode() == "".join(
        f"{line}\n" for line in lines["winner"]
    )


def test_fresh_run_overwrites_published_files(spark, tmp_path, out, command):
    for length in (10, 20):
        tables_dir = build.write_tables(
            tmp_path / str(length), games=[make_delivery(length)]
        )
        command(
            "follow",
            "analyze",
            f"{tables_dir}/games.parquet",
            "--output",
            out,
            "--fresh",
            "--finish",
        )
    Path(out, "hourly_winner.txt").unlink()
    command("publish", "analyze", "--output", out)
    assert Path(out, "hourly_length.txt").read_text().split()[1:] == [
        "(KGS,max,20)",
        "(KGS,mean,20)",
        "(KGS,min,20)",
    ]
    assert (
        Path(out, "hourly_winner.txt").read_text()
        == "(KGS,black,1.0)\n(KGS,none,0.0)\n(KGS,white,0.0)\n"
    )


def test_archive_member_ingestion_is_idempotent(spark, tmp_path, out):
    def make_archive(name, **lengths):
        members = [
            (f"{member}.sgf", make_sgf_record(["aa"] * length))
            for member, length in lengths.items()
        ]
        return build.make_download(name, build.make_zip(members))

    downloads = [
        make_archive("a-19-.bak", old=99, both=4),
        make_archive("a-19-.zip", both=99, new=9),
        make_archive("b-19-.zip", x=99),
    ]
    html = " ".join(
        f"href=http://example.org/{download['archive_name']}" for download in downloads
    )
    tables_dir = build.write_tables(
        tmp_path / "tables",
        index_pages=[{"page_id": 1, "url": "http://example.org/", "html": html}],
        ingested_archives=[{"archive_name": "b-19-.zip"}],
        zip_archives=[*downloads, make_archive("unlinked-19-.zip", x=99)],
        sgf_files=[make_game_file("KGS/a-19-/old.sgf", make_sgf_record(["aa"]))],
    )
    for _ in range(2):
        assert_rows_equal(
            main_jobs.collect_and_analyze(spark, tables_dir, out),
            [("KGS", 3, 2, 9, 1, 4, 1.0, 0.0, 0.0)],
        )
    assert not list(
        Path(Store(spark, f"{out}/data").latest().path("entries")).rglob("*.parquet")
    )
    assert rows(Store(spark, f"{out}/offline").latest().read_lines("winner")) == [
        ("(KGS,black,1.0)",)
    ]


def test_unsupported_compression_is_not_reported_as_corruption(spark, tmp_path, out):
    # Patch the ZIP central directory to declare Deflate64 as the compression method.
    zip_bytes = bytearray(build.make_zip([("a.sgf", make_sgf_record([]))]))
    struct.pack_into("<H", zip_bytes, zip_bytes.index(b"PK\x01\x02") + 10, 9)
    tables_dir = build.write_tables(
        tmp_path / "tables",
        zip_archives=[build.make_download("a.zip", bytes(zip_bytes))],
    )
    assert archives.expand_archives(spark, tables_dir, out).isEmpty()
    assert_rows_equal(
        Store(spark, out).latest().read("rejects"),
        [("a.zip", None, "unsupported_archive")],
    )
