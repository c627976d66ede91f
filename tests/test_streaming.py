"""Tests for streaming jobs across multiple micro-batches and restarts."""

from functools import partial
from pathlib import Path

import pytest

from tengen import schemas
from tengen.functions.totals import OWN_TOTALS
from tengen.jobs import history, hourly_tables, ingest, live_tables, merge, online
from tengen.operators.parsing import readable_records
from tengen.operators.statistics import hourly_totals
from tengen.plans.catalog import QUERIES, get_reference_sql
from tengen.sources import store
from tengen.sources.baselines import read_baseline_files, read_published_baselines
from tengen.sources.store import Commit, Store
from tengen.sources.tables import read_table
from tengen.streaming import runs
from tengen.streaming.feeds import live_feed, live_file_tree, table_feed
from tengen.streaming.runs import StreamRun
from tengen.streaming.windows import closed_hours
from tests import build
from tests.build import at, make_delivery
from tests.compare import assert_rows_equal, rows, run_sql

pytestmark = pytest.mark.usefixtures("stop_leftover_queries")

JOBS = {
    "online_analysis": online.start_analysis,
    "online_comparison": online.start_comparison,
    "online_prediction": online.start_prediction,
    "stream_drift_alerts": online.start_drift_alerts,
    "stream_late_games": live_tables.start_late_capture,
    "stream_sample_games": live_tables.start_sampling,
    "stream_trailing_day_stats": live_tables.start_trailing_stats,
    "stream_player_sessions": live_tables.start_player_sessions,
    "stream_live_baseline": live_tables.start_live_baseline,
    "stream_distinct_games": live_tables.start_distinct_hours,
    "stream_corrected_hours": live_tables.start_corrected_hours,
}


@pytest.fixture
def inbox(tmp_path):
    return build.LandingFolder(tmp_path / "inbox")


def delete_last_commit(run: StreamRun) -> None:
    """Delete the last checkpoint commit to simulate a crash after writing output, so Spark replays that batch."""
    commits_dir = Path(run.folder.path, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_results_match_reference_across_batches_and_restarts(
    spark, awkward_dir, inbox, out, name
):
    start_job = JOBS[name]
    if name in ("online_comparison", "stream_drift_alerts"):
        start_job = partial(
            start_job, baseline_lines=read_table(spark, awkward_dir, "baseline_lines")
        )
    games = sorted(
        build.load(awkward_dir, "games"),
        key=lambda game: (game["arrival_time"], game["delivery_id"]),
    )

    inbox.land(*games[:250])
    job = start_job(live_feed(spark, inbox.path), StreamRun(spark, out))
    job.catch_up()
    inbox.land(*games[250:420])
    job.catch_up()
    job.stop()
    delete_last_commit(job.run)
    inbox.land(*games[420:])
    result = start_job(live_feed(spark, inbox.path), StreamRun(spark, out)).finish()

    expected = run_sql(get_reference_sql(name), awkward_dir)
    if "length_sum" in result.columns:
        result = result.withColumn("length_mean", OWN_TOTALS.mean())
    assert expected.num_rows
    assert_rows_equal(result.select(expected.column_names), expected)


def test_hourly_window_is_emitted_once_when_arrival_time_reaches_cutoff(
    spark, inbox, out
):
    run = StreamRun(spark, out)
    hourly_df = closed_hours(live_feed(spark, inbox.path), run).filter(
        "dataset = 'KGS'"
    )
    job = run.start_table(hourly_df.select("window_start", "n_games", "length_sum"))

    future_dated_game = make_delivery(7, at(500), arrival_time=at(0, 20))
    inbox.land(
        make_delivery(100, at(0, 10)),
        future_dated_game,
        make_delivery(201, at(0, 59, 59)),
        make_delivery(50, at(1, 0, 59)),
    )
    assert job.catch_up().isEmpty()

    inbox.land(
        make_delivery(300, at(0, 59, 45), arrival_time=at(1, 0, 59.999)),
        make_delivery(70, at(1, 1)),
    )
    assert_rows_equal(job.catch_up(), [(at(0), 3, 601)])

    inbox.land(make_delivery(999, at(0, 30), arrival_time=at(1, 1)))
    assert_rows_equal(job.finish(), [(at(0), 3, 601), (at(1), 2, 120), (at(500), 1, 7)])
    assert (job.n_late, job.n_dropped) == (1, 0)


def test_allowed_lateness_is_configurable(spark, inbox, out):
    feed = live_feed(spark, inbox.path, max_files_per_batch=1)
    with pytest.raises(ValueError, match="negative"):
        online.start_analysis(feed, StreamRun(spark, out), delay_seconds=-1)
    inbox.land(
        make_delivery(10, at(0), arrival_time=at(1, 4)),
        make_delivery(20, at(0), arrival_time=at(1, 5)),
    )
    result = online.start_analysis(
        feed, StreamRun(spark, out), delay_seconds=300
    ).finish()
    assert_rows_equal(result.filter("label = 'max'").select("value"), [(10,)])


def test_analysis_prints_and_saves_lines_and_fresh_run_overwrites_them(
    spark, inbox, out, capsys
):
    inbox.land(make_delivery(100, at(0)))
    online.start_analysis(live_feed(spark, inbox.path), StreamRun(spark, out)).finish()
    capsys.readouterr()
    inbox.land(make_delivery(201, at(0), winner="white"))
    online.start_analysis(
        live_feed(spark, inbox.path), StreamRun(spark, out, fresh=True)
    ).finish()

    expected_lines = {
        "length": ["(KGS,count,2)", "(KGS,max,201)", "(KGS,mean,150)", "(KGS,min,100)"],
        "winner": ["(KGS,black,0.5)", "(KGS,none,0.0)", "(KGS,white,0.5)"],
    }
    for kind, expected in expected_lines.items():
        assert_rows_equal(
            StreamRun(spark, out).store.read_all_lines(kind), zip(expected)
        )
    assert sorted(capsys.readouterr().out.split()) == sorted(
        expected_lines["length"] + expected_lines["winner"]
    )


def test_finishing_a_run_is_idempotent(spark, inbox, out, capsys):
    inbox.land(make_delivery(100, at(0)), make_delivery(201, at(1), winner=None))
    for _ in range(2):
        result = online.start_prediction(
            live_feed(spark, inbox.path), StreamRun(spark, out)
        ).finish()
        assert_rows_equal(
            result.select("forecast_for", "predicted_mean"),
            [(at(1), 100), (at(2), 150)],
        )
    printed = capsys.readouterr().out.splitlines()
    assert printed.count("Predicted KGS mean game length for the next hour: 150") == 1
    assert "Predicted win percentages for the next hour: (KGS,none,0.5)" in printed
    assert "(KGS,mean,201)" in printed


def test_failed_batch_publishes_no_partial_output(spark, inbox, out, monkeypatch):
    original_write_lines = Commit.write_lines

    def fail_on_winner_write(commit, name, rows):
        if name == "winner":
            raise OSError("disk full")
        original_write_lines(commit, name, rows)

    def read_published_count_line(run):
        return (
            read_published_baselines(spark, run.results_dir)
            .filter("line LIKE '%count%'")
            .first()
            .line
        )

    inbox.land(make_delivery())
    job = live_tables.start_live_baseline(
        live_feed(spark, inbox.path), StreamRun(spark, out)
    )
    job.catch_up()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Commit, "write_lines", fail_on_winner_write)
        inbox.land(make_delivery())
        job.finish()
    assert read_published_count_line(job.run) == "(KGS,count,1)"

    live_tables.start_live_baseline(
        live_feed(spark, inbox.path), StreamRun(spark, out)
    ).finish()
    assert read_published_count_line(job.run) == "(KGS,count,2)"


def test_comparison_keeps_initial_baseline_across_restarts(
    spark, inbox, out, tmp_path, capsys
):
    baseline_paths = {
        "length": tmp_path / "length.txt",
        "winner": tmp_path / "winner.txt",
    }
    baseline_paths["length"].write_text("(KGS,count,243)\n")
    baseline_paths["winner"].write_text("(GoGoD,black,0.5)\n")

    def start_job():
        baseline_df = read_baseline_files(
            spark, {kind: str(path) for kind, path in baseline_paths.items()}
        )
        return online.start_comparison(
            live_feed(spark, inbox.path), StreamRun(spark, out), baseline_df
        )

    job = start_job()
    baseline_paths["length"].write_text("(KGS,count,1)\n")
    inbox.land(*(make_delivery() for _ in range(58)), make_delivery(event_time=at(5)))
    job.catch_up()
    job.stop()
    printed = capsys.readouterr().out
    assert (
        printed
        == "stream-1h-stat: (KGS,count,58)      , batch-stat: (KGS,count,243)     , diff: 185\n"
    )
    assert_rows_equal(
        start_job().finish().select("stream_value", "batch_value"),
        [(58.0, 243.0), (1.0, 243.0)],
    )


def test_jobs_fail_to_start_with_missing_or_malformed_baseline(spark, inbox, out):
    def make_baseline_df(**lines_by_kind):
        return build.make_dataframe(
            spark, "baseline_lines", build.baseline_lines(**lines_by_kind)
        )

    feed = live_feed(spark, inbox.path)
    run = StreamRun(spark, out)
    with pytest.raises(FileNotFoundError, match="winner"):
        online.start_comparison(feed, run, make_baseline_df(length=["(KGS,max,1)"]))
    with pytest.raises(FileNotFoundError, match="length"):
        online.start_drift_alerts(feed, run, make_baseline_df(winner=["(KGS,black,1)"]))
    with pytest.raises(ValueError, match="length line 2"):
        online.start_comparison(
            feed,
            run,
            make_baseline_df(length=["", "(KGS,max,x)"], winner=["(KGS,black,1)"]),
            strict=True,
        )
    assert not spark.streams.active


def test_merged_hourly_windows_wait_for_slowest_source(spark, inbox, out, tmp_path):
    sgf_inbox = build.LandingFolder(tmp_path / "files", "sgf_files")

    def start_job():
        sgf_feed = live_feed(spark, sgf_inbox.path, schemas.FILES).transform(
            readable_records
        )
        feeds = {"games": live_feed(spark, inbox.path), "files": sgf_feed}
        return live_tables.start_merged_hours(feeds, StreamRun(spark, out))

    def select_counts(hourly_df):
        return hourly_df.select("window_start", "n_games", "n_from_files")

    inbox.land(
        make_delivery(event_time=at(0)),
        make_delivery(event_time=at(2)),
        make_delivery(event_time=at(9)),
    )
    job = start_job()
    assert job.catch_up().isEmpty()
    sgf_inbox.land(
        *(
            build.make_game_file(
                f"KGS/{hour}.sgf", build.make_sgf_record(["aa"]), at(hour, 30)
            )
            for hour in (0, 1)
        )
    )
    assert_rows_equal(select_counts(job.catch_up()), [(at(0), 2, 1)])
    job.stop()

    job = start_job()
    job.run.end_input("files")
    closed_windows = [(at(0), 2, 1), (at(1), 1, 1), (at(2), 1, 0)]
    assert_rows_equal(select_counts(job.catch_up()), closed_windows)
    job.stop()

    job = start_job()
    inbox.land(make_delivery(event_time=at(9)), make_delivery(event_time=at(11)))
    assert_rows_equal(select_counts(job.catch_up()), [*closed_windows, (at(9), 2, 0)])
    assert_rows_equal(
        select_counts(job.finish()), [*closed_windows, (at(9), 2, 0), (at(11), 1, 0)]
    )


def test_session_stays_open_for_games_within_allowed_lateness(spark, inbox, out):
    job = live_tables.start_player_sessions(
        live_feed(spark, inbox.path), StreamRun(spark, out)
    )
    inbox.land(
        make_delivery(10, at(0), black_player="ann"), make_delivery(None, at(0, 31))
    )
    assert job.catch_up().isEmpty()
    inbox.land(
        make_delivery(
            None,
            at(0, 30),
            arrival_time=at(0, 31),
            black_player="ann",
            white_player="ann",
        ),
        make_delivery(5, at(1, 0, 1), white_player="ann"),
        make_delivery(None, at(1, 5)),
    )
    first_session = ("ann", at(0), at(0, 30), 3, 2, 10)
    assert_rows_equal(job.catch_up(), [first_session])
    assert_rows_equal(
        job.finish(), [first_session, ("ann", at(1, 0, 1), at(1, 0, 1), 1, 0, 5)]
    )


def test_player_session_partitions_scale_with_backlog_size(
    spark, awkward_dir, out, monkeypatch
):
    feed = table_feed(spark, awkward_dir, "games")
    monkeypatch.setattr(runs, "_BACKLOG_BYTES_PER_PARTITION", feed.backlog_bytes / 11.5)
    job = live_tables.start_player_sessions(feed, StreamRun(spark, out))
    assert_rows_equal(
        job.finish(), run_sql(get_reference_sql("stream_player_sessions"), awkward_dir)
    )
    assert job.query.recentProgress[0].stateOperators[0].numShufflePartitions == 12


def test_correction_moves_game_and_deletes_empty_window(spark, inbox, out):
    def select_max_lengths(hourly_df):
        return hourly_df.select("dataset", "window_start", "length_max")

    job = live_tables.start_corrected_hours(
        live_feed(spark, inbox.path), StreamRun(spark, out)
    )
    inbox.land(
        make_delivery(300, at(0), file_name="a"),
        make_delivery(100, at(0)),
        make_delivery(50, at(1), file_name="b"),
    )
    assert_rows_equal(
        select_max_lengths(job.catch_up()), [("KGS", at(0), 300), ("KGS", at(1), 50)]
    )
    inbox.land(
        make_delivery(None, at(60), file_name="a"),
        make_delivery(60, at(70), file_name="b", dataset="GoGoD"),
    )
    assert_rows_equal(
        select_max_lengths(job.finish()), [("KGS", at(0), 100), ("GoGoD", at(70), 60)]
    )


def test_corrections_read_only_affected_partitions(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(merge, "GAMES_PER_BUCKET", 2)
    job = live_tables.start_corrected_hours(
        live_feed(spark, inbox.path), StreamRun(spark, out)
    )
    inbox.land(
        *(make_delivery(100, at(24 * day), file_name=f"day {day}") for day in range(30))
    )
    job.catch_up()

    partitions_read = set()

    def spy_read_parts(spark, paths, schema):
        partitions_read.update(Path(path).name for path in paths)
        return store.read_parts(spark, paths, schema)

    with monkeypatch.context() as patch:
        patch.setattr(merge, "read_parts", spy_read_parts)
        patch.setattr(hourly_tables, "read_parts", spy_read_parts)
        inbox.land(
            *(
                make_delivery(
                    7, at(24 * day), file_name=f"day {day}", arrival_time=at(999)
                )
                for day in (0, 29)
            )
        )
        job.query.processAllAvailable()
    day_partitions = {name for name in partitions_read if name.startswith("day=")}
    assert (
        day_partitions == {"day=2019-11-01", "day=2019-11-30"}
        and len(partitions_read - day_partitions) <= 2
    )
    assert (
        job.run.store.latest().read("games").count()
        == job.run.store.latest().read("hours").count()
        == 2
    )
    assert_rows_equal(job.finish().select("length_max"), [(7,)] * 2 + [(100,)] * 28)


def test_streaming_job_deletes_only_its_own_unreferenced_versions(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr(live_tables, "VERSIONS_KEPT", 1)
    for days in ([0], [0, 1, 1]):
        job = live_tables.start_distinct_hours(
            live_feed(spark, inbox.path), StreamRun(spark, out)
        )
        for day in days:
            inbox.land(make_delivery(event_time=at(24 * day)))
            hourly_df = job.catch_up()
        job.stop()
    assert_rows_equal(
        hourly_df.select("window_start", "n_games"), [(at(0), 2), (at(24), 2)]
    )
    retained_versions = [
        folder.name.split("-", 2)[2]
        for folder in sorted(Path(job.run.results_dir).glob("0*"))
    ]
    assert retained_versions == ["batch-0", "batch-1", "batch-3"]


def test_commits_are_compacted_while_job_runs(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_MERGE", 2)
    baseline_df = build.make_dataframe(
        spark,
        "baseline_lines",
        build.baseline_lines(length=["(KGS,mean,1)"], winner=[""]),
    )
    for hours in ([0, 1, 2], [3, 4]):
        job = online.start_all_reports(
            live_feed(spark, inbox.path), StreamRun(spark, out), baseline_df
        )
        for hour in hours:
            inbox.land(make_delivery(2 * hour, at(hour, 30)))
            job.catch_up()
        if hour == 2:
            job.stop()
            delete_last_commit(job.run)
    means_df = (
        job.finish().filter("label = 'mean'").select("observed", "baseline", "forecast")
    )
    assert_rows_equal(means_df, [(2.0 * hour, 1.0, 1.0 * hour) for hour in range(5)])
    run = StreamRun(spark, out)
    commits = {
        Path(file).parents[1].name.partition("-")[0]
        for file in online.read_published_hours(run).inputFiles()
    }
    assert commits == {"000001_000004", "000005"}
    assert run.store.read_all_lines("winner").count() == 15


def test_repairing_analysis_with_late_games_matches_batch_totals(
    spark, awkward_dir, inbox, out
):
    games = build.load(awkward_dir, "games")
    inbox.land(*games)
    analysis_job = online.start_analysis(
        live_feed(spark, inbox.path), StreamRun(spark, f"{out}/analyze")
    )
    analysis_job.finish()
    late_df = live_tables.start_late_capture(
        live_feed(spark, inbox.path), StreamRun(spark, f"{out}/late")
    ).finish()
    assert rows(
        history.repair_late_hours(
            online.read_published_hours(analysis_job.run),
            late_df,
            f"{out}/repaired",
            "all",
        )
    )
    repaired_df = Store(spark, f"{out}/repaired").latest().read("hours")
    assert_rows_equal(
        repaired_df, hourly_totals(build.make_dataframe(spark, "games", games))
    )


def test_quantile_state_is_restored_after_mid_window_restart(spark, inbox, out):
    def start_job():
        return live_tables.start_length_quantiles(
            live_feed(spark, inbox.path), StreamRun(spark, out)
        )

    inbox.land(*(make_delivery(length, at(0, 10)) for length in range(1, 61)))
    job = start_job()
    job.catch_up()
    job.stop()
    delete_last_commit(job.run)
    inbox.land(*(make_delivery(length, at(0, 20)) for length in range(61, 101)))
    assert_rows_equal(start_job().finish(), [("KGS", at(0), 100, 50, 90)])


@pytest.mark.parametrize("state_partitions, expected", [(None, 8), (3, 3)])
def test_state_partitions_default_to_spark_shuffle_partitions(
    spark, inbox, out, state_partitions, expected
):
    inbox.land(make_delivery())
    run = StreamRun(spark, out, state_partitions=state_partitions)
    job = live_tables.start_distinct_hours(live_feed(spark, inbox.path), run)
    job.finish()
    assert (
        job.query.recentProgress[0].stateOperators[0].numShufflePartitions == expected
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    # Partition paths do not distinguish an empty dataset name from null, so tests compare against the table as read back.
    read_table(spark, awkward_dir, "games").write.partitionBy("dataset").parquet(
        f"{data_dir}/games.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["online_analysis", "stream_late_games", "stream_corrected_hours"]
)
def test_partitioned_source_matches_unpartitioned_results(
    spark, partitioned_dir, tmp_path, name
):
    unpartitioned_dir = build.write_tables(
        tmp_path,
        games=read_table(spark, partitioned_dir, "games").toArrow().to_pylist(),
    )
    assert_rows_equal(
        QUERIES[name](spark, partitioned_dir),
        run_sql(get_reference_sql(name), unpartitioned_dir),
    )


def test_order_independent_backfill_commits_each_batch(
    spark, awkward_dir, out, monkeypatch
):
    monkeypatch.setattr("tengen.streaming.feeds.BACKFILL_BATCH_BYTES", 1)
    monkeypatch.setattr(store, "COMMITS_PER_MERGE", 2)
    result = QUERIES["stream_ingest_files"](spark, awkward_dir, out)
    assert_rows_equal(
        result, run_sql(get_reference_sql("stream_ingest_files"), awkward_dir)
    )
    assert StreamRun(spark, out).store.has("batch-2")


def test_files_in_nested_directories_are_ingested_exactly_once(spark, out, tmp_path):
    source_dir = tmp_path / "the data" / "GoGoD" / "1990, 100%"
    source_dir.mkdir(parents=True)

    def start_job():
        file_feed = live_file_tree(spark, str(tmp_path / "the data"), f"{out}/swept")
        return ingest.start_file_ingest(file_feed, StreamRun(spark, out))

    for name in ("a.sgf", "_b.sgf"):
        (source_dir / name).write_bytes(build.make_sgf_record(["aa"]))
    job = start_job()
    job.catch_up()
    job.stop()
    delete_last_commit(job.run)
    for name, content in {
        "b.sgf": b"made up to be rejected",
        ".c.sgf": build.make_sgf_record(["aa"]),
        "e.sgf": b"",
    }.items():
        (source_dir / name).write_bytes(content)
    expected = [
        (f"GoGoD/1990, 100%/{name}.sgf", "stored", 1) for name in ("a", "_b", ".c")
    ]
    expected += [(f"GoGoD/1990, 100%/{name}.sgf", "rejected", None) for name in "be"]
    assert_rows_equal(
        start_job().finish().select("file_name", "status", "game_length"), expected
    )
