"""Tests for directory tree readers, baseline files, the output store and scratch tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tengen.session import settings
from tengen.sources import baselines, scratch
from tengen.sources.file_tree import read_tree, scan_tree
from tengen.sources.store import Store
from tests import build
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("spell", [str, Path.as_uri])
def test_read_tree_returns_all_files(spark, tmp_path, spell):
    names = [
        "top.txt",
        "KGS/a b/100%, 碁.sgf",
        "KGS/_under/.dot.sgf",
        "KGS/[x]{y}*.sgf",
        "GoGoD/1/2/3/deep.sgf",
    ]
    files = [
        build.make_game_file(name, name.encode(), build.START + timedelta(seconds=1.5))
        for name in names
    ]
    files.append(build.make_game_file("KGS/empty.sgf", b""))
    root = build.write_tree(tmp_path / "data root", files)
    (tmp_path / "data root" / "nothing here").mkdir()
    assert_rows_equal(
        read_tree(spark, spell(Path(root))), [tuple(file.values()) for file in files]
    )


def test_read_tree_lists_flat_directory_in_batches_and_skips_broken_symlinks(
    spark, tmp_path
):
    names = [f"{i}.sgf" for i in range(10_050)]
    for name in names:
        (tmp_path / name).touch()
    (tmp_path / "broken.sgf").symlink_to(tmp_path / "absent")
    assert_rows_equal(
        read_tree(spark, str(tmp_path)).select("path", "size_bytes"),
        [(name, 0) for name in names],
    )


def test_hadoop_scan_returns_expected_rows_for_regular_files(spark, tmp_path):
    files = [
        build.make_game_file(name, b"x")
        for name in ("KGS/a b/100%, 碁.sgf", "GoGoD/year=1990/a.sgf")
    ]
    root = build.write_tree(tmp_path / "KGS in the root's name", files)
    assert_rows_equal(scan_tree(spark, root), [tuple(file.values()) for file in files])


def test_read_tree_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tree(spark, str(tmp_path / "absent"))


def test_baselines_are_read_from_text_files(spark, tmp_path, caplog):
    (tmp_path / "length").write_bytes(b"(KGS,max,1)\r\n\r\n(KGS,max,x)\n(KGS,max,2)\n")
    paths = {kind: str(tmp_path / kind) for kind in baselines.KINDS}
    with pytest.raises(FileNotFoundError, match="winner"):
        baselines.read_baseline_files(spark, paths)

    (tmp_path / "winner").write_text("(霧,none,2.5E-1)", encoding="utf-8")
    lines_df = baselines.read_baseline_files(spark, paths)
    assert_rows_equal(
        baselines.load_baselines(lines_df),
        [
            ("length", 1, "overridden", "KGS", "max", 1, None),
            ("length", 2, "blank", None, None, None, None),
            ("length", 3, "malformed", None, None, None, None),
            ("length", 4, "used", "KGS", "max", 2, None),
            ("winner", 1, "used", "霧", "none", None, 0.25),
        ],
    )
    assert "length line 3" in caplog.text
    with pytest.raises(ValueError, match="length line 3"):
        baselines.load_baselines(lines_df, strict=True)


def test_store_reads_only_completed_commits(spark, out):
    def commit_number(number, fail=False):
        with Store(spark, out).commit(f"load-{number}") as commit:
            commit.write("numbers", spark.range(number, number + 1))
            if fail:
                raise InterruptedError

    assert Store(spark, out).read_all("numbers", "id bigint").isEmpty()
    commit_number(1)
    commit_number(2)
    with pytest.raises(InterruptedError):
        commit_number(3, fail=True)

    store = Store(spark, out)
    assert store.has("load-2") and not store.has("load-3")
    assert_rows_equal(store.read_all("numbers", "id bigint"), [(1,), (2,)])
    assert_rows_equal(store.read_latest("numbers", "id bigint"), [(2,)])


def test_scratch_tables_use_session_checkpoint_dir(spark, out):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: out}):
            assert scratch.save(spark.range(1), "test").location.path.startswith(out)


def test_scratch_scope_cleans_up_own_tables_even_on_failure(spark):
    existing_table = scratch.save(spark.range(1), "test")
    with pytest.raises(InterruptedError), scratch.working_tables():
        with scratch.working_tables() as keep:
            temp_table = scratch.save(existing_table.rows, "test")
            result = keep(scratch.save(temp_table.rows, "test"))
        assert not temp_table.location.exists()
        assert_rows_equal(result.rows, [(0,)])
        raise InterruptedError
    assert existing_table.location.exists() and not result.location.exists()


def test_scratch_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")
