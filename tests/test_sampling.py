"""Tests for exact-size sampling."""

import pytest

from tengen.operators import sampling
from tests import build
from tests.compare import assert_rows_equal, md5


@pytest.mark.parametrize(
    "n_names, fraction, size",
    [(250, 0.01, 2), (99, 0.01, 0), (100, 0.29, 28), (3000, 1.0, 3000)],
)
def test_sample_selects_file_names_with_lowest_hashes(spark, n_names, fraction, size):
    names = [f"碁-{i}.sgf" for i in range(n_names)]
    games_df = build.make_dataframe(
        spark,
        "games",
        [build.make_delivery(file_name=name) for name in names + names[:5]],
    )
    ranked_names = sorted(names, key=lambda name: md5(f"7:{name}".encode()))
    expected = [("KGS", name, rank) for rank, name in enumerate(ranked_names[:size], 1)]
    assert_rows_equal(sampling.sample_games(games_df, fraction, seed=7), expected)


@pytest.mark.parametrize("fraction", [0.001, 0.1, 0.5, 0.999])
def test_per_corpus_sample_is_exact_when_cutoff_splits_a_bucket(
    spark, fraction, monkeypatch
):
    monkeypatch.setattr(sampling, "_BUCKET_DIGITS", 1)
    corpora = [
        [f"KGS/-19-/{i}.sgf" for i in range(1500)],
        [f"GoGoD/{i}.sgf" for i in range(400)],
    ]
    files_df = build.make_dataframe(
        spark,
        "sgf_files",
        [build.make_game_file(path, b"") for paths in corpora for path in paths],
    )
    expected = []
    for paths in corpora:
        expected += sorted(paths, key=lambda path: md5(f"42:{path}".encode()))[
            : int(fraction * len(paths))
        ]
    assert_rows_equal(
        sampling.sample_corpus_files(files_df, fraction, 42).select("path"),
        zip(expected),
    )


@pytest.mark.parametrize("fraction", [0, -0.1, 1.1, float("nan")])
def test_rejects_out_of_range_fraction(spark, fraction):
    games_df = build.make_dataframe(spark, "games", [])
    files_df = build.make_dataframe(spark, "sgf_files", [])
    inputs = {
        sampling.sample_games: games_df,
        sampling.thin: games_df,
        sampling.sample_corpus_files: files_df,
    }
    for sample_fn, df in inputs.items():
        with pytest.raises(ValueError, match="fraction"):
            sample_fn(df, fraction, 1)
