"""Test that the CLI publishes complete results and rejects jobs it cannot run safely."""

import pytest

from tengen.llm import cli, queries
from tengen.llm.token_files import read_tokens
from tengen.sources.store import Store
from tests.compare import assert_rows_equal
from tests.llm import texts


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)


def test_publishes_token_files_with_manifest(spark, sample_dir, out, capsys):
    cli.main(["token-files", sample_dir, out])
    doc_ids, contents = zip(*texts.load(sample_dir))
    expected = [
        texts.serialize_ids([*ids, 2])
        for ids in texts.reference_token_ids(queries.WORD_TOKENIZER, contents)
    ]
    tokens_df = read_tokens(spark, Store(spark, out).latest().path("tokens"))
    assert_rows_equal(tokens_df.select("doc_id", "ids"), zip(doc_ids, expected))
    assert f"Stored {len(doc_ids)} rows" in capsys.readouterr().out


def test_job_cleans_up_scratch_tables(spark, sample_dir, out, scratch_tables):
    pieces_df = cli.run_job(spark, "packing", sample_dir, out)
    assert scratch_tables() == []
    assert_rows_equal(
        pieces_df.filter("piece = 0").select("doc_id"),
        texts.load(sample_dir, columns=("doc_id",)),
    )


@pytest.mark.parametrize(
    "job, missing",
    [("pseudonyms", queries.PSEUDONYM_KEY_CONF), ("token-counts", "TOKENIZER_DIR")],
)
def test_reports_missing_setting_and_publishes_nothing(
    spark, sample_dir, out, monkeypatch, job, missing
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SystemExit, match=missing):
        cli.main([job, sample_dir, out])
    assert Store(spark, out).is_empty()
