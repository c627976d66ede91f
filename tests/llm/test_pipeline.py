"""Test that every pipeline stage is applied and every query handles empty tables."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tengen.llm import queries
from tengen.llm.feistel import KeyedPermutation
from tengen.llm.pseudonyms import pseudonymise_text
from tengen.session import settings
from tests.compare import assert_rows_equal, rows
from tests.llm import texts
from tests.llm.test_decontamination import QUESTION
from tests.llm.test_packing import expected_pieces, check_contiguous_and_get_sizes
from tests.llm.test_quality import LOW_QUALITY_TEXTS

# The key and the card number are synthetic test values.
KEY, CARD = "made-up key", "4111111111111111"


def write_tables(data_dir, documents, trusted_ids, benchmark_items):
    ids = pa.array([row[0] for row in documents], pa.int64())
    contents = [row[1] for row in documents]
    n_chars = pa.array([len(text or "") for text in contents], pa.int64())
    nulls = pa.nulls(len(ids), pa.string())
    columns = {
        "doc_id": ids,
        "text": pa.array(contents, pa.string()),
        "lang": nulls,
        "source": nulls,
    }
    texts.write_table(
        data_dir,
        "documents",
        **columns,
        n_chars=n_chars,
        **dict.fromkeys(texts.CLASHING_COLUMNS, nulls),
    )
    ones = pa.array([1] * len(trusted_ids), pa.int32())
    texts.write_table(
        data_dir,
        "labels",
        doc_id=pa.array(trusted_ids, pa.int64()),
        quality=ones,
        toxic=ones,
    )
    item_ids = pa.array(range(len(benchmark_items)), pa.int64())
    return texts.write_table(
        data_dir,
        "benchmark",
        item_id=item_ids,
        text=pa.array(benchmark_items, pa.string()),
    )


@pytest.fixture(autouse=True)
def with_key(spark):
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY}):
        yield


def test_each_stage_processes_previous_stage_output(spark, tmp_path, scratch_tables):
    clean = [(doc_id, texts.make_prose(300, doc_id)) for doc_id in range(50)] + [
        (None, texts.make_prose(5000, 50))
    ]
    question_prefix = texts.make_prose(400, 60)
    card_prefix = texts.make_prose(400, 61)
    injected = [(60, f"{question_prefix} {QUESTION}"), (61, f"{card_prefix} {CARD}")]
    dropped = [
        *enumerate(LOW_QUALITY_TEXTS, 70),
        (80, None),
        (81, f"{clean[40][1]} ba"),
        clean[41],
    ]
    data_dir = write_tables(tmp_path, clean + injected + dropped, range(25), [QUESTION])

    pseudonym = pseudonymise_text(KeyedPermutation(KEY.encode()), CARD.encode())[
        0
    ].decode()
    expected = [
        *clean,
        (60, f"{question_prefix} ?"),
        (61, f"{card_prefix} {pseudonym}"),
    ]
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(expected, 4096),
    )
    check_contiguous_and_get_sizes(packed_df, 4096)
    assert scratch_tables() == ["pieces", "pseudonyms"]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, out, monkeypatch, scratch_tables
):
    documents = [(1, f"{texts.make_prose(50, 1)} {CARD}"), (2, texts.make_prose(60, 2))]
    data_dir = write_tables(tmp_path, documents, [], [])
    *_, pseudonym_stage, packing_stage = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [pseudonym_stage, ("packing", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish_sequences(spark, data_dir, out)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("pseudonyms", interrupt), packing_stage]
    )
    ((_, doc_ids, _, token_bytes),) = stored_rows = rows(
        corpus_pipeline.publish_sequences(spark, data_dir, out)
    )

    permutation = KeyedPermutation(KEY.encode())
    expected_texts = [
        pseudonymise_text(permutation, dict(documents)[doc_id].encode())[0].decode()
        for doc_id in doc_ids
    ]
    assert sorted(doc_ids) == [1, 2]
    assert token_bytes == b"".join(
        texts.serialize_ids([*ids, 1])
        for ids in texts.reference_token_ids(queries.WORD_TOKENIZER, expected_texts)
    )
    assert rows(corpus_pipeline.publish_sequences(spark, data_dir, out)) == stored_rows
    assert scratch_tables() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.stored_tokens,
        queries.toxicity_scores,
        queries.chunk_fingerprints,
        queries.pseudonymised_texts,
        queries.token_counts,
        queries.duplicate_groups,
        queries.likelihood_scores,
        queries.benchmark_overlap,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [], [], [])).collect() == []
