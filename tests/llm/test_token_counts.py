"""Test that token counts match the tokenizer library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tengen.llm import queries, token_counts
from tengen.llm.tokenization import (
    load_tokenizer,
    read_tokenizer_definition,
    tokenizer_path,
)
from tests.compare import assert_rows_equal
from tests.llm import texts
from tests.test_scaling import get_executed_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00'sStdm1.!é碁²\u00a0\u0085\u2003\u3000",
    "  ",
    "ll",
    "re",
    "the",
    "<|endoftext|>",
]


def expected_counts(documents):
    encoded = texts.reference_token_ids(
        queries.BYTE_TOKENIZER, (text for _, text in documents)
    )
    return [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(documents, encoded)
    ]


def test_counts_match_library_for_edge_case_fragments():
    definition = read_tokenizer_definition(tokenizer_path(queries.BYTE_TOKENIZER))
    empty_table = token_counts._LengthTable.empty(1)
    counter = token_counts._TokenCounter(
        definition, empty_table.keys, empty_table.lengths
    )
    tokenizer = load_tokenizer(definition)
    fragments = st.sampled_from(FRAGMENTS) | st.text(max_size=2)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5)
    )
    def assert_counts_match(batch):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in batch
        ]
        assert counter.count([text.encode() for text in batch]).tolist() == expected

    assert_counts_match()


@pytest.mark.parametrize("max_frequent", [0, 1000])
def test_edge_case_counts_are_independent_of_broadcast_size(spark, max_frequent):
    documents = texts.make_edge_case_documents()
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    counts_df = token_counts.count_tokens(
        texts.make_dataframe(spark, documents),
        tokenizer_file,
        max_frequent=max_frequent,
    )
    assert_rows_equal(counts_df, expected_counts(documents))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            texts.make_dataframe(spark, []), tokenizer_path(queries.WORD_TOKENIZER)
        )


def test_counts_sample_corpus_without_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_rows_equal(
        counts_df,
        [(*row, row[2] > 1024) for row in expected_counts(texts.load(sample_dir))],
    )
