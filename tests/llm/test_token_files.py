"""Test that token stores round-trip token ids losslessly."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tengen.llm import queries, token_files, tokenization, word_cache
from tengen.llm.rans import BlockCoder, scaled_frequencies
from tests.compare import assert_rows_equal, rows
from tests.llm import texts

TOKENIZER = queries.WORD_TOKENIZER


def make_coder(ids):
    return BlockCoder(scaled_frequencies(np.bincount(ids)))


def expected_rows(documents):
    encoded = [
        texts.serialize_ids([*ids, 2])
        for ids in texts.reference_token_ids(TOKENIZER, (text for _, text in documents))
    ]
    records = zip((doc_id for doc_id, _ in documents), encoded)
    records = sorted(records, key=lambda row: (row[0] is not None, row[0], len(row[1])))
    offsets = accumulate((len(ids) // 4 for _, ids in records), initial=0)
    return [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(records, offsets)
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=40), st.integers(1, 60))
def test_arbitrary_ids_round_trip(values, repeats):
    ids = np.tile(values, repeats)
    coder = make_coder(ids)
    assert coder.decode(coder.encode(ids)).tolist() == ids.tolist()


def test_large_block_compresses_near_entropy_and_decodes_from_any_checkpoint():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_200_001), 49_000)
    coder = make_coder(ids)
    probabilities = np.bincount(ids) / len(ids)
    block = coder.encode(ids)
    assert len(block) < 1.06 * -np.log2(probabilities[ids]).sum() / 8
    for start, stop in [
        (0, None),
        (524_287, 524_289),
        (1_048_576, 2_000_000),
        (700_000, 700_001),
    ]:
        assert np.array_equal(coder.decode(block, start, stop), ids[start:stop])


def test_detects_corruption_and_mismatched_frequency_table():
    ids = np.arange(3000) % 8
    coder = make_coder(ids)
    block = coder.encode(ids)
    # These blocks are corrupted on purpose.
    for offset in (0, 5, 30, len(block) // 2, len(block) - 1):
        with pytest.raises(ValueError, match="damaged"):
            coder.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="checksum"):
        make_coder(ids + 1).decode(block)
    with pytest.raises(ValueError, match="missing"):
        make_coder(ids + 1).encode(ids)


def test_full_word_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_BYTES", 200)
    monkeypatch.setattr(word_cache, "_N_SLOTS", 16)
    definition = tokenization.read_tokenizer_definition(
        tokenization.tokenizer_path(TOKENIZER)
    )
    encoder = tokenization.DocumentEncoder(definition, 2, "<u2")
    for text, ids in zip(
        texts.EDGE_CASE_TEXTS * 2,
        texts.reference_token_ids(TOKENIZER, texts.EDGE_CASE_TEXTS) * 2,
    ):
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == [*ids, 2]


def test_encoder_matches_library_for_arbitrary_text():
    definition = tokenization.read_tokenizer_definition(
        tokenization.tokenizer_path(TOKENIZER)
    )
    encoder = tokenization.DocumentEncoder(definition, 2, "<u4")
    tokenizer = tokenization.load_tokenizer(definition)
    fragments = st.sampled_from(
        [*tokenization._LETTERS, *" \n .,;:!?'1", "'s", "<|endoftext|>"]
    ) | st.text(max_size=1)

    @settings(deadline=None, max_examples=400)
    @given(st.lists(fragments, max_size=12).map("".join))
    def assert_ids_match(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *tokenizer.encode(text).ids,
            2,
        ]

    assert_ids_match()


def test_edge_case_documents_round_trip_in_order(spark, out, as_if_large):
    documents = texts.make_edge_case_documents() + [
        (1000 - n, texts.make_prose(n, n)) for n in range(120)
    ]
    write_args = (
        texts.make_dataframe(spark, documents),
        out,
        tokenization.tokenizer_path(TOKENIZER),
    )
    token_files.write_tokens(*write_args, end_id=2, block_tokens=500)
    expected = expected_rows(documents)
    assert_rows_equal(token_files.read_tokens(spark, out), expected)

    chunks = sorted(rows(token_files.read_token_range(spark, out, 60_000, 70_000)))
    assert (
        b"".join(ids for _, ids in chunks)
        == b"".join(row[3] for row in expected)[240_000:280_000]
    )
    with pytest.raises(AnalysisException, match="exists"):
        token_files.write_tokens(*write_args, end_id=2)


def test_sample_corpus_round_trips(spark, sample_dir):
    expected = [
        (*row, zlib.crc32(ids)) for *row, ids in expected_rows(texts.load(sample_dir))
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)
