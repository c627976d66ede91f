"""Test that sequence packing places each piece exactly once and uses a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tengen.llm import packing, queries
from tengen.llm.packing_plan import (
    best_fit,
    linear_groups,
    optimal_configurations,
    plan_layouts,
)
from tengen.llm.tokenization import tokenizer_path
from tests.compare import assert_rows_equal, rows
from tests.llm import texts


def expected_pieces(documents, capacity, tokenizer_file=queries.WORD_TOKENIZER):
    for (doc_id, _), ids in zip(
        documents,
        texts.reference_token_ids(tokenizer_file, (text for _, text in documents)),
    ):
        for piece_index, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_tokens = [*ids, 1][start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), texts.serialize_ids(
                piece_tokens
            )


def check_contiguous_and_get_sizes(packed_df, capacity):
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def test_linear_groups_have_equal_piece_counts_and_round_lengths_up():
    assert linear_groups({9: 1, 8: 2, 7: 1, 5: 3}, 4) == {
        9: {9: 1, 8: 1},
        8: {8: 1, 7: 1},
        5: {5: 3},
    }


def test_configurations_meet_demand_with_fewest_sequences():
    demand = {51: 6, 27: 6, 26: 6, 23: 12}
    configurations = optimal_configurations(demand, 100)
    assert sum(n_sequences for _, n_sequences in configurations) == pytest.approx(9)
    for size, count in demand.items():
        assert sum(
            sizes.count(size) * n_sequences for sizes, n_sequences in configurations
        ) == pytest.approx(count)


def test_plan_beats_best_fit_worst_case_and_stays_compact_at_scale():
    counts = {
        length: count * 10**12
        for length, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    layouts = plan_layouts(counts, 100, n_groups=5, small_share=0.2)
    assert sum(layout.n_sequences for layout in layouts) <= 9 * 10**12 + 2
    assert (
        sum(layout.n_sequences for layout in best_fit([], counts, 100)) == 11 * 10**12
    )
    assert len(layouts) < 10


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(1, 60), max_size=150),
    st.integers(1, 12),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_plan_contains_exactly_the_input_lengths(lengths, n_groups, small_share):
    placed_counts = Counter()
    for free_space, n_sequences, contents in plan_layouts(
        Counter(lengths), 60, n_groups, small_share
    ):
        assert (
            0
            <= free_space
            == 60 - sum(length * count for length, count in contents)
            < 60
        )
        for length, count in contents:
            placed_counts[length] += count * n_sequences
    assert placed_counts == Counter(lengths)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_best_fit_on_counts_matches_per_piece_best_fit(lengths):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_spaces if space >= length]:
            free_spaces[free_spaces.index(min(candidates))] -= length
        else:
            free_spaces.append(20 - length)
    layouts = best_fit([], Counter(lengths), 20)
    assert [
        layout.free for layout in layouts for _ in range(layout.n_sequences)
    ] == sorted(free_spaces)


@pytest.mark.parametrize("file", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_splits_packs_and_assembles_edge_case_documents(spark, file):
    documents = [*texts.make_edge_case_documents(), (200, "a " * 63), (201, "a " * 64)]
    pieces_df = packing.split_into_pieces(
        texts.make_dataframe(spark, documents),
        tokenizer_path(file),
        end_id=1,
        capacity=64,
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(documents, 64, file)
    )
    check_contiguous_and_get_sizes(packed_df, 64)
    sequences = dict(
        rows(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_spreads_skewed_length_across_partitions_and_preserves_extra_columns(
    spark, as_if_large
):
    rng = random.Random(1)
    lengths = [(7,)] * 4000 + [(rng.randint(1, 50),) for _ in range(2000)]
    extra_columns = {
        name: lit("extra") for name in texts.CLASHING_COLUMNS if name != "length"
    }
    packed_df = packing.pack_pieces(
        spark.createDataFrame(lengths, "length int").withColumns(extra_columns), 50
    )
    assert sum(check_contiguous_and_get_sizes(packed_df, 50)) == sum(
        length for (length,) in lengths
    )
    assert (
        max(
            size
            for _, size in rows(
                packed_df.groupBy(spark_partition_id()).agg(F.count("offset"))
            )
        )
        < 2000
    )
    assert packed_df.first()["content"] == "extra"


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(spark.createDataFrame([(length,), (50,)], "length int"), 50)


def test_packs_sample_corpus_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(texts.load(sample_dir), 4096)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sizes = check_contiguous_and_get_sizes(packed_df, 4096)
    assert len(sizes) < sum(sizes) / 4096 + 2
