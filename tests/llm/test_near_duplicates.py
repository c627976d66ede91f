"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tengen.llm import near_duplicates, queries
from tengen.llm.minhash import SimilarityConfig
from tengen.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tengen.sources.scratch import save
from tests.compare import assert_rows_equal, rows
from tests.llm import texts


def shingles(text, size):
    words = texts.extract_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_groups(documents, shingle_size):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size)) for doc_id, text in documents
    ]
    groups = defaultdict(set)
    for (a, shingles_a), (b, shingles_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b):
            merged = {a, b} | groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return [
        (i, len(shingle_set), min_ids.get(i, i), min_ids.get(i, i) == i)
        for i, shingle_set in shingle_sets
    ]


def make_numbered_words(prefix, stop, start=0):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_threshold_pairs_share_lsh_bucket_and_half_keys_collide_at_expected_rate():
    config = SimilarityConfig(shingle_words=1)
    assert config.n_halves == 28
    pairs = [
        make_numbered_words(f"p{pair}-", 45 + shift, shift).encode()
        for pair in range(2000)
        for shift in (0, 5)
    ]
    half_keys = config.signatures(pairs)[2].values.to_numpy().reshape(2000, 2, 28)
    collision_counts = (half_keys[:, 0] == half_keys[:, 1]).sum(axis=1)
    assert collision_counts.min() >= 2
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.03)


def test_block_of_duplicates_yields_spanning_tree_instead_of_all_pairs():
    block = [texts.make_prose(60, 1).encode()] * 50 + [b"", b" "]
    assert len(list(SimilarityConfig().links(block, np.arange(len(block))))) == 49


@pytest.mark.parametrize("size", [2, 5])
def test_groups_edge_cases_threshold_boundaries_and_transitive_chains(spark, size):
    at_threshold = [
        (300, make_numbered_words("a", 99 + size)),
        (301, make_numbered_words("a", 79 + size)),
    ]
    below_threshold = [
        (310, make_numbered_words("b", 99 + size)),
        (311, make_numbered_words("b", 78 + size)),
    ]
    chain = [
        (340 - step, make_numbered_words("c", 100 + 8 * step, 8 * step))
        for step in range(12)
    ]
    short_docs = [(400, "two\nWORDS"), (401, "X "), (402, ""), (403, "É"), (404, "é")]
    shared_id_matches = [
        (500, texts.make_prose(30, 2)),
        (501, texts.make_prose(20, 3)),
        (502, texts.make_prose(25, 4)),
    ]
    documents = [
        *texts.make_edge_case_documents(),
        *at_threshold,
        *below_threshold,
        *chain,
        *short_docs,
        *shared_id_matches,
    ]
    expected = reference_groups(documents, size)
    assert {row[0]: row[2] for row in expected}.items() >= {
        301: 300,
        311: 311,
        340: 329,
        400: 2,
        501: 101,
    }.items()
    assert_rows_equal(
        near_duplicate_groups(
            texts.make_dataframe(spark, documents), SimilarityConfig(size)
        ),
        expected,
    )


def test_group_far_exceeding_block_size_stays_connected(spark, as_if_large):
    rng = random.Random(5)
    base_text = make_numbered_words("w", 100)
    variants = [
        apply_random_edits(base_text, rng.randint(1, 9), rng) for _ in range(80)
    ]
    copies = [apply_random_edits(text, rng.randint(3, 6), rng) for text in variants] + [
        base_text
    ] * 40
    documents = list(enumerate(rng.sample(variants + copies, 200)))
    groups_df = near_duplicate_groups(
        texts.make_dataframe(spark, documents), SimilarityConfig(2), block_documents=4
    )
    assert_rows_equal(groups_df, reference_groups(documents, 2))


def test_exact_duplicates_do_not_skew_partitions(spark, as_if_large):
    skewed_key = when(col("id") < 15_000, 0).otherwise(col("id"))
    signatures_df = save(
        spark.range(30_000).select(
            col("id").alias("doc_id"), skewed_key.alias("digest")
        ),
        "test",
    ).rows
    digests_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    edges_df = near_duplicates._exact_duplicate_edges(signatures_df, digests_df)
    components_df = near_duplicates._min_id_per_component(
        signatures_df.toDF("node", "leader")
    )
    for df, n_rows in ((edges_df, 14_999), (components_df, 30_000)):
        partition_sizes = [
            size for _, size in rows(df.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 10_000


def test_deduplication_keeps_one_document_per_group_with_all_columns(
    spark, scratch_tables
):
    text = texts.make_prose(300, 9)
    documents = [
        *texts.make_edge_case_documents(),
        (201, text),
        (200, f"{text} more"),
        (202, text.replace(" ", "\n")),
    ]
    max_text = max(text for doc_id, text in documents if doc_id == 101)
    expected = {row for row in documents if row[0] not in (101, 201, 202)} | {
        (101, max_text)
    }
    assert_rows_equal(
        drop_near_duplicates(texts.make_dataframe(spark, documents)),
        texts.make_dataframe(spark, expected),
    )
    assert scratch_tables() == ["surplus-ids"]


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    assert_rows_equal(
        queries.duplicate_groups(spark, sample_dir),
        reference_groups(texts.load(sample_dir), 2),
    )
