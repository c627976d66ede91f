"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tengen.llm import decontamination, queries
from tengen.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from tengen.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows_equal, rows
from tests.llm import texts
from tests.test_scaling import get_executed_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The benchmark items are synthetic test data.
QUESTION = "Which of the twelve ferries leaves the north pier first on a foggy Monday?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[:62]),
    (2, "Café 42"),
    (None, "zugzwang"),
    (3, "?!"),
    (4, None),
]


def reference_matches(documents, items, thresholds=MatchThresholds()):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = texts.extract_words(text, WORD_PATTERN)
        size = thresholds.window(len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ids_by_ngram[tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    sizes = set(map(len, ids_by_ngram))
    for doc_id, text in documents:
        words = texts.extract_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@given(st.lists(st.text("abc", max_size=10), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    match_lengths = [
        length for _, length in SuffixAutomaton(sequences).longest_matches(stream)
    ]
    for end, length in enumerate(match_lengths, 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in s for s in [*sequences, ""])
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=8).map(" ".join), max_size=5),
    st.lists(st.text("abcd", max_size=25).map(" ".join), min_size=1, max_size=4),
    st.builds(MatchThresholds, st.integers(1, 5), st.sampled_from([0.5, 1.0])),
)
def test_matcher_handles_overlapping_and_short_items(items, documents, thresholds):
    matcher = decontamination._Matcher(
        list(map(str, range(len(items)))), [text.encode() for text in items], thresholds
    )
    matches = zip(*matcher.find([text.encode() for text in documents]))
    summary = [
        (n_words, sum(span[1] - span[0] for span in spans), ids)
        for n_words, spans, ids in matches
    ]
    assert summary == [
        row[1:]
        for row in reference_matches(enumerate(documents), enumerate(items), thresholds)
    ]


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 60])
def test_edge_cases_match_reference_regardless_of_sharding(
    spark, benchmark, shard_bytes
):
    nine_words, ten_words = (" ".join(QUESTION.split()[-n:]) for n in (9, 10))
    injected_texts = [
        QUESTION.upper().replace(" ", "--"),
        nine_words,
        f"é {ten_words} é",
        "CAFÉ 42, café\n42",
        "a Zugzwang!",
    ]
    documents = [*texts.make_edge_case_documents(), *enumerate(injected_texts, 200)]
    matches_df = find_contamination(
        texts.make_dataframe(spark, documents), benchmark, shard_bytes=shard_bytes
    )
    assert_rows_equal(
        matches_df.drop("spans"), reference_matches(documents, BENCHMARK_ITEMS)
    )
    assert rows(matches_df.filter("doc_id = 202").selectExpr("inline(spans)")) == [
        (1, 11, 3, 2 + len(ten_words))
    ]


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 60])
def test_removes_contaminated_spans_until_none_remain(spark, benchmark, shard_bytes):
    prefix = texts.make_prose(20, 1)
    suffix = texts.make_prose(20, 2)
    contaminated = [
        (200, f"{prefix} {QUESTION} {suffix}"),
        (201, f"Q: {QUESTION}"),
        (202, f"{prefix} café zugzwang 42."),
    ]
    expected = [
        *texts.make_edge_case_documents(),
        (200, f"{prefix} ? {suffix}"),
        (202, f"{prefix} ."),
    ]
    cleaned_df = decontaminate(
        texts.make_dataframe(spark, texts.make_edge_case_documents() + contaminated),
        benchmark,
        shard_bytes=shard_bytes,
    )
    assert_rows_equal(cleaned_df, texts.make_dataframe(spark, expected))


def test_empty_benchmark_leaves_documents_unchanged(spark, benchmark):
    documents_df = texts.make_dataframe(spark, texts.make_edge_case_documents())
    assert_rows_equal(decontaminate(documents_df, benchmark.limit(0)), documents_df)


def test_sample_corpus_overlap_matches_reference_without_shuffle(spark, training_dir):
    matches = reference_matches(
        texts.load(training_dir),
        texts.load(training_dir, "benchmark", ("item_id", "text")),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in matches
    ]
    overlap_df = queries.benchmark_overlap(spark, training_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_executed_plan(
        overlap_df
    )
    assert_rows_equal(overlap_df, expected)
