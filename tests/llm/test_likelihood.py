"""Test lattice likelihoods against a brute-force sum over all segmentations."""

import math
from collections import Counter
from functools import cache
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tengen.llm import queries
from tengen.llm.lattice import PieceTrie, Vocabulary
from tengen.llm.likelihood import score_likelihood
from tengen.llm.tokenization import tokenizer_path
from tests.compare import assert_rows_equal, rows
from tests.llm import texts

PIECES = [" ", "a", "b", " a", "ab", "ba", " ba", "aba", "bab", "é", "qq"]
SMALL_VOCABULARY = Vocabulary.from_scores(
    {piece.encode(): -1 - rank / 3 for rank, piece in enumerate(PIECES)}
)
WEIGHTS = dict(
    zip(SMALL_VOCABULARY.pieces, SMALL_VOCABULARY.log_probabilities.tolist())
)


def segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in WEIGHTS:
            yield from ([word[:size], *rest] for rest in segmentations(word[size:]))


@cache
def log10_marginal(word):
    encoded, forward = b" " + word.encode(), [0.0]
    for end in range(1, len(encoded) + 1):
        log_probs = [
            forward[start] + WEIGHTS.get(encoded[start:end], -math.inf)
            for start in range(max(end - 3, 0), end)
        ]
        forward.append(np.logaddexp.reduce(log_probs))
    return forward[-1] / math.log(10)


def base_rows(documents, is_held_out):
    tokenized = [[*texts.extract_words(text), None] for _, text in documents]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(documents, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(documents, tokenized):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=4))
def test_marginals_and_expected_counts_cover_all_segmentations(words):
    lattice = PieceTrie(SMALL_VOCABULARY.pieces).lattice(
        pa.array([word.encode() for word in words])
    )
    marginals, piece_counts = [], Counter()
    for count, word in enumerate(words, 1):
        paths = [
            (path, math.exp(sum(map(WEIGHTS.get, path))))
            for path in segmentations(b" " + word.encode())
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                piece_counts[piece] += count * probability / marginals[-1]
    assert lattice.log_marginals(SMALL_VOCABULARY.log_probabilities) == pytest.approx(
        np.log(marginals)
    )
    lattice_counts = lattice.expected_counts(
        SMALL_VOCABULARY.log_probabilities, np.arange(1, len(words) + 1)
    )
    assert lattice_counts == pytest.approx(
        [piece_counts[piece] for piece in SMALL_VOCABULARY.pieces]
    )


@pytest.mark.parametrize(
    "max_broadcast, first_trained", [(0, 0), (50, 3), (10**6, 1000)]
)
def test_edge_case_scores_match_reference_regardless_of_broadcast_limit(
    spark, max_broadcast, first_trained
):
    documents = texts.make_edge_case_documents()
    baseline = list(
        base_rows(documents, lambda doc_id: doc_id is None or doc_id < first_trained)
    )
    eos_prob = (sum(not row[1] for row in baseline) + 0.5) / (baseline[0][4] + 1)
    expected = [
        (
            *row,
            sum(
                log10_marginal(word) + math.log10(1 - eos_prob)
                for word in texts.extract_words(text)
            )
            + math.log10(eos_prob),
        )
        for row, (_, text) in zip(baseline, documents)
    ]
    is_training = col("doc_id") >= first_trained
    assert_rows_equal(
        score_likelihood(
            texts.make_dataframe(spark, documents),
            SMALL_VOCABULARY,
            is_training,
            0,
            max_broadcast,
        ),
        expected,
    )


def test_held_out_documents_do_not_leak_into_training(spark):
    def score_training_document(held_out_text):
        documents_df = texts.make_dataframe(
            spark, [(1, texts.make_prose(200, 1)), (2, held_out_text)]
        )
        return score_likelihood(
            documents_df, SMALL_VOCABULARY, col("doc_id") == 1
        ).filter("doc_id = 1")

    assert_rows_equal(
        score_training_document("qq " * 500), score_training_document(None)
    )


def test_adapting_to_sample_corpus_improves_held_out_likelihood(spark, sample_dir):
    scores_df = queries.likelihood_scores(spark, sample_dir)
    assert_rows_equal(
        scores_df.drop("score"),
        base_rows(
            texts.load(sample_dir), lambda doc_id: texts.assign_fold(doc_id, 5) == 1
        ),
    )

    vocabulary = Vocabulary.from_sentencepiece(tokenizer_path(queries.PIECE_VOCABULARY))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    unadapted_df = score_likelihood(
        queries.read_text_table(spark, sample_dir), vocabulary, lit(True), 0
    )
    unadapted_scores = dict(rows(unadapted_df.select("doc_id", "score")))
    assert (
        fmean(
            score / unadapted_scores[doc_id]
            for doc_id, score in rows(
                scores_df.filter("held_out").select("doc_id", "score")
            )
        )
        < 0.9
    )
