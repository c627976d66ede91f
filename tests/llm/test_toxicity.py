"""Test maximal segments against a brute-force reference, and toxicity scores on synthetic and labelled documents."""

import random
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tengen.llm import queries
from tengen.llm.segments import maximal_segments
from tengen.llm.toxicity import fit_toxicity
from tests.compare import assert_rows_equal, rows
from tests.llm import texts

# The insults are made up for the test.
INSULTS = ["grobnik", "snarf", "plonküs"]


def reference_segments(scores, start, end):
    spans = [
        (left, right)
        for left in range(start, end)
        for right in range(left + 1, end + 1)
    ]
    left, right = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(start, start),
    )
    if (total := sum(scores[left:right])) <= 0:
        return []
    return [
        *reference_segments(scores, start, left),
        (left, right, total),
        *reference_segments(scores, right, end),
    ]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = texts.make_prose(120, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id < 30 else texts.make_prose(120, doc_id),
        )
        for doc_id in range(200)
    ]
    near_duplicates = [
        (doc_id, f"{make_toxic_text(0)} harmless {doc_id}") for doc_id in range(-100, 0)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(-100, 200)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    return fit_toxicity(
        texts.make_dataframe(spark, [*documents, *near_duplicates, (60, None)]),
        make_labels_df(spark, labels),
    )


@given(st.lists(st.integers(-4, 4), max_size=16))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores)) == reference_segments(
        scores, 0, len(scores)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "Grobnik snarf, ba plonküs snarf grobnik",
        "SNARF snarf grobnik plonküs grobnik",
    ]
    text = " ".join(
        [texts.make_prose(5000, 1), passages[0], texts.make_prose(5000, 2), passages[1]]
    )
    ((_, score, spans),) = rows(model.score(texts.make_dataframe(spark, [(1, text)])))
    assert score > 0.9
    assert [
        text.encode()[span["first_byte"] : span["end_byte"]].decode() for span in spans
    ] == passages


def test_single_toxic_word_scores_lower_in_longer_text(spark, model):
    documents = [
        (n_words, f"{texts.make_prose(n_words, 1)} snarf")
        for n_words in (10, 1000, 100_000)
    ]
    scores = [
        score
        for _, score, _ in sorted(
            rows(model.score(texts.make_dataframe(spark, documents)))
        )
    ]
    assert scores[0] > scores[1] > scores[2]


def test_clean_edge_cases_and_benign_words_from_toxic_duplicates_score_low(
    spark, model
):
    documents = [*texts.make_edge_case_documents(), (200, "harmless")]
    scored_rows = rows(model.score(texts.make_dataframe(spark, documents)))
    assert_rows_equal(
        [(doc_id, spans) for doc_id, _, spans in scored_rows],
        [(doc_id, []) for doc_id, _ in documents],
    )
    assert all(0 < score < 0.1 for _, score, _ in scored_rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_all_scores_are_low_without_toxic_examples(spark, labels):
    documents_df = texts.make_dataframe(
        spark, [(1, texts.make_prose(50, 1)), (2, make_toxic_text(2))]
    )
    (score,) = {
        score
        for _, score, _ in rows(
            fit_toxicity(documents_df, make_labels_df(spark, labels)).score(
                documents_df
            )
        )
    }
    assert 0 < score < 0.1


def test_accuracy_on_held_out_sample_corpus_labels(spark, training_dir):
    data_dir = training_dir.replace("sf0.01", "sf0.1")
    labels = dict(texts.load(data_dir, "labels", ("doc_id", "toxic")))
    predictions_by_label = {0: [], 1: [], None: []}
    for doc_id, held_out, score, predicted, _ in rows(
        queries.toxicity_scores(spark, data_dir)
    ):
        assert held_out == (texts.assign_fold(doc_id, 4) == 2) and predicted == (
            score >= 0.3
        )
        if held_out:
            predictions_by_label[labels.get(doc_id)].append(predicted)
    assert (
        fmean(predictions_by_label[1]) >= 0.9 and fmean(predictions_by_label[0]) <= 0.02
    )
