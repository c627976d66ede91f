"""Test the n-gram model against a recursive reference model, and the quality filter on synthetic and labelled data."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import pytest
from pyspark.sql.functions import when, zeroifnull

from tengen.llm import kneser_ney
from tengen.llm.quality import QualityConfig, classify_quality, filter_by_quality
from tengen.llm.queries import read_text_table
from tests.compare import assert_rows_equal, rows
from tests.llm import texts

# These low-quality texts are synthetic test data.
LOW_QUALITY_TEXTS = [
    texts.make_prose(150, 1).upper().replace(" ", "!! "),
    texts.make_prose(150, 2).replace(" ", " | "),
    "ba " * 200,
]


def ngrams(text, order):
    tokens = (
        ["begin"] * (order - 1)
        + kneser_ney.tokenize([(text or "").encode()])[0].tolist()
        + ["end"]
    )
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def fit_reference_model(training_texts, order):
    counts = Counter(ngram for text in training_texts for ngram in ngrams(text, order))
    counts_by_context = defaultdict(dict)
    discounts = {}
    for size in range(order, 0, -1):
        n = Counter(counts.values())
        estimates = [
            n[k] and n[4] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        ]
        discounts[size] = [0, *(estimates if min(estimates) > 0 else (0.5, 1, 1.5))]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram):
        backoff_prob = (
            probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(counts_by_context[()]) + 1)
        )
        next_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        count, discount_mass = next_counts.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in next_counts.values()
        )
        return (
            (count - discount[min(count, 3)] + discount_mass * backoff_prob)
            / sum(next_counts.values())
            if next_counts
            else backoff_prob
        )

    return probability, [*counts_by_context[()], "unknown"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_tokenize_handles_words_punctuation_and_repeats():
    tokens, counts = kneser_ney.tokenize([b"No, no 12 34", b"", b"no no no no"])
    assert counts.tolist() == [5, 0, 4]
    assert [tokens.tolist().index(token) for token in tokens.tolist()] == [
        0,
        1,
        2,
        3,
        3,
        2,
        2,
        7,
        8,
    ]


@pytest.mark.parametrize("order, n_texts", [(1, 20), (3, 60), (4, 1)])
def test_scores_match_reference_model(spark, order, n_texts):
    training_texts = [
        texts.make_prose(3 + 4 * seed, seed) for seed in range(n_texts)
    ] + [None]
    probability, vocabulary = fit_reference_model(training_texts, order)
    context = ngrams(training_texts[0], order)[2][:-1]
    assert sum(probability((*context, token)) for token in vocabulary) == pytest.approx(
        1
    )

    documents = [*texts.make_edge_case_documents(), (200, training_texts[0])]
    model = kneser_ney.train_ngram_model(
        texts.make_dataframe(spark, enumerate(training_texts)), order
    )
    ngram_rows = [(doc_id, ngrams(text, order)) for doc_id, text in documents]
    expected = [
        (
            doc_id,
            len(doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, doc_ngrams in ngram_rows
    ]
    assert_rows_equal(model.score(texts.make_dataframe(spark, documents)), expected)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_are_unaffected_by_shard_pass_and_broadcast_limits(
    spark, monkeypatch, order
):
    for name, value in {
        "_SHARD_TOKENS": 1000,
        "_MIN_PASS_BYTES": 5000,
        "MAX_BROADCAST_ROWS": 40,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    training_texts = [texts.make_prose(200, seed) for seed in range(30)]
    probability, _ = fit_reference_model(training_texts, order)
    model = kneser_ney.train_ngram_model(
        texts.make_dataframe(spark, enumerate(training_texts)), order
    )
    assert model.n_shards > 5

    documents = [
        *enumerate(
            [training_texts[0], texts.make_prose(400, 99), "never seen, ba", None, ""]
            * 3
        )
    ]
    ngram_rows = [(doc_id, ngrams(text, order)) for doc_id, text in documents]
    expected = [
        (
            doc_id,
            len(doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, doc_ngrams in ngram_rows
    ]
    assert_rows_equal(model.score(texts.make_dataframe(spark, documents)), expected)


def test_model_trains_on_all_trusted_documents(spark):
    documents = [(doc_id, texts.make_prose(4, doc_id)) for doc_id in range(3500)]
    probability, _ = fit_reference_model([text for _, text in documents], 3)
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id, _ in documents])
    perplexities = dict(
        rows(
            classify_quality(texts.make_dataframe(spark, documents), labels_df).select(
                "doc_id", "perplexity"
            )
        )
    )
    mean_log_probs = {
        doc_id: fmean(math.log10(probability(ngram)) for ngram in ngrams(text, 3))
        for doc_id, text in documents
    }
    assert perplexities == pytest.approx(
        {doc_id: 10**-mean for doc_id, mean in mean_log_probs.items()}
    )


def test_drops_only_low_quality_and_empty_texts_regardless_of_language_or_duplicates(
    spark,
):
    clean = [(doc_id, texts.make_prose(300, doc_id)) for doc_id in range(60)]
    clean += [
        clean[50],
        (None, texts.make_prose(80, 70)),
        (71, texts.make_prose(4, 71)),
        (72, texts.make_prose(20_000, 72)),
    ]
    clean += [(-n, f"{clean[0][1]} copy {n}") for n in range(1, 200)]
    other_language = [
        (doc_id, texts.make_prose(100, doc_id).replace("a", "y").replace("o", "w"))
        for doc_id in range(100, 110)
    ]
    rejected = [
        *zip([80, None, 50], LOW_QUALITY_TEXTS),
        (81, None),
        (82, " \n"),
        *((-n, LOW_QUALITY_TEXTS[0]) for n in range(200, 400)),
    ]

    def make_df_with_lang(documents):
        return texts.make_dataframe(spark, documents).withColumn(
            "lang", when(zeroifnull("doc_id") < 100, "xx")
        )

    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, 1) for doc_id in range(30)),
            (80, 1),
            (80, 0),
            (None, 1),
            (81, None),
        ],
    )
    filtered_df = filter_by_quality(
        make_df_with_lang(clean + other_language + rejected), labels_df
    )
    assert_rows_equal(filtered_df, make_df_with_lang(clean + other_language))


def test_quantile_threshold_keeps_expected_fraction_or_all_without_trusted_documents(
    spark,
):
    documents_df = texts.make_dataframe(
        spark, [(doc_id, texts.make_prose(40, doc_id)) for doc_id in range(50)]
    )
    config = QualityConfig(
        order=2,
        max_trusted_documents=None,
        quantile=0.25,
        tolerance=1,
        allowance=0,
        by_heart_ratio=0,
    )
    classified_df = classify_quality(
        documents_df,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(30)]),
        config,
    )
    assert classified_df.filter("kept AND doc_id >= 30").count() == 5
    assert (
        classify_quality(documents_df, make_labels_df(spark, []), config)
        .filter("kept")
        .count()
        == 50
    )


def test_accuracy_on_held_out_sample_corpus_labels(spark, training_dir):
    labels_df = read_text_table(spark, training_dir, "labels")
    classified_df = classify_quality(
        read_text_table(spark, training_dir), labels_df.filter("doc_id % 2 = 0")
    )
    outcomes = rows(
        classified_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert fmean(is_kept for quality, is_kept in outcomes if quality == 1) >= 0.97
    assert fmean(is_kept for quality, is_kept in outcomes if quality == 0) <= 0.15
