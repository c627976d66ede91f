"""Test that pseudonymisation preserves formats and linkability. All numbers, dates, addresses and keys are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from tengen.llm import queries
from tengen.llm.feistel import KeyedPermutation
from tengen.llm.pseudonyms import (
    pseudonym_report,
    pseudonymise,
    pseudonymise_text,
    depseudonymise,
)
from tengen.session import settings
from tests.compare import assert_rows_equal, rows
from tests.llm import texts

KEY = b"made-up key"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("social_security", "123-45-6789"),
    ("ip_address", "192.0.2.17"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("date", "2000-02-29"),
    ("date", "31.12.1999"),
    ("date", "25/12/1987"),
    ("email", "Ann.Lee+7@mail.example.com"),
]
NON_PII_VALUES = (
    "4111111111111112 GB83WEST12345698765432 000-45-6789 666-45-6789 256.1.1.1 1.2.3.4.5 2001-02-29 1850-01-01 "
    "13/13/2000 version 2.0.1 x4111111111111111 41111111111111110000 a@b @example.com +12 345 in 1999, 3.14159 "
    "at 1700000000004 ms"
)


def rewrite(text, key=KEY):
    pseudonymised, kinds = pseudonymise_text(KeyedPermutation(key), text.encode())
    return pseudonymised.decode(), kinds


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    outputs = [
        KeyedPermutation(KEY).of_number(value, size, "test") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [
        KeyedPermutation(KEY, inverse=True).of_number(output, size, "test")
        for output in outputs
    ] == list(range(size))


@pytest.mark.parametrize("kind, value", PII_VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    pseudonym, kinds = rewrite(value)
    assert kinds == [kind] == rewrite(pseudonym)[1]
    assert shape(pseudonym) == shape(value)
    assert len({value, pseudonym, rewrite(value, b"another made-up key")[0]}) == 3
    assert rewrite(f"é ({value}).\n{value}!!")[0] == f"é ({pseudonym}).\n{pseudonym}!!"


def test_values_failing_validation_are_unchanged():
    assert rewrite(NON_PII_VALUES) == (NON_PII_VALUES, [])


@pytest.mark.parametrize(
    "before, value",
    [
        ("1234 ", "4111 1111 1111 1111"),
        ("XX00 ", "4111 1111 1111 1111"),
        ("1000 2000 3000 ", "2000-02-29"),
    ],
)
def test_invalid_candidate_does_not_hide_overlapping_match(before, value):
    pseudonym, kinds = rewrite(value)
    assert rewrite(before + value) == (before + pseudonym, kinds)


def test_slash_separated_dates_have_no_pseudonym_collisions():
    days = [date(1990, 1, 1) + timedelta(offset) for offset in range(3000)]
    date_strings = {
        day.strftime(date_format)
        for day in days
        for date_format in ("%d/%m/%Y", "%m/%d/%Y")
    }
    assert len({rewrite(value)[0] for value in date_strings}) == len(date_strings)


@pytest.mark.parametrize(
    "start, valid",
    [
        ("(202) 555-", r"\([2-9]\d\d\) [2-9]"),
        ("+353 20 912 ", r"\+353 [1-9]"),
        ("+44 (0)20 7946 ", r"\+44 \(0\)"),
    ],
)
def test_phone_pseudonym_preserves_country_code_and_stays_valid(start, valid):
    assert all(
        re.match(valid, rewrite(f"{start}{suffix:04}")[0]) for suffix in range(100, 200)
    )


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value):
        return re.sub(r"\D", "", rewrite(value)[0])[-10:]

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("202-555-0143")
        == get_pseudonym_digits("+12025550143")
    )
    assert rewrite("ANN@EXAMPLE.COM")[0] == rewrite("ann@example.com")[0].upper()
    expected_date = date.fromisoformat(rewrite("1984-03-05T10:00")[0][:10])
    formats = {
        "5.3.1984": "%d.%m.%Y",
        "03/05/1984": "%m/%d/%Y",
        "March 5, 1984": "%B %d, %Y",
        "5 Mar 1984": "%d %b %Y",
    }
    for date_string, date_format in formats.items():
        assert (
            datetime.strptime(rewrite(date_string)[0], date_format).date()
            == expected_date
        )


def test_adjacent_values_are_pseudonymised_independently():
    values = [value for _, value in PII_VALUES]
    for ordered in (values, values[::-1]):
        assert rewrite(" ".join(ordered))[0] == " ".join(
            rewrite(value)[0] for value in ordered
        )


def test_preserves_rows_and_columns_of_edge_case_documents(spark):
    documents = [
        *texts.make_edge_case_documents(),
        (200, "born 1 May 1970"),
        (None, "call 202-555-0143"),
        (201, NON_PII_VALUES),
    ]
    expected = [(doc_id, text and rewrite(text)[0]) for doc_id, text in documents]
    assert expected[:-3] == documents[:-3]
    assert_rows_equal(
        pseudonymise(texts.make_dataframe(spark, documents), KEY),
        texts.make_dataframe(spark, expected),
    )
    changed_df = pseudonym_report(texts.make_dataframe(spark, documents), KEY).filter(
        "n_replaced > 0"
    )
    assert_rows_equal(
        changed_df, [(*expected[-3], 1, "date"), (*expected[-2], 1, "phone")]
    )


def test_sample_corpus_pii_is_replaced_and_other_documents_are_unchanged(
    spark, training_dir
):
    originals = dict(texts.load(training_dir))
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY.decode()}):
        report = rows(queries.pseudonymised_texts(spark, training_dir))
    assert len(report) == len(originals) and any(
        n_replaced for _, _, n_replaced, _ in report
    )
    for doc_id, text, n_replaced, _ in report:
        assert (text == originals[doc_id]) == (n_replaced == 0)
        for value in re.findall(
            r"\S+@\S+|\(\d{3}\) 555-\d{4}", originals[doc_id] or ""
        ):
            assert value not in text


def test_depseudonymise_restores_original_texts(spark, training_dir):
    documents = [
        *texts.load(training_dir),
        *texts.make_edge_case_documents(),
        (-9, "; ".join(value for _, value in PII_VALUES)),
    ]
    original_df = texts.make_dataframe(spark, documents)
    assert_rows_equal(depseudonymise(pseudonymise(original_df, KEY), KEY), original_df)


def test_running_without_a_key_warns(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(spark)
