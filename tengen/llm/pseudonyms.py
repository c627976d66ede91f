"""Format-preserving pseudonymisation of PII: numeric identifiers, dates and e-mail addresses.

Each value is validated, then mapped to a valid value of the same format by a keyed permutation. A card number
therefore remains a card number with a valid check digit, equal values get the same pseudonym in every document, and
distinct values never collide. No lookup table or shuffle is required.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    size,
    sort_array,
    when,
)

from tengen.llm.feistel import KeyedPermutation
from tengen.llm.tasks import make_text_udf, with_text

_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = "|".join(_MONTHS + _SHORT_MONTHS)
# Supported date formats, with numeric or named months.
_DATE_LAYOUTS = (
    r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
    rf"(?P<day>\d\d?) (?P<month>{_MONTH}) (?P<year>\d{{4}})",
    rf"(?P<month>{_MONTH}) (?P<day>\d\d?), (?P<year>\d{{4}})",
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_symbols(value: str, symbols: Iterable[str], pattern: str = r"\d") -> str:
    """Replace each match of the pattern with the next symbol, preserving punctuation."""
    symbols = iter(symbols)
    return re.sub(pattern, lambda _: next(symbols), value)


def _permute_alphanumeric(
    permutation: KeyedPermutation, symbols: str, tweak: str
) -> str:
    """Map digits to digits and ASCII letters to letters of the same case."""
    char_classes = string.digits, string.ascii_lowercase, string.ascii_uppercase
    alphabets = [
        next((chars for chars in char_classes if symbol in chars), symbol)
        for symbol in symbols
    ]
    return "".join(permutation.of_symbols(symbols, alphabets, tweak))


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _pseudonymise_card(permutation: KeyedPermutation, value: str) -> str | None:
    digits = _extract_digits(value)
    # Only cards starting with 3-6 have lengths other than 16. This excludes timestamps, 10% of which pass Luhn.
    if digits[-1] != _luhn_digit(digits[:-1]) or (
        len(digits) != 16 and digits[0] not in "3456"
    ):
        return None
    payload = digits[0] + _permute_alphanumeric(
        permutation, digits[1:-1], f"card {digits[0]}"
    )
    return _replace_symbols(value, payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymise_iban(permutation: KeyedPermutation, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if check_digits != _iban_check_digits(country, account):
        # A short word or number after a space-separated IBAN can match as its last group, so retry without it.
        prefix, space, suffix = value.rpartition(" ")
        pseudonym = len(prefix) >= 18 and _pseudonymise_iban(permutation, prefix)
        return pseudonym + space + suffix if pseudonym else None
    account = _permute_alphanumeric(permutation, account, f"iban {country}")
    return _replace_symbols(
        value, country + _iban_check_digits(country, account) + account, r"\S"
    )


def _pseudonymise_ssn(permutation: KeyedPermutation, value: str) -> str | None:
    fields = [int(field) for field in value.split("-")]
    valid_ranges = [*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)
    if not all(
        field in allowed for field, allowed in zip(fields, valid_ranges, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.of_symbols(fields, valid_ranges, "social security")
    )


def _pseudonymise_phone(permutation: KeyedPermutation, value: str) -> str | None:
    digits = _extract_digits(value)
    if not 9 <= len(digits) <= 15:
        return None
    calling_code = (
        _CALLING_CODE.match(digits)[0] if value.startswith("+") else digits[:-10]
    )
    national = digits[len(calling_code) :]
    alphabets = [string.digits] * len(national)
    # North American area codes and exchanges start with 2-9. Elsewhere, a leading 0 is the trunk prefix.
    leading_positions, n_reserved = (
        ((0, 3), 2) if calling_code in ("", "1") else ((0,), 1)
    )
    for pos in leading_positions:
        alphabets[pos] = (
            string.digits[:n_reserved]
            if int(national[pos]) < n_reserved
            else string.digits[n_reserved:]
        )
    return _replace_symbols(
        value, [*calling_code, *permutation.of_symbols(national, alphabets, "phone")]
    )


def _pseudonymise_ip_address(permutation: KeyedPermutation, value: str) -> str | None:
    octets = value.split(".")
    alphabets = [_OCTETS[len(octet)] for octet in octets]
    if not all(
        int(octet) in allowed for octet, allowed in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(
        map(
            str,
            permutation.of_symbols(
                [int(octet) for octet in octets], alphabets, "ip address"
            ),
        )
    )


def _permute_day(permutation: KeyedPermutation, original: date) -> date:
    """Permute a date, preserving whether it falls after the 12th so unambiguous day-first dates stay unambiguous."""
    day_offset = (original - _FIRST_DAY).days
    while True:
        day_offset = permutation.of_number(
            day_offset, (_END_DAY - _FIRST_DAY).days, "date"
        )
        permuted = _FIRST_DAY + timedelta(day_offset)
        if (permuted.day > 12) == (original.day > 12):
            return permuted


def _pseudonymise_date(permutation: KeyedPermutation, value: str) -> str | None:
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_LAYOUTS)
    ):
        month_names = next(
            (names for names in (_MONTHS, _SHORT_MONTHS) if match["month"] in names),
            None,
        )
        month = (
            month_names.index(match["month"]) + 1
            if month_names
            else int(match["month"])
        )
        try:
            parsed_date = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if _FIRST_DAY <= parsed_date < _END_DAY:
            permuted = _permute_day(permutation, parsed_date)
            fields = {
                name: str(getattr(permuted, name)).zfill(len(old))
                for name, old in match.groupdict().items()
            }
            if month_names:
                fields |= {
                    "month": month_names[permuted.month - 1],
                    "day": str(permuted.day),
                }
            return _replace_symbols(value, fields.values(), r"\w+")
    return None


def _pseudonymise_email(permutation: KeyedPermutation, value: str) -> str:
    address, dot, tld = value.rpartition(".")
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), address)
    aligned_chars = zip(
        address,
        lowercased,
        _permute_alphanumeric(permutation, lowercased, "email"),
        strict=True,
    )
    return (
        "".join(
            new if old == lower else new.upper() for old, lower, new in aligned_chars
        )
        + dot
        + tld
    )


# Maps each PII type to its regex and a function that returns the pseudonym, or None for an invalid value.
_PII_FORMATS: dict[str, tuple[str, Callable[[KeyedPermutation, str], str | None]]] = {
    "email": (
        r"(?u:\w[\w.%+-]{0,63}+)@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4})",
        _pseudonymise_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    "date": (re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_LAYOUTS)), _pseudonymise_date),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){7,13}[ .-]?\d",
        _pseudonymise_phone,
    ),
}
# Match only standalone values, not parts of a word or a longer dotted number. A date may be followed by "T" and a time.
_PII_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?<!\d\.)(?:"
    + "|".join(
        f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in _PII_FORMATS.items()
    )
    + r")(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))",
    re.ASCII,
)
# Every supported value contains "@" or at least four digits, so lines with neither can skip the regex search.
_NON_DIGIT_BYTES = bytes(range(256)).translate(None, string.digits.encode())


def _may_contain_pii(text: bytes) -> bool:
    return b"@" in text or len(text.translate(None, _NON_DIGIT_BYTES)) >= 4


def _find_pii_replacements(
    permutation: KeyedPermutation, line: str
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid match and its pseudonym. Invalid matches are rescanned, as they may overlap a valid value."""
    pos = 0
    while match := _PII_PATTERN.search(line, pos):
        if pseudonym := _PII_FORMATS[match.lastgroup][1](permutation, match[0]):
            yield match, pseudonym
        pos = match.end() if pseudonym else match.start() + 1


def pseudonymise_text(
    permutation: KeyedPermutation, text: bytes
) -> tuple[bytes, list[str]]:
    """Return the pseudonymised UTF-8 text and the PII type of each replacement, in order of appearance."""
    pii_types = []

    def pseudonymise_line(raw_line: bytes) -> bytes:
        line = raw_line.decode(errors="surrogateescape")
        parts = []
        last_end = 0
        for match, pseudonym in _find_pii_replacements(permutation, line):
            pii_types.append(match.lastgroup)
            parts += line[last_end : match.start()], pseudonym
            last_end = match.end()
        return "".join([*parts, line[last_end:]]).encode(errors="surrogateescape")

    if _may_contain_pii(text):
        text = b"\n".join(
            pseudonymise_line(line) if _may_contain_pii(line) else line
            for line in text.split(b"\n")
        )
    return text, pii_types


def _replace_pii(key: bytes, inverse: bool = False) -> Column:
    rewrite = partial(pseudonymise_text, KeyedPermutation(key, inverse))
    return make_text_udf(
        lambda texts: list(map(rewrite, texts)),
        "struct<text:binary,kinds:array<string>>",
    )("text")


def _extract_result_text(result: Column) -> Column:
    return when(col("text").isNotNull(), result["text"].cast("string"))


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in each document with pseudonyms and update ``n_chars``.

    Covers card numbers and IBANs with valid check digits, issuable US social security numbers, North American and
    international phone numbers, IPv4 addresses, e-mail addresses, and valid dates from 1900 to 2099. Ambiguous
    slash-separated dates are parsed month first. Values that fail validation are left unchanged.

    Anyone with the key can reverse the pseudonyms. All rows are preserved, including duplicates; null text stays null.
    """
    return with_text(documents, _extract_result_text(_replace_pii(key)))


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key, e.g. to answer a data subject access request.

    Dates are restored to the same day, though zero padding or month abbreviation may differ. All rows are preserved,
    including duplicates; null text stays null.
    """
    return with_text(documents, _extract_result_text(_replace_pii(key, inverse=True)))


def pseudonym_report(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise documents and return ``(doc_id, text, n_replaced, kinds)``, with comma-separated PII types."""
    result = col("result")
    return documents.select("doc_id", "text", _replace_pii(key).alias("result")).select(
        "doc_id",
        _extract_result_text(result).alias("text"),
        size(result["kinds"]).cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct(result["kinds"])), ",").alias("kinds"),
    )
