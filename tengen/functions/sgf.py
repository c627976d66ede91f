"""Regex-based field extraction for SGF game records.

A game starts at ``(;``. Its main line ends at the first ``)`` outside a value, so it follows the first variation
at every branch. A value spans from ``[`` to the next unescaped ``]``. A property is a sequence of ASCII letters
followed by one or more values, and a move is a property named ``B`` or ``W``.

Patterns are anchored and advance only between positions outside values, so moves quoted in comments are never
parsed as moves. They do not backtrack over these steps, giving linear time and constant stack depth for any file size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    decode,
    encode,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    transform,
    when,
)

WHITESPACE = " \t\r\n"

SPACE = f"[{WHITESPACE}]*"
VALUE_TEXT = r"[^\]\\]*(?:\\.[^\]\\]*)*+"
VALUE = rf"\[{VALUE_TEXT}\]"
GAME_START = rf"\({SPACE};"

# Safe as a delimiter because this character cannot occur in text decoded as Latin-1.
SEPARATOR = "Ā"


def skip_pattern(stop_chars: str) -> str:
    """Build a regex alternation that advances one step without consuming any of ``stop_chars`` outside a value.

    The first alternative is the fast path: the position after an unescaped ``]`` is always outside a value, so one
    step can skip many values.
    """
    return rf"[^{stop_chars}\\]*\]|[^{stop_chars}\[]+|{VALUE}"


def _up_to_property_pattern(initials: str) -> str:
    """Build a non-greedy pattern that matches up to a property name starting with one of ``initials``."""
    return rf"(?>{skip_pattern(initials)}|[{initials}])*?(?<![A-Za-z])"


_UP_TO_MOVE = f"(?:;|{_up_to_property_pattern('BW')})"
_PLAIN_MOVE = r"[BW]\[[a-t][a-t]\]"


def decode_latin1(content: Column) -> Column:
    """Decode file content as one character per byte. SGF syntax is ASCII, so this works for any file charset."""
    return decode(content, "ISO-8859-1")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    return length(text) - length(replace(text, lit(character)))


def has_game(text: Column) -> Column:
    """Return whether the text contains the start of a game."""
    return text.rlike(GAME_START)


def first_main_line(text: Column) -> Column:
    """Return the first game's main line as a single-element array, or an empty array if the text is unparseable.

    Exploding the result drops unparseable files in the same pass; a filter would evaluate the regex twice per file.
    """
    return regexp_extract_all(
        text, lit(rf"(?s)\A(?>.*?(?={GAME_START}))((?:{skip_pattern(')')})*+)\)"), 1
    )


def unescape(text: Column) -> Column:
    """Remove escape backslashes from the text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def header(main_line: Column, name: str) -> Column:
    """Return the first value of the first property with the given name, or null if it is missing."""
    pattern = rf"(?s)\A{_up_to_property_pattern(name[0])}{name}{SPACE}\[({VALUE_TEXT})"
    return unescape(get(regexp_extract_all(main_line, lit(pattern), 1), 0))


def decode_value(value: Column, is_utf8: Column) -> Column:
    """Decode a value using the file's charset: UTF-8 if ``is_utf8`` is true, otherwise ISO-8859-1."""
    return when(is_utf8, encode(value, "ISO-8859-1").cast("string")).otherwise(value)


def winner(result: Column) -> Column:
    """Return ``black``, ``white`` or ``none`` based on the first character of the untrimmed result header."""
    first_char = substring(result, 1, 1)
    return (
        when(first_char.isin("b", "B"), "black")
        .when(first_char.isin("w", "W"), "white")
        .otherwise("none")
    )


def played_on(date_header: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a ``DT`` header. Return null if it is invalid or before 1600."""
    date_str = regexp_extract(date_header, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return when(date_str >= "1600-01-01", date_str.try_cast("date"))


def game_length(main_line: Column) -> Column:
    """Count the moves, including passes but excluding setup stones.

    Per-match overhead dominates the cost, so each match consumes one move plus all consecutive plain moves after
    it. The moves are then counted by their closing brackets.
    """
    plain_run = f"(?:[;{WHITESPACE}]*{_PLAIN_MOVE})*+"
    runs = regexp_extract_all(
        main_line,
        lit(rf"(?s)\G{_UP_TO_MOVE}[BW]{SPACE}\[{VALUE_TEXT}(\]{plain_run})"),
        1,
    )
    return count_occurrences(array_join(runs, ""), "]")


def move_text(main_line: Column) -> Column:
    """Return all moves as one string, with each move (colour letter plus point) surrounded by ``SEPARATOR``.

    Running one regex over this string is much cheaper than evaluating an expression per move.
    """
    move_or_rest = rf"(?s)\G(?:{_UP_TO_MOVE}([BW]){SPACE}\[({VALUE_TEXT})\]|.+)"
    return unescape(
        regexp_replace(concat(main_line, lit(")")), move_or_rest, f"{SEPARATOR}$1$2")
    )


def moves(main_line: Column) -> Column:
    """Return an array of all moves, each a colour letter plus point, e.g. ``Bpd``, or ``W`` for a pass."""
    return array_remove(split(move_text(main_line), SEPARATOR), "")


def first_moves(main_line: Column, count: int) -> Column:
    """Return the first ``count`` elements of ``moves`` without parsing the remaining moves."""
    return moves(
        regexp_extract(
            main_line, rf"(?s)\A(?:{_UP_TO_MOVE}[BW]{SPACE}{VALUE}){{0,{count}}}+", 0
        )
    )


def strip_plain_moves(main_line: Column) -> Column:
    """Remove runs of plain moves (those with a single two-letter value), which make up most of a record."""
    run_pattern = rf"(?<=;)(?:{_PLAIN_MOVE}(?:;|{SPACE};))++"
    return regexp_replace(main_line, rf"(?s){run_pattern}|({VALUE})", "$1")


def properties(main_line: Column) -> Column:
    """Return the raw text of every property (name and bracketed values), in file order."""
    # Also consume values and letter sequences outside any property, so that a match never starts inside one.
    pattern = rf"(?s)([A-Za-z]++(?:{SPACE}{VALUE})++)|[A-Za-z]++|{VALUE}"
    return array_remove(regexp_extract_all(main_line, lit(pattern), 1), "")


def property_name(prop: Column) -> Column:
    """Extract the name from an element of ``properties``."""
    return rtrim(substring_index(prop, "[", 1), lit(WHITESPACE))


def value_sizes(prop: Column) -> Column:
    """Return the byte length of each value in an element of ``properties``, excluding escape backslashes."""
    has_one_plain_value = (instr(prop, "]") == length(prop)) & ~prop.contains("\\")
    single_value_size = array(length(prop) - instr(prop, "[") - 1)
    values = regexp_extract_all(
        regexp_replace(prop, r"(?s)\\.", "x"), lit(r"\[([^\]]*)\]"), 1
    )
    return when(has_one_plain_value, single_value_size).otherwise(
        transform(values, length)
    )
