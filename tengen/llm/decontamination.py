"""Finding and removing passages of benchmark items, by streaming documents through a suffix automaton.

Texts are compared by their words: A-Z is lower-cased, and every ASCII character but letters and digits separates.
Documents are never shuffled. A benchmark of more than ``SHARD_BYTES`` is broadcast in shards, with a pass for each.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from tengen.llm.arrays import GOLDEN_RATIO_64
from tengen.llm.suffix_automaton import SuffixAutomaton
from tengen.llm.tasks import PerWorker, map_texts, make_text_udf, utf8_texts, with_text
from tengen.llm.words import PUNCTUATION_TABLE, split_words
from tengen.sources.scratch import release, save

# An automaton takes about a hundred bytes of a worker's memory for each byte of its items.
SHARD_BYTES = 4 << 20

_SPANS_TYPE = (
    "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"
)

Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts once it is ``words`` long, or covers the share ``item_coverage`` of an item."""

    words: int = 10
    item_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A match needs at least one word, and a coverage above 0 and up to 1"
            )

    def window(self, item_words: int) -> int:
        """The fewest consecutive words of such an item that count."""
        return min(self.words, math.ceil(self.item_coverage * item_words))


def _bigram_hashes(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] * GOLDEN_RATIO_64 + symbols[1:]


class _Matcher:
    """The automaton of some items, with the states marked in which one of their windows ends."""

    def __init__(
        self, item_ids: list[str], texts: list[bytes], limits: MatchThresholds
    ) -> None:
        words = split_words(texts, PUNCTUATION_TABLE)
        symbols = words.hashes()
        items = [item.tolist() for item in np.split(symbols, words.bounds[1:])[:-1]]
        sizes = np.array([limits.window(len(item)) for item in items], np.int64)
        self._automaton = automaton = SuffixAutomaton(items)
        self._known_pairs = pd.Index(pd.unique(_bigram_hashes(symbols)))
        self._lone_words = symbols[np.repeat(sizes, words.counts()) == 1]
        self._shortest = sizes[sizes > 1].min(initial=max(limits.words, 2))

        self._windows: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, item, size in zip(item_ids, items, sizes.tolist(), strict=True):
            for first in range(len(item) - size + 1 if item else 0):
                *_, (state, _) = automaton.longest_matches(item[first : first + size])
                self._windows[state].setdefault(size, set()).add(item_id)
        self._marked_suffix = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            self._marked_suffix[state] = (
                state
                if state in self._windows
                else self._marked_suffix[automaton.link[state]]
            )

    def _stretches(
        self, symbols: np.ndarray, text_bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """The ``(text, start, stop)`` worth streaming. No match spans two neighbours that no item has in a row."""
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = self._known_pairs.get_indexer(_bigram_hashes(symbols)) < 0
        is_start[text_bounds] = True
        edges = np.flatnonzero(is_start)
        wanted = np.diff(edges) >= self._shortest
        wanted[
            np.searchsorted(
                edges, np.flatnonzero(np.isin(symbols, self._lone_words)), "right"
            )
            - 1
        ] = True
        starts = edges[:-1][wanted]
        stops = edges[1:][wanted]
        texts = np.searchsorted(text_bounds, starts, "right") - 1
        return zip(texts.tolist(), starts.tolist(), stops.tolist(), strict=True)

    def _windows_ending(self, state: int, matched: int) -> Iterator[tuple[int, int]]:
        """The state and size of every window that is a suffix of the current match."""
        while state := self._marked_suffix[state]:
            yield from (
                (state, size) for size in self._windows[state] if size <= matched
            )
            state = self._automaton.link[state]

    def find(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[list[Span]], list[list[str]]]:
        """For each text: its number of words, its disjoint spans of hit words, and the items that they come from."""
        words = split_words(texts, PUNCTUATION_TABLE)
        symbols = words.hashes()
        hits = [[] for _ in texts]
        windows = [set() for _ in texts]
        for text, start, stop in self._stretches(symbols, words.bounds):
            matches = self._automaton.longest_matches(symbols[start:stop].tolist())
            for end, match in enumerate(matches, start - int(words.bounds[text]) + 1):
                for state, size in self._windows_ending(*match):
                    windows[text].add((state, size))
                    first = end - size
                    while hits[text] and hits[text][-1][1] >= first:
                        first = min(first, hits[text].pop()[0])
                    hits[text].append((first, end))
        spans = [
            [(*hit, *words.byte_range(text, *hit)) for hit in own]
            for text, own in enumerate(hits)
        ]
        items = [
            sorted({item for state, size in own for item in self._windows[state][size]})
            for own in windows
        ]
        return words.counts(), spans, items

    def cut(
        self, texts: list[bytes], max_coverage: float
    ) -> list[tuple[bytes | None, bool]]:
        """For each text: what remains without its spans, or None if it has none; and whether too much has gone."""
        results = []
        for text, n_words, spans, _ in zip(texts, *self.find(texts), strict=True):
            n_left = n_words
            # The words on either side of a removed span may form a new match.
            while spans:
                edges = [0, *(byte for span in spans for byte in span[2:]), len(text)]
                text = b"".join(
                    text[start:stop]
                    for start, stop in zip(edges[::2], edges[1::2], strict=True)
                )
                (n_left,), (spans,), _ = self.find([text])
            results.append(
                (
                    text if n_left < n_words else None,
                    bool(n_words - n_left > max_coverage * n_words),
                )
            )
        return results


def _build_matchers(
    benchmark: DataFrame, limits: MatchThresholds, shard_bytes: int
) -> list[PerWorker]:
    """One matcher for each shard of the distinct items, which are dealt out evenly by their measured size."""
    name = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        name.alias("item_id"), col("text").cast("string")
    ).distinct()
    n_shards = (
        1
        + (
            items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0]
            or 0
        )
        // shard_bytes
    )
    matchers = []
    for shard in range(n_shards):
        rows = (
            items.dropna()
            .where(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
            .toArrow()
        )
        data = rows["item_id"].to_pylist(), utf8_texts(rows["text"]), limits
        matchers.append(PerWorker(benchmark.sparkSession, _Matcher, *data))
    return matchers


def _count_covered_words(spans: Column) -> Column:
    """How many words lie in sorted spans, which may overlap."""

    def add(covered: Column, span: Column) -> Column:
        start, end = (
            greatest(covered["end"], span[edge]) for edge in ("first_word", "end_word")
        )
        return struct((covered["n"] + end - start).alias("n"), end.alias("end"))

    return aggregate(spans, expr("struct(0L AS n, 0L AS `end`)"), add)["n"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Rows ``(doc_id, n_words, n_hit, spans, item_ids)``: each document's matches with ``(item_id, text)`` items.

    Spans are half-open, in words and in UTF-8 bytes; those of different shards may overlap. Item ids are sorted
    strings, in which a null id is empty. An item without words matches nothing, and a repeated one counts once.
    Every document row gets a result, also if its id is null or repeated. A null text has no words.
    """
    nothing = array().cast(_SPANS_TYPE).alias("spans"), array().cast(
        "array<string>"
    ).alias("item_ids")
    found = documents.select("doc_id", "text", *nothing)
    superseded = []
    *earlier, last = _build_matchers(benchmark, limits, shard_bytes)
    for matcher in earlier:
        saved = save(_with_matches(found, matcher, "doc_id", "text"), "matches")
        release(*superseded)
        found, superseded = saved.rows, [saved]
    n_hit = _count_covered_words(col("spans")).alias("n_hit")
    return _with_matches(found, last, "doc_id").select(
        "doc_id", "n_words", n_hit, "spans", "item_ids"
    )


def _with_matches(found: DataFrame, matcher: PerWorker, *carried: str) -> DataFrame:
    schema = f"n_words long, new_spans {_SPANS_TYPE}, new_item_ids array<string>"
    matched = map_texts(
        found,
        lambda texts: matcher.get().find(texts),
        schema,
        (*carried, "spans", "item_ids"),
    )
    spans = sort_array(concat("spans", "new_spans")).alias("spans")
    item_ids = sort_array(array_union("item_ids", "new_item_ids")).alias("item_ids")
    return matched.select(*carried, "n_words", spans, item_ids)


def _temp_column_name(documents: DataFrame, name: str) -> str:
    return name + "_" * max(map(len, documents.columns))


def _decontaminate_single_pass(
    documents: DataFrame, matcher: PerWorker, max_coverage: float
) -> DataFrame:
    cut = make_text_udf(
        lambda texts: matcher.get().cut(texts, max_coverage),
        "struct<text:binary,dropped:boolean>",
    )
    result = _temp_column_name(documents, "cut")
    # Unless it is marked as nondeterministic, the function runs once for the filter and again for the text.
    kept = documents.withColumn(result, cut.asNondeterministic()("text")).where(
        ~col(result)["dropped"]
    )
    return with_text(kept, coalesce(col(result)["text"].cast("string"), "text")).drop(
        result
    )


def _find_spans(matcher: PerWorker) -> Column:
    def find(texts: list[bytes]) -> list[tuple[int, list[Span]]]:
        n_words, spans, _ = matcher.get().find(texts)
        return list(zip(n_words.tolist(), spans, strict=True))

    return make_text_udf(find, f"struct<n_words:long,spans:{_SPANS_TYPE}>")("text")


def _remove_spans(spans: Column) -> Column:
    """What lies between sorted spans, which may overlap."""
    data = col("text").cast("binary")

    def add(done: Column, span: Column) -> Column:
        gap = substr(data, done["end"] + 1, span["first_byte"] - done["end"]).cast(
            "string"
        )
        end = greatest(done["end"], span["end_byte"])
        return struct(concat(done["text"], gap).alias("text"), end.alias("end"))

    def finish(done: Column) -> Column:
        return concat(done["text"], substr(data, done["end"] + 1).cast("string"))

    return aggregate(spans, expr("struct('' AS text, 0L AS `end`)"), add, finish)


def _decontaminate_sharded(
    documents: DataFrame, matchers: list[PerWorker], max_coverage: float
) -> DataFrame:
    """The same result when no task can hold all items: gather every shard's spans, cut them, and search again."""
    spans, n_words, n_left = added = [
        _temp_column_name(documents, name) for name in ("spans", "n_words", "n_left")
    ]
    rows = documents.withColumn(n_words, lit(None).cast("long"))
    superseded = []
    while True:
        rows = rows.withColumn(spans, array().cast(_SPANS_TYPE))
        for found in map(_find_spans, matchers):
            counts = {
                n_words: coalesce(n_words, found["n_words"]),
                n_left: found["n_words"],
            }
            searched = rows.withColumns(
                {spans: concat(spans, found["spans"]), **counts}
            )
            saved = save(searched, "matches", n_spans=F.sum(F.size(spans)))
            release(*superseded)
            rows, superseded = saved.rows, [saved]
        if not saved.measured["n_spans"]:
            return rows.where(
                col(n_words) - col(n_left) <= max_coverage * col(n_words)
            ).drop(*added)
        rows = with_text(rows, _remove_spans(sort_array(spans)))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_coverage: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The documents without the spans of ``find_contamination``, and with ``n_chars`` brought up to date.

    Cutting goes on until no match is left. A document that loses more than ``max_coverage`` of its words is
    dropped. All other rows stay, repeated ones too, and a text without matches, or a null, is unchanged.
    """
    matchers = _build_matchers(benchmark, limits, shard_bytes)
    if len(matchers) == 1:
        return _decontaminate_single_pass(documents, matchers[0], max_coverage)
    return _decontaminate_sharded(documents, matchers, max_coverage)
