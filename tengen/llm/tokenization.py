"""Tokenization using a ``tokenizers`` file, with a per-worker cache to avoid re-encoding repeated words."""

import os
import re
import string
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tengen.llm.arrays import from_binary_array, sizes_to_offsets
from tengen.llm.tasks import utf8_texts
from tengen.llm.word_cache import WordCache

_SPACING_PROBE = " Two  words,\tit's\n\n12 3\x0b\x0c\ré \u0301a . "
# A plain word consists of ASCII and Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its contents are sent to the executors, so only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _WordEncoder:
    """Encodes individual words, with a fast path for plain words.

    Normalisation and pre-tokenization dominate the per-word cost in ``tokenizers``. The fast path instead maps a plain
    word through a character translation table and passes it directly to the model. It is only enabled if it matches
    the tokenizer's behaviour on probe strings covering all supported letters and punctuation.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = [
            "".join(self._pre_tokens(chr(code_point))) for code_point in range(256)
        ]
        self._mark_ids = {
            punct: _encode_text(tokenizer, punct) for punct in ("", *_PUNCTUATION)
        }
        probe = _LETTERS.translate(self._spelling)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe_matches = all(
            self._pre_tokens(_LETTERS + punct) == [probe, *self._pre_tokens(punct)]
            for punct in _PUNCTUATION
        )
        self._has_shortcut = probe_matches and not any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [token for token, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def ids(self, word: str) -> list[int]:
        """Return the token ids of a word."""
        if self._has_shortcut and (match := _PLAIN_WORD.fullmatch(word)):
            return [
                token.id for token in self._merge(match[1].translate(self._spelling))
            ] + self._mark_ids[match[2]]
        return _encode_text(self._tokenizer, word)


class DocumentEncoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``, and appends ``end_id`` to each.

    If the tokenizer discards whitespace, texts are encoded word by word using a cache. Otherwise each text is
    encoded whole. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, tokenizer_json: str, end_id: int, dtype: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        encode_word = _WordEncoder(tokenizer).ids
        type_code = np.dtype(dtype).char
        self._cache = WordCache(
            lambda word: array(
                type_code, encode_word(word.decode(errors="replace"))
            ).tobytes()
        )
        self._ids = partial(_encode_text, tokenizer)
        self._end_id = end_id
        self._dtype = dtype
        self._by_word = self._ids(_SPACING_PROBE) == [
            i for word in _SPACING_PROBE.split() for i in self._ids(word)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts are treated as empty."""
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
            words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
            ids, word_offsets = from_binary_array(
                self._cache.encodings(words.dictionary).take(words.indices), self._dtype
            )
            offsets = word_offsets[word_lists.offsets.to_numpy()]
        else:
            ids_per_text = [
                np.array(self._ids(text.decode(errors="replace")), self._dtype)
                for text in utf8_texts(texts)
            ]
            ids, offsets = np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )
