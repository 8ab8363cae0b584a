"""Tokenize a batch of texts into hashed words and shingles."""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flapboard.llm.hashing import hash_ngrams, hash_spans
from flapboard.llm.ragged import Ragged, counts_to_offsets, concat_ranges

_PLANES_WITH_LETTERS = 4


class CharClass(IntEnum):
    """Tokenizer character classes. An ideograph is a letter of a script written without spaces."""

    SPACE = 0
    SYMBOL = 1
    DIGIT_OR_MARK = 2
    LETTER = 3
    IDEOGRAPH = 4


class Characters:
    """The code points of a batch of texts in one flat array, with a space around each text."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        self.kinds = _char_class_table().take(self.points, mode="clip")
        self.offsets = counts_to_offsets([len(text) + 1 for text in texts])

    def runs(self, classes: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the start offsets (grouped by text) and end offsets of same-class character runs.

        ``SPACE`` runs are skipped, and each ideograph is a separate run.
        """
        is_boundary = (classes[1:] != classes[:-1]) | (
            classes[1:] == CharClass.IDEOGRAPH.value
        )
        boundaries = np.flatnonzero(is_boundary) + 1
        non_space = np.flatnonzero(classes[boundaries])
        starts = boundaries[non_space]
        return (
            Ragged(starts, np.searchsorted(starts, self.offsets)),
            boundaries[non_space + 1],
        )

    def words(self, with_symbols: bool) -> Ragged:
        """Hash each text's alphanumeric tokens and, optionally, its symbol tokens."""
        classes = self.kinds + (self.kinds == CharClass.DIGIT_OR_MARK.value)
        starts, ends = self.runs(
            classes if with_symbols else classes * (classes != CharClass.SYMBOL.value)
        )
        return Ragged(hash_spans(self.points, starts.values, ends), starts.offsets)


def casefold_texts(texts: pa.Array) -> Characters:
    """Case-fold the texts and return their characters."""
    return Characters([text.casefold() for text in texts.to_pylist()])


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split each text on ASCII whitespace and hash the tokens."""
    data, offsets = Ragged.of_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    token_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Ragged(hash_spans(data, starts, ends), token_offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. Shorter non-empty texts yield just one."""
    counts = words.counts
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return Ragged.of_counts(
        hash_ngrams(padded, width)[concat_ranges(starts, counts)], counts
    )


@cache
def _char_class_table() -> np.ndarray:
    return np.array(
        [
            _classify_char(chr(code_point))
            for code_point in range(_PLANES_WITH_LETTERS << 16)
        ],
        np.uint8,
    )


def _classify_char(character: str) -> CharClass:
    if character.isalpha():
        return (
            CharClass.IDEOGRAPH
            if unicodedata.east_asian_width(character) == "W"
            else CharClass.LETTER
        )
    if unicodedata.category(character)[0] in "NM":
        return CharClass.DIGIT_OR_MARK
    return CharClass.SPACE if character.isspace() else CharClass.SYMBOL
