"""Counts over the words and lines of each text.

A word is a maximal run of bytes other than ASCII white space; a line ends at
a line feed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from brokerledger.llm.byte_text import IS_SPACE, SpanHasher, Texts, mix, owners, per_text, repeats

REPEAT_WINDOW = 5

#: Characters that mark up text rather than write it.
SYMBOLS = "#*$%&|<>"
IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(SYMBOLS.encode())] = True


@dataclass
class Words:
    """The words of a slice of texts: byte ranges, hashes, and the text each is in."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    hasher: SpanHasher

    @classmethod
    def of(cls, texts: Texts) -> Words:
        start, end, first = texts.runs(~IS_SPACE[texts.data])
        hasher = SpanHasher(texts.data)
        return cls(start, end, first, owners(first), hasher.of(start, end), hasher)


def within_text(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of one text."""
    return mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))


def repeated_words(words: Words) -> np.ndarray:
    """For each word, whether it lies in a run of five words that its text holds more than once."""
    n = len(words.start) - REPEAT_WINDOW + 1
    covered = np.zeros(len(words.start) + 1, dtype=np.int32)
    if n > 0:
        key = np.zeros(n, dtype=np.uint64)
        for k in range(REPEAT_WINDOW):
            key = mix(key + words.hash[k : k + n])
        at = np.flatnonzero(words.text[:n] == words.text[REPEAT_WINDOW - 1 :])
        at = at[repeats(within_text(words.text[at], key[at]))[1]]
        covered[at] += 1
        covered[at + REPEAT_WINDOW] -= 1
    return np.cumsum(covered[:-1]) > 0


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier line."""
    start, end, first = texts.runs(texts.data != 0x0A)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    text = owners(first)[filled]
    earlier, _ = repeats(within_text(text, words.hasher.of(start[filled], end[filled])))
    return np.bincount(text[earlier], minlength=len(texts))


def base_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    characters = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=characters[1:])
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": per_text(characters[words.end] - characters[words.start], words.first),
        "n_symbols": per_text(IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": repeated_lines(texts, words).astype(np.int64),
        "n_repeat_words": per_text(repeated_words(words), words.first),
    }
