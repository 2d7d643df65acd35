"""64-bit character n-gram hashing and vocabulary lookup."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from unicodedata import category

import numpy as np

_SPACE = ord(" ")
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_CHARS_AT_ONCE = 1 << 18
_TABLE_CHARS = 0x2_0000
_FILTER_BITS = 20


@cache
def _build_lowercase_table(categories: str) -> np.ndarray:
    """Map each code point to lowercase if its major Unicode category is in ``categories``, otherwise to a space."""
    characters = map(chr, range(_TABLE_CHARS))
    codes = [
        ord(char.lower()[0]) if category(char)[0] in categories else _SPACE
        for char in characters
    ]
    return np.array(codes, np.uint32)


def word_codes(text: str, categories: str) -> np.ndarray:
    """Return the code points of the lowercased words, separated and surrounded by single spaces."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    # Unicode planes beyond the lookup table contain ideographs, which have no case.
    codes = np.where(
        codes < _TABLE_CHARS,
        _build_lowercase_table(categories).take(codes, mode="clip"),
        codes,
    )
    in_word = codes != _SPACE
    return codes[np.concatenate([[True], in_word[1:] | in_word[:-1]])]


def count_words(codes: np.ndarray) -> int:
    """Count the words in the output of :func:`word_codes`."""
    return int(np.count_nonzero(codes == _SPACE)) - 1


def ngram_hashes(
    codes: np.ndarray, orders: range, within_words: bool
) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams with a length in ``orders``, one chunk of text at a time.

    If ``within_words`` is set, n-grams with an interior space are excluded.
    """
    for start in range(0, len(codes), _CHARS_AT_ONCE):
        chunk = codes[start : start + _CHARS_AT_ONCE + orders[-1] - 1].astype(np.uint64)
        in_word = chunk != _SPACE
        hashes = np.zeros(len(chunk) + 1, np.uint64)
        is_valid = np.ones(len(chunk) + 1, bool)
        hash_arrays = []
        for order in range(1, orders[-1] + 1):
            hashes = (hashes[:-1] + chunk[order - 1 :]) * _HASH_MULTIPLIER
            is_valid = (
                is_valid[:-1] & in_word[order - 2 : -1]
                if within_words and order > 2
                else is_valid[:-1]
            )
            if order in orders:
                hash_arrays.append(hashes[:_CHARS_AT_ONCE][is_valid[:_CHARS_AT_ONCE]])
        yield np.concatenate(hash_arrays).view(np.int64)


def distinct_ngrams(codes: np.ndarray, orders: range, within_words: bool) -> np.ndarray:
    """Return the sorted, deduplicated output of :func:`ngram_hashes`."""
    unique_hashes = np.empty(0, np.int64)
    for hashes in ngram_hashes(codes, orders, within_words):
        merged = np.sort(np.concatenate([unique_hashes, hashes]))
        unique_hashes = np.concatenate(
            [merged[:1], merged[1:][merged[1:] != merged[:-1]]]
        )
    return unique_hashes


class Vocabulary:
    """A set of n-gram hashes, indexed in sorted order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(np.asarray(hashes, np.int64))

    def __len__(self) -> int:
        return len(self.hashes)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.hashes,)

    @cached_property
    def _may_hold(self) -> np.ndarray:
        """A prefilter indexed by leading hash bits, used to skip the binary search for most unknown hashes."""
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.hashes >> (64 - _FILTER_BITS)] = True
        return bitmap

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each hash, dropping out-of-vocabulary hashes."""
        hashes = hashes[self._may_hold[hashes >> (64 - _FILTER_BITS)]]
        indices = np.searchsorted(self.hashes, hashes)
        return indices[self.hashes.take(indices, mode="clip") == hashes]
