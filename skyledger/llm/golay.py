"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

If two fingerprints are within Hamming distance 3, one of their 32-bit halves differs by at most one bit. Each
half consists of a 23-bit *segment* and a 9-bit *tail*, so either the segments are equal, or the tails are equal
and the segments differ by one bit. In the first case, the segment itself is the key.

In the second case, the segment is decoded to its nearest codeword, the only one within distance 3. A segment at
exactly distance 3 is also at distance 4 from five other codewords, and any segment one bit away decodes to one
of these six. Each key combines the tail, the nearest codeword and one nearby codeword, so two segments one bit
apart share the key built from their nearest codewords. About one in a million unrelated pairs share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_SEGMENT_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Map each syndrome to six error patterns of weight <= 4, lowest weight first. A single pattern is repeated."""
    bit_masks = [1 << pos for pos in range(_SEGMENT_BITS)]
    errors = [
        sum(flipped_bits)
        for weight in range(5)
        for flipped_bits in combinations(bit_masks, weight)
    ]
    errors_by_syndrome: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(errors, _syndromes(np.array(errors)), strict=True):
        errors_by_syndrome[syndrome].append(error)
    return np.array([np.resize(patterns, 6) for patterns in errors_by_syndrome])


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each segment, nearest first."""
    return (segments[:, None] ^ _error_patterns()[_syndromes(segments)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of 14 keys, possibly with duplicates, for each signed 64-bit fingerprint.

    The two lowest bits of a key encode the fingerprint half and the match case (equal or one bit apart).
    """
    keys = []
    for half in (0, 1):
        tail, segment = np.divmod(
            fingerprints >> (32 * half) & 0xFFFF_FFFF, 1 << _SEGMENT_BITS
        )
        codewords = nearby_codewords(segment)
        nearest = codewords[:, :1]
        pairs = np.minimum(nearest, codewords) << _INDEX_BITS | np.maximum(
            nearest, codewords
        )
        keys.append(segment[:, None] << 2 | half)
        keys.append((tail[:, None] << 2 * _INDEX_BITS | pairs) << 2 | 2 | half)
    return np.hstack(keys)
