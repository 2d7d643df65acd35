"""Plan sequence packing from a histogram of chunk lengths.

The planner uses only the histogram, which has at most ``capacity`` entries regardless of corpus size,
and represents all sequences with the same chunk lengths as a single pattern.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A packing pattern: the chunk ``lengths`` in a sequence and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build a packing plan: fill gaps exactly with single chunks, then pairs and triples, and best-fit the rest.

    Using a single exact complement never increases the sequence count. Pairs and triples can, by consuming short
    chunks needed later. They are therefore tried for several ranges of seed (first chunk) lengths, and the plan
    with the fewest sequences is returned.
    """
    pool = _PiecePool(histogram)
    base_patterns = [
        pool.take(lengths)
        for lengths in _complementary_lengths(pool.counts, capacity)
        if pool.supply(lengths)
    ]
    half, third = capacity // 2, capacity // 3
    seed_ranges = (
        (0, capacity),
        (third, capacity),
        (half, capacity),
        (0, half),
        (third, half),
        (0, 0),
    )
    plans = (
        base_patterns + _fill_band(_PiecePool(pool.counts), lower, upper, capacity)
        for lower, upper in seed_ranges
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _complementary_lengths(
    counts: Counter[int], capacity: int
) -> list[tuple[int, ...]]:
    seed_lengths = sorted(
        (length for length in counts if 2 * length >= capacity), reverse=True
    )
    return [
        (length, capacity - length) if length < capacity else (length,)
        for length in seed_lengths
    ]


def _fill_band(
    pool: _PiecePool, lower: int, upper: int, capacity: int
) -> list[Pattern]:
    """Pack exact fits for seed lengths in ``(lower, upper]``, longest first, then best-fit the remaining chunks."""
    exact_patterns = []
    for seed_length in sorted(
        (length for length in pool.counts if lower < length <= upper), reverse=True
    ):
        while seed_length in pool.counts and (
            lengths := _exact_fill(pool, seed_length, capacity)
        ):
            exact_patterns.append(pool.take(lengths))
    return exact_patterns + _best_fit(pool.counts, capacity)


class _PiecePool:
    """Pool of unassigned chunks, with singles, pairs and triples indexed by total length.

    Each index entry yields its most balanced combinations first, which saves short chunks for small gaps.
    Chunks are never returned to the pool, so an unavailable combination can be discarded permanently.
    """

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self._by_sum: dict[
            tuple[int, int], tuple[tuple[int, ...] | None, Iterator[tuple[int, ...]]]
        ] = {}

    def supply(self, lengths: tuple[int, ...]) -> int:
        """Return how many copies of this combination of lengths are available."""
        return min(
            self.counts[length] // lengths.count(length) for length in set(lengths)
        )

    def take(self, lengths: tuple[int, ...]) -> Pattern:
        """Remove all available copies of this combination and return them as a pattern."""
        pattern = Pattern(lengths, self.supply(lengths))
        for length in lengths:
            self.counts[length] -= pattern.sequences
            if not self.counts[length]:
                del self.counts[length]
        return pattern

    def combination(self, total: int, num_chunks: int) -> tuple[int, ...] | None:
        """Return ``num_chunks`` available lengths that sum to ``total``, or None if there are none."""
        if (total, num_chunks) not in self._by_sum:
            candidates = self._candidates(total, num_chunks)
            self._by_sum[total, num_chunks] = next(candidates, None), candidates
        current, candidates = self._by_sum[total, num_chunks]
        while current and not self.supply(current):
            current = next(candidates, None)
        self._by_sum[total, num_chunks] = current, candidates
        return current

    def _candidates(self, total: int, num_chunks: int) -> Iterator[tuple[int, ...]]:
        if num_chunks == 1:
            yield (total,)
            return
        for shortest in range(total // num_chunks, 0, -1):
            last_yielded = None
            while shortest in self.counts:
                rest = self.combination(total - shortest, num_chunks - 1)
                if rest in (None, last_yielded):
                    break
                last_yielded = rest
                yield (*rest, shortest)


def _exact_fill(
    pool: _PiecePool, seed_length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return lengths starting with ``seed_length`` that fill a sequence exactly, or None if none are found.

    Look for up to three chunks that fill the gap. Failing that, add the longest chunk that fits and retry.
    """
    selected = (seed_length,)
    max_length = max(pool.counts)
    while gap := capacity - sum(selected):
        for num_chunks in (1, 2, 3):
            complement = (
                pool.combination(gap, num_chunks)
                if gap <= num_chunks * max_length
                else None
            )
            if complement and pool.supply(selected + complement):
                return selected + complement
        used_counts = Counter(selected)
        candidates = [
            length
            for length, count in pool.counts.items()
            if length < gap and count > used_counts[length]
        ]
        if not candidates:
            return None
        selected += (max(candidates),)
    return selected


def _best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing: assign each chunk to the fullest sequence that has room for it."""
    patterns_by_gap: defaultdict[int, list[Pattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, patterns in patterns_by_gap.items()
                    if patterns and gap >= length
                ),
                default=capacity,
            )
            lengths, num_sequences = (
                patterns_by_gap[gap].pop() if gap < capacity else Pattern((), remaining)
            )
            # A sequence remains the best fit until it runs out of room, so fill it before moving to the next.
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                Pattern(lengths + (length,) * per_sequence, num_filled)
            )
            if lengths and num_filled < num_sequences:
                patterns_by_gap[gap].append(
                    Pattern(lengths, num_sequences - num_filled)
                )
            remaining -= per_sequence * num_filled
    return [
        pattern for gap in sorted(patterns_by_gap) for pattern in patterns_by_gap[gap]
    ]
