"""Bin completion for the piece lengths of one pool (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Sets of lengths and of subset sums are represented as bitsets stored in Python integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """Packed bins and a lower bound on the bin count. The packing is provably optimal if it meets the bound."""

    bins: list[Bin]
    bound: int


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Pack lengths from 1 to ``capacity`` into the fewest bins, or the best packing found within ``max_steps``.

    The branch-and-bound search fills one bin at a time, starting with the longest remaining piece. Best-fit decreasing
    gives the initial incumbent, and a branch is pruned once it wastes too much space to use fewer bins than the
    incumbent. If the step budget is exhausted, best fit completes the current branch as a final candidate.
    """
    best = best_fit_decreasing(lengths, capacity)
    bound = bin_count_lower_bound(lengths, capacity)
    total = sum(lengths)
    remaining = _RemainingPieces(lengths, capacity, max_steps)
    branch: list[Bin] = []
    stack = [(remaining.bins_around_longest((len(best) - 1) * capacity - total), 0)]
    while stack and len(best) > bound:
        candidates, prev_waste = stack[-1]
        del branch[len(stack) - 1 :]
        candidate = next(candidates, None)
        if remaining.steps_left <= 0:
            unpacked = Counter(lengths) - Counter(chain.from_iterable(branch))
            return Packing(
                min(
                    best,
                    branch + best_fit_decreasing(list(unpacked.elements()), capacity),
                    key=len,
                ),
                bound,
            )
        if candidate is None:
            stack.pop()
            continue
        waste = prev_waste + capacity - sum(candidate)
        waste_budget = (len(best) - 1) * capacity - total - waste
        if waste_budget >= 0:
            branch.append(candidate)
            if remaining.present:
                stack.append((remaining.bins_around_longest(waste_budget), waste))
            else:
                best = list(branch)
    return Packing(best, len(best))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack pieces in decreasing order of length, placing each in the fullest bin that can hold it."""
    bins_by_residual, residuals = defaultdict(list), 0
    for length in sorted(lengths, reverse=True):
        residual, pieces = capacity, []
        if residuals >> length:
            residual = length + _lowest_set_bit(residuals >> length)
            pieces = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residuals ^= 1 << residual
        pieces.append(length)
        bins_by_residual[residual - length].append(pieces)
        residuals |= 1 << (residual - length)
    return [tuple(pieces) for pieces in chain.from_iterable(bins_by_residual.values())]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Bound the bin count using the total length plus the unavoidable waste beside pieces over half the capacity."""
    counts = np.bincount(np.array(lengths, dtype=np.int64), minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    min_waste = np.cumsum((counts[::-1] - counts) * sizes)[: (capacity + 1) // 2].max()
    return -(-int(counts @ sizes + min_waste) // capacity)


class _RemainingPieces:
    """Multiset of unpacked pieces. The pieces of a yielded bin stay removed until its generator is resumed."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)
        self._leftovers = (0, 1 << capacity)

    def bins_around_longest(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the longest piece, in increasing order of waste."""
        longest = self.present.bit_length() - 1
        self._change(longest, -1)
        residual = self.capacity - longest
        residuals = self._possible_leftovers()
        for waste in _iter_set_bits(
            residuals >> longest
            & _mask_up_to(min(max_waste, self._most_waste(residual)))
        ):
            yield from self._fillings((longest,), residual - waste, 0, waste, residuals)
        self._change(longest, 1)

    def _most_waste(self, residual: int) -> int:
        """Return an upper bound on the waste of an undominated bin with the given residual capacity.

        Waste can reach a piece's length only if the bin contains all remaining pieces up to that length.
        """
        for length in _iter_set_bits(self.present):
            residual -= length * self.counts[length]
            if residual < length:
                return length - 1
        return residual

    def _fillings(
        self, pieces: Bin, target: int, sums: int, waste: int, residuals: int
    ) -> Iterator[Bin]:
        """Yield completions of a bin by adding pieces of non-increasing length that sum to ``target``.

        ``sums`` holds the subset sums of the pieces added so far. A completion is dominated, and skipped, if one
        remaining piece could replace some of its pieces and leave the bin at least as full.
        """
        if not target:
            if not self.present & _mask_up_to(waste):
                yield pieces
            return
        feasible = (
            self.present
            & residuals >> (self.capacity - target)
            & _mask_up_to(pieces[-1])
        )
        for length in _iter_even_splits_first(feasible, target):
            self.steps_left -= 1
            if self.steps_left <= 0:
                return
            self._change(length, -1)
            replacements = _dilate_bitset(sums << length, waste) | _mask_up_to(
                waste - 1
            ) << (length + 1)
            if not self.present & replacements:
                next_sums = sums | (sums | 1) << length
                yield from self._fillings(
                    (*pieces, length), target - length, next_sums, waste, residuals
                )
            self._change(length, 1)

    def _possible_leftovers(self) -> int:
        """Return the bitset of reachable residual capacities, assuming an unlimited supply of each remaining length."""
        if self._leftovers[0] != self.present:
            residuals, sums = 1 << self.capacity, 1
            while unreached := self.present & ~sums:
                stride = _lowest_set_bit(unreached)
                while stride <= self.capacity:
                    residuals |= residuals >> stride
                    sums |= sums << stride & _mask_up_to(self.capacity)
                    stride *= 2
            self._leftovers = (self.present, residuals)
        return self._leftovers[1]

    def _change(self, length: int, delta: int) -> None:
        prev_count = self.counts[length]
        self.counts[length] = prev_count + delta
        if not prev_count or not prev_count + delta:
            self.present ^= 1 << length


def _iter_even_splits_first(lengths: int, target: int) -> Iterator[int]:
    """Yield lengths, starting with those that split ``target`` into few equal pieces, to save short pieces for last."""
    if lengths:
        min_pieces = -(-target // (lengths.bit_length() - 1))
        shorter = lengths & _mask_up_to((target - 1) // min_pieces)
        yield from _iter_set_bits(lengths ^ shorter)
        while shorter:
            yield (length := shorter.bit_length() - 1)
            shorter ^= 1 << length


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _mask_up_to(highest_bit: int) -> int:
    return (1 << highest_bit + 1) - 1


def _dilate_bitset(bitset: int, max_shift: int) -> int:
    """Return the union of ``bitset`` shifted left by every amount from 0 to ``max_shift``."""
    while max_shift:
        bitset |= bitset << (max_shift + 1) // 2
        max_shift //= 2
    return bitset
