"""Find maximal pairs within a bounded distance in a sequence, using its LCP interval tree.

A maximal pair is two occurrences of a substring whose preceding and following symbols both differ.
They are suffixes under different children of the substring's node, which makes them right-maximal,
and in different left-symbol position lists of that node, which makes them left-maximal
(Gusfield, 1997). The tree is never materialized: its nodes are suffix array intervals, traversed
bottom-up with a single stack (Abouelhoda, Kurtz and Ohlebusch, 2004).

The sequence must end in a unique sentinel, which also acts as the left symbol of position 0.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

Pair = tuple[int, int, int]


def _find_repeated_suffixes(
    symbols: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the part of the suffix array that covers all LCP intervals of at least `min_depth`.

    Returns the suffixes and a mask of those that start a new subtree. Suffixes are sorted by prefix
    doubling, and each round re-sorts only those that are still tied.
    """
    order = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    indices = np.arange(len(symbols))
    keys = symbols[order]
    prefix_length = 1
    while True:
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank[order[indices]] = np.maximum.accumulate(indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        if prefix_length <= min_depth:
            candidates = indices
            is_subtree_start = is_group_start[is_tied]
        if not len(indices):
            return order[candidates], is_subtree_start
        suffixes = order[indices]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        by_key = np.argsort(keys)
        order[indices], keys, prefix_length = (
            suffixes[by_key],
            keys[by_key],
            2 * prefix_length,
        )


def _common_prefix_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by comparing windows of doubling size."""
    lengths, pending, window_size = (
        np.zeros(len(first), np.int64),
        np.arange(len(first)),
        16,
    )
    while len(pending):
        offsets = lengths[pending, None] + np.arange(window_size)
        first_window, second_window = (
            symbols.take(x[pending, None] + offsets, mode="clip")
            for x in (first, second)
        )
        matches = first_window == second_window
        all_match = matches.all(axis=1)
        lengths[pending] += np.where(all_match, window_size, matches.argmin(axis=1))
        pending, window_size = pending[all_match], 2 * window_size
    return lengths


def _find_left_diverse_subtrees(
    symbols: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes and LCP values of the deep left-diverse subtrees; only these contain pairs.

    Only adjacent suffixes with different left symbols are compared. Any other LCP value is one less
    than that of the suffix one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    suffixes, is_subtree_start = _find_repeated_suffixes(symbols, min_depth)
    prev_suffixes = np.roll(suffixes, 1)
    is_diverse = ~is_subtree_start & (
        symbols[suffixes - 1] != symbols[prev_suffixes - 1]
    )
    irreducible = suffixes[is_diverse]
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, prev_suffixes[is_diverse]
    )
    lcp = np.where(
        is_subtree_start, 0, np.maximum.accumulate(match_ends)[suffixes] - suffixes
    )
    subtree_ids = np.cumsum(is_subtree_start)
    in_diverse_subtree = np.isin(subtree_ids, subtree_ids[is_diverse])
    return suffixes[in_diverse_subtree], lcp[in_diverse_subtree]


@dataclass(slots=True)
class _Interval:
    """An LCP interval at `depth`, with its `size` positions in sorted lists keyed by left symbol."""

    depth: int
    size: int
    classes: dict[int, list[int]]

    def adopt(
        self, child: "_Interval", max_distance: int, left_symbols: np.ndarray
    ) -> Iterator[Pair]:
        """Merge in a child, yielding the pairs it forms with earlier children within `max_distance`.

        The smaller side is merged into the larger, so each position moves O(log n) times.
        """
        smaller, larger = child.classes, self.classes
        if child.size > self.size:
            smaller, larger = larger, smaller
        for left_symbol, positions in smaller.items():
            for position in positions:
                low = max(position - max_distance, 0)
                high = position + max_distance
                # A substring can have many distinct left symbols, but only those in range matter.
                candidates = (
                    larger
                    if len(larger) <= 2 * max_distance
                    else set(left_symbols[low : high + 1].tolist())
                )
                for others in (
                    larger[x] for x in candidates if x != left_symbol and x in larger
                ):
                    for other in others[
                        bisect_left(others, low) : bisect_right(others, high)
                    ]:
                        yield min(position, other), abs(position - other), self.depth
        for left_symbol, positions in smaller.items():
            merged = larger.setdefault(left_symbol, [])
            for position in positions:
                insort(merged, position)
        self.size, self.classes = self.size + child.size, larger


def find_maximal_pairs(
    symbols: np.ndarray, min_length: int, get_max_distance: Callable[[int], int]
) -> Iterator[Pair]:
    """Yield (first position, distance, length) for each maximal pair of at least `min_length`.

    Only pairs at most `get_max_distance(length)` apart are yielded. The rest are never generated,
    which avoids quadratic cost for a substring that recurs throughout a text. Symbols must be
    non-negative integers.
    """
    suffixes, lcp = _find_left_diverse_subtrees(symbols, min_length)
    left_symbols, stack = np.roll(symbols, 1), []
    leaves = zip(
        suffixes.tolist(), left_symbols[suffixes].tolist(), [*lcp[1:].tolist(), 0]
    )
    for position, left_symbol, next_lcp in leaves:
        child = _Interval(0, 1, {left_symbol: [position]})
        while stack and stack[-1].depth >= next_lcp:
            parent = stack.pop()
            yield from parent.adopt(child, get_max_distance(parent.depth), left_symbols)
            child = parent
        if next_lcp >= min_length:
            child.depth = next_lcp
            stack.append(child)
