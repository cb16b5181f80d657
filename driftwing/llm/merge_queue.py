"""Apply BPE merges to a word, using a priority queue over a doubly linked list of its symbols.

The queue holds the rank and position of every mergeable pair of adjacent symbols. A merge
invalidates two other pairs, whose entries are deleted lazily: stale entries stay in the queue and
are skipped when popped. A word of n symbols therefore takes O(n log n) steps, compared with
O(n^2) when rescanning for the best pair after each merge.
"""

from collections.abc import Iterable
from heapq import heapify, heappop, heappush

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Marks both word boundaries and any symbol removed by a merge. It never forms a mergeable pair.
_SENTINEL = -1


class MergeRules:
    """BPE merge rules as `(left, right, merged)` token ids. Earlier rules take priority."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        self.priorities: dict[int, int] = {}
        self.results: list[int] = []
        for rank, (left, right, merged) in enumerate(merges):
            self.priorities[left << _POSITION_BITS | right] = rank << _POSITION_BITS
            self.results.append(merged)

    def apply(self, word: Iterable[int]) -> list[int]:
        """Merge a word's symbols and return the token ids. Ties go to the leftmost pair."""
        get_priority = self.priorities.get
        results = self.results
        symbols = [*word, _SENTINEL]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        queue = [
            priority | pos
            for pos in range(len(symbols) - 2)
            if (
                priority := get_priority(
                    symbols[pos] << _POSITION_BITS | symbols[pos + 1]
                )
            )
            is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            pos = entry & _POSITION_MASK
            successor = next_pos[pos]
            if (
                get_priority(symbols[pos] << _POSITION_BITS | symbols[successor])
                != entry - pos
            ):
                continue
            merged = symbols[pos] = results[entry >> _POSITION_BITS]
            symbols[successor] = _SENTINEL
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (
                priority := get_priority(symbols[left] << _POSITION_BITS | merged)
            ) is not None:
                heappush(queue, priority | left)
            if (
                priority := get_priority(merged << _POSITION_BITS | symbols[right])
            ) is not None:
                heappush(queue, priority | pos)
        return [symbol for symbol in symbols if symbol != _SENTINEL]
