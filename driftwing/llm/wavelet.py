"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexing sequence of ids.

The matrix has one bit plane per id bit, most significant first. After each plane, the ids are
stably sorted by that bit, zeros first. Rank queries (counting bits) map a position to the next
plane, and select queries (finding the n-th bit) map it back to the previous one.
"""

from functools import cached_property

import numpy as np

from driftwing.llm.arrays import lengths_to_offsets


class BitPlane:
    """Packed bit vector with rank and select support. The rank directory is built lazily."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed, self.size = packed, size

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(self.packed + bytes(8 - len(self.packed) % 8), "<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def n_zeros(self) -> int:
        """The number of zero bits, which is also the offset of the ones in the next plane."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._words[word_idx] if bit else ~self._words[word_idx]
        local_ranks = ranks - prefix_counts[word_idx]
        positions = 64 * word_idx
        for width in (32, 16, 8, 4, 2, 1):
            low_counts = np.bitwise_count(words & np.uint64(2**width - 1))
            in_high_half = local_ranks >= low_counts
            words = np.where(in_high_half, words >> np.uint64(width), words)
            local_ranks = local_ranks - in_high_half * low_counts
            positions = positions + in_high_half * width
        return positions

    def descend(self, bits, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


def build_planes(ids: np.ndarray) -> list[BitPlane]:
    """Build the bit planes for a sequence of unsigned ids, one per bit of the largest id."""
    planes = []
    for shift in reversed(range(max(int(ids.max(initial=0)).bit_length(), 1))):
        bits = ids & (1 << shift) != 0
        planes.append(
            BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(ids))
        )
        ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
    return planes


def decode_ids(planes: list[BitPlane]) -> np.ndarray:
    """Decode the full sequence by inverting the stable sorts, from the last plane to the first."""
    ids = np.zeros(planes[0].size, np.uint16 if len(planes) <= 16 else np.uint32)
    for shift, plane in enumerate(reversed(planes)):
        bits = plane.bits()
        sorted_ids = ids
        ids = np.empty_like(ids)
        zero_positions = np.flatnonzero(~bits)
        ids[zero_positions] = sorted_ids[: len(zero_positions)]
        ids[np.flatnonzero(bits)] = sorted_ids[len(zero_positions) :] | (1 << shift)
    return ids


def access(planes: list[BitPlane], positions: np.ndarray) -> np.ndarray:
    """Return the ids at the given positions."""
    ids = np.zeros(len(positions), np.int64)
    for plane in planes:
        bits = plane.get(positions)
        ids = 2 * ids + bits
        positions = plane.descend(bits, positions)
    return ids


def _get_leaf_range(planes: list[BitPlane], token: int) -> range:
    """Return the contiguous range that an id's occurrences occupy after the final sort."""
    if not 0 <= token < 2 ** len(planes):
        return range(0)
    bounds = np.array([0, planes[0].size])
    for shift, plane in zip(reversed(range(len(planes))), planes):
        bounds = plane.descend(token >> shift & 1, bounds)
    return range(*bounds)


def count(planes: list[BitPlane], token: int) -> int:
    """Count the occurrences of an id."""
    return len(_get_leaf_range(planes, token))


def find_occurrences(planes: list[BitPlane], token: int) -> np.ndarray:
    """Return the positions of an id in ascending order."""
    leaf_range = _get_leaf_range(planes, token)
    positions = np.arange(leaf_range.start, leaf_range.stop)
    for shift, plane in enumerate(reversed(planes)):
        bit = token >> shift & 1
        positions = plane.select(bit, positions - bit * plane.n_zeros)
    return positions
