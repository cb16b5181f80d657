"""Bit predictor that uses the current word prefix as context. It grows with the vocabulary.

A fixed-size table would saturate with the prefixes of a large corpus and stop learning, so the
counts are sparse and stay distributed. A *cell* is a prefix hash followed by the next byte. Each
block shuffles its distinct cells into hash buckets and receives the corpus-wide log-odds of their
bits. Every byte of every word is counted, and even the most frequent prefix contributes at most
256 cells per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftwing.llm.arrays import get_flat_bytes, build_list_array, lengths_to_offsets
from driftwing.llm.context_mixing import GOLDEN, quantised_log_odds
from driftwing.llm.word_blocks import WordBlocks, exchange

_HASH_BITS = 48
_WORDS_PER_BATCH = 2**13
# Minimum count for a prefix to be flagged as frequent.
_FREQUENT_COUNT = 64
# Prefixes longer than WHOLE_BYTES are nearly always unique, so hash only their last TAIL_BYTES.
WHOLE_BYTES, TAIL_BYTES = 8, 3


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN
    for shift in (32, 29):
        values = (values ^ values >> shift) * GOLDEN
    return values


def _hash_prefixes(words: pa.Array) -> np.ndarray:
    """Return the cell for each byte. A prefix hash is the sum of one hashed term per byte."""
    lengths = pc.binary_length(words).to_numpy()
    values = get_flat_bytes(words).astype(np.uint64)
    starts = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    positions = (np.arange(len(values)) - starts).view(np.uint64)
    terms = _mix_hash(positions + 1 << 8 | values)
    prefix_sums = np.cumsum(terms) - terms
    hashes = prefix_sums - prefix_sums[starts]
    long_indices = np.flatnonzero(positions > WHOLE_BYTES)
    tails = sum(values[long_indices - 1 - lag] << 8 * lag for lag in range(TAIL_BYTES))
    hashes[long_indices] = _mix_hash(~tails)
    return (hashes >> 64 - _HASH_BITS << 8 | values).view(np.int64)


def _factorize_cells(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells of `words` and the index of each byte's cell."""
    batches = (
        words[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )
    encoded = pc.dictionary_encode(
        pa.chunked_array(map(_hash_prefixes, batches))
    ).chunks
    return encoded[0].dictionary.to_numpy(), np.concatenate(
        [x.indices for x in encoded]
    )


def count_cells(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells in ascending order and their totals, weighted by word `counts`."""
    cells, cell_indices = _factorize_cells(words)
    totals = np.zeros(len(cells), counts.dtype)
    order = np.argsort(cells)
    np.add.at(totals, cell_indices, np.repeat(counts, pc.binary_length(words)))
    return cells[order], totals[order]


def cell_odds(cells: pa.Array, counts: pa.Array) -> pa.Array:
    """Pack each distinct cell's eight log-odds into an int64 whose low bit flags a frequent prefix.

    Counts are reduced by one so that a training text cannot boost the odds of its own rare words.
    """
    order = np.argsort(cells)
    cells, counts = np.asarray(cells)[order], np.maximum(
        np.asarray(counts)[order] - 1, 0
    )

    def sum_by_bit_prefix(n_bits: int) -> np.ndarray:
        starts = np.flatnonzero(np.diff(cells >> 8 - n_bits, prepend=-1))
        return np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(cells))
        )

    odds = np.empty((len(cells), 8), np.int8)
    context_counts = sum_by_bit_prefix(0)
    is_frequent = context_counts >= _FREQUENT_COUNT
    for bit in range(8):
        match_counts = sum_by_bit_prefix(bit + 1)
        odds[:, bit] = quantised_log_odds(
            match_counts, context_counts - match_counts, step=1 if bit else 2
        )
        context_counts = match_counts
    packed = np.empty(len(cells), np.int64)
    packed[order] = odds.view(np.int64).ravel() | is_frequent
    return pa.array(packed)


def group_odds_by_word(words: pa.Array, sorted_cell_odds: pa.Array) -> pa.Array:
    """Concatenate the `cell_odds` of each word's bytes, given odds in `count_cells` order."""
    cells, cell_indices = _factorize_cells(words)
    odds = np.empty(len(cells), np.int64)
    odds[np.argsort(cells)] = sorted_cell_odds
    offsets = odds.itemsize * lengths_to_offsets(pc.binary_length(words))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(odds[cell_indices])]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def compute_corpus_odds(blocks: WordBlocks) -> DataFrame:
    """Compute the `cell_odds` to attach to each block, using the counts from all blocks."""
    bucket_width = -(-(2**_HASH_BITS) // blocks.word_buckets) << 8

    def bucket_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            cells_and_counts = count_cells(
                words.values.flatten(), counts.values.flatten().to_numpy()
            )
            buckets, sizes = np.unique(
                cells_and_counts[0] // bucket_width, return_counts=True
            )
            lists = (
                build_list_array(pa.array(values), sizes) for values in cells_and_counts
            )
            names = ["block", "bucket", "items", "counts"]
            yield pa.record_batch(
                [pa.repeat(block, len(buckets)), buckets, *lists], names
            )
        pa.default_memory_pool().release_unused()

    schema = "block BIGINT, bucket BIGINT, items ARRAY<BIGINT>, counts ARRAY<INT>"
    vocabularies = blocks.rows.select("block", "parcels.words", "parcels.counts")
    return exchange(
        blocks, vocabularies.mapInArrow(bucket_cells, schema), cell_odds, "BIGINT"
    )
