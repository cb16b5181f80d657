"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index.

Implements MaxScore (Turtle and Flood, 1995) with per-block upper bounds (Ding and Suel, 2011). Rare
terms have the highest weights and short posting lists, which are scanned in full. Long lists hold
nearly all postings and are split into blocks of rows. Their contribution to a row's score is
bounded both by their maximum weights in the block and by the product of the query and row norms
over those terms. A block is scored only if both bounds allow one of its rows to reach the top k.

Queries are batched so that each block is scored together for all queries that need it.
"""

from typing import NamedTuple

import numpy as np

from driftwing.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_ROWS = 32
# Scores are quantized to this step so that summation order cannot affect tie-breaking.
_UNIT = 1e-9
# Number of highest-bound blocks scored first per query, to raise the pruning threshold.
_INITIAL_BLOCKS = 4
# A posting list is long if it covers more than about 1 / _LONG_LIST_RATIO of the rows.
_LONG_LIST_RATIO = 16
_CELLS_PER_BATCH = 2**18


class SparseLists(NamedTuple):
    """Concatenated lists of the given `lengths`, each with distinct ids and positive weights."""

    lengths: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each entry."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)


class _PostingBlock(NamedTuple):
    """The long-list postings in one block, stored as a dense term-by-row weight matrix."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index over `n_rows` vectors, built from one posting list per term.

    `n_matching` counts the postings of all query terms so far; `n_opened` counts those read.
    """

    def __init__(self, postings: SparseLists, n_rows: int) -> None:
        self.n_matching = self.n_opened = 0
        self.lengths = postings.lengths
        is_long = postings.lengths > 4 + n_rows // _LONG_LIST_RATIO
        self.long_number = np.where(is_long, np.cumsum(is_long) - 1, -1)
        long_mask = np.repeat(is_long, self.lengths)
        long_lists = SparseLists(
            self.lengths[is_long], *(x[long_mask] for x in postings[1:])
        )
        self.row_at = self._like_with_like(
            long_lists, (n_rows // BLOCK_ROWS + 1) * BLOCK_ROWS
        )
        self.place_of = np.argsort(self.row_at).astype(np.int32)
        self.short_offsets = lengths_to_offsets(self.lengths * ~is_long)
        self.short_places = self.place_of[postings.numbers[~long_mask]]
        self.short_weights = postings.weights[~long_mask]
        self._cut_into_blocks(
            long_lists._replace(numbers=self.place_of[long_lists.numbers])
        )

    @staticmethod
    def _like_with_like(postings: SparseLists, n_slots: int) -> np.ndarray:
        """Sort rows by their most frequent term, then by long-list norm, to tighten block bounds."""
        max_freq = np.zeros(n_slots, postings.lengths.dtype)
        np.maximum.at(
            max_freq, postings.numbers, np.repeat(postings.lengths, postings.lengths)
        )
        return np.lexsort(
            (np.bincount(postings.numbers, postings.weights**2, n_slots), max_freq)
        )

    def _cut_into_blocks(self, postings: SparseLists) -> None:
        n_blocks = len(self.row_at) // BLOCK_ROWS
        term_ids = postings.owners
        block_ids, row_offsets = np.divmod(postings.numbers, BLOCK_ROWS)
        split_points = np.cumsum(np.bincount(block_ids, minlength=n_blocks))[:-1]
        self.maxima, self.sizes = np.zeros((2, len(postings.lengths), n_blocks))
        self.blocks = []
        for block_id, idx in enumerate(np.split(np.argsort(block_ids), split_points)):
            terms, inverse, sizes = np.unique(
                term_ids[idx], return_inverse=True, return_counts=True
            )
            weights = np.zeros((len(terms), BLOCK_ROWS))
            weights[inverse, row_offsets[idx]] = postings.weights[idx]
            self.maxima[terms, block_id], self.sizes[terms, block_id] = (
                weights.max(axis=1),
                sizes,
            )
            self.blocks.append(_PostingBlock(terms, weights))
        self.norms = np.array(
            [np.linalg.norm(block.weights, axis=0) for block in self.blocks]
        )

    def _by_short_lists(self, queries: SparseLists) -> np.ndarray:
        starts = self.short_offsets[queries.numbers]
        stops = self.short_offsets[queries.numbers + 1]
        postings = concat_ranges(starts, stops)
        shape = (len(queries.lengths), len(self.row_at))
        flat_idx = (
            np.repeat(queries.owners * shape[1], stops - starts)
            + self.short_places[postings]
        )
        term_scores = (
            np.repeat(queries.weights, stops - starts) * self.short_weights[postings]
        )
        self.n_opened += len(postings)
        return (
            np.bincount(flat_idx, term_scores, shape[0] * shape[1])
            .astype(float)
            .reshape(shape)
        )

    def _add_long_lists(self, queries: SparseLists, scores: np.ndarray, k: int) -> None:
        """Add long-list contributions to `scores` in place for blocks that may hold a top-k row."""
        long_list_ids = self.long_number[queries.numbers]
        weights = np.zeros((len(self.maxima) + 1, len(scores)))
        weights[long_list_ids, queries.owners] = queries.weights
        weights = weights[:-1]
        block_scores = scores.reshape(len(scores), -1, BLOCK_ROWS)
        max_bounds = weights.T @ self.maxima
        norm_bounds = np.linalg.norm(weights, axis=0)[:, None, None] * self.norms
        upper_bounds = (
            block_scores + np.minimum(max_bounds[:, :, None], norm_bounds)
        ).max(axis=2)
        unscored = max_bounds > 0
        initial_mask = (
            upper_bounds >= np.sort(upper_bounds, axis=1)[:, -_INITIAL_BLOCKS:][:, :1]
        )
        for pass_mask in (initial_mask, ~initial_mask):
            threshold = np.partition(scores, -k, axis=1)[:, [-k]]
            candidates = unscored & pass_mask & (upper_bounds >= threshold - 2 * _UNIT)
            for block_id in np.flatnonzero(candidates.any(axis=0)):
                block = self.blocks[block_id]
                qids = np.flatnonzero(candidates[:, block_id])
                block_scores[qids, block_id] += (
                    weights[block.terms][:, qids].T @ block.weights
                )
            unscored &= ~candidates
        self.n_opened += int(((weights.T > 0) @ self.sizes)[~unscored].sum())

    def _search(
        self, queries: SparseLists, k: int, excluded_rows: np.ndarray
    ) -> np.ndarray:
        """Return each query's top-k rows as packed sort keys (score descending, row ascending)."""
        self.n_matching += int(self.lengths[queries.numbers].sum())
        scores = self._by_short_lists(queries)
        n_slots = len(self.row_at)
        scores[np.arange(len(scores)), self.place_of[excluded_rows]] = -np.inf
        self._add_long_lists(queries, scores, k)
        quantized_scores = np.rint(scores.clip(0) / _UNIT).astype(np.int64)
        return np.sort(
            np.partition(self.row_at - quantized_scores * n_slots, k - 1)[:, :k]
        )

    def nearest(
        self, queries: SparseLists, k: int, excluded_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by dot product for each query, along with their scores.

        Results are sorted by descending score, with ties broken by lowest row index. If too few
        rows share a term with the query, the results are padded with zero scores. `excluded_rows`
        gives one row to exclude per query.
        """
        n_queries = len(queries.lengths)
        n_slots = len(self.row_at)
        offsets = lengths_to_offsets(queries[0])
        excluded_rows = (
            np.full(n_queries, n_slots - 1) if excluded_rows is None else excluded_rows
        )
        batch_size = max(_CELLS_PER_BATCH // max(n_slots, len(self.maxima)), 1)
        sort_keys = np.empty((n_queries, min(k, n_slots)), np.int64)
        for start in range(0, n_queries, batch_size):
            batch = slice(start, min(start + batch_size, n_queries))
            entries = (
                x[offsets[batch.start] : offsets[batch.stop]] for x in queries[1:]
            )
            batch_queries = SparseLists(queries.lengths[batch], *entries)
            sort_keys[batch] = self._search(
                batch_queries, sort_keys.shape[1], excluded_rows[batch]
            )
        return sort_keys % n_slots, -(sort_keys // n_slots) * _UNIT
