"""Exact global ranking at any scale, using parallel sorting by regular sampling (PSRS).

Follows Shi and Schaeffer (1992). Each partition is sorted locally into a run, and splitters are
chosen from evenly spaced samples of the runs. Each run is split at the splitters, and the chunks
of each key range (segment) are shuffled to one task and merged. A prefix sum of the segment sizes
then converts positions within a segment to global ranks.

Unlike random sampling, regular sampling gives a deterministic bound on skew: a segment exceeds
its target size by less than one sampling stride per run, regardless of the key distribution.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftwing.llm.arrays import get_flat_bytes, lengths_to_offsets
from driftwing.operators.columns import derive, summarise
from driftwing.session import get_setting, task_count
from driftwing.workspace import CountedTable, materialize, write_counted

SEGMENT_ROWS = 2**20
# Above this limit, samples are ranked recursively instead of being collected to the driver.
COLLECTED_SAMPLES = 2**17
# A minimum stride keeps each recursion level much smaller than the previous one.
_MIN_STRIDE = 8
# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_POSITION_BITS = 33


def sort_key(*terms: str) -> str:
    """Return SQL for a fixed-width binary key that sorts by the integer `terms`, in order."""
    hex_exprs = (
        f"lpad(hex(bigint({term}) ^ shiftleft(1L, 63)), 16, '0')" for term in terms
    )
    return f"unhex(concat({', '.join(hex_exprs)}))"


def _as_strings(keys: pa.Array) -> np.ndarray:
    return (
        get_flat_bytes(keys).view(f"S{len(keys[0].as_py())}")
        if len(keys)
        else np.empty(0, "S1")
    )


def _build_sorted_runs(keys: DataFrame) -> CountedTable:
    """Sort each partition into a run, add the row index `place`, and flag each run's first row."""
    position_expr = f"monotonically_increasing_id() % {2**_POSITION_BITS}"
    return write_counted(
        derive(keys.sortWithinPartitions("key"), place=position_expr), "place = 0"
    )


def _select_splitters(
    runs: CountedTable, segment_rows: int, collected_samples: int
) -> np.ndarray:
    """Return the sorted lower-bound keys of all segments except the first."""
    spark = runs.rows.sparkSession
    target_segments = max(task_count(runs.rows), math.ceil(runs.n_rows / segment_rows))
    target_size = runs.n_rows / min(target_segments, get_setting(spark, "mostTasks"))
    stride = max(int(target_size / max(runs.n_flagged, 1)), _MIN_STRIDE)
    splitter_step = max(math.ceil(target_size / stride), 1)
    samples = runs.rows.where(f"place % {stride} = {stride // 2}").select("key")
    if runs.n_rows / stride <= collected_samples:
        return np.sort(_as_strings(samples.toArrow()["key"].combine_chunks()))[
            splitter_step - 1 :: splitter_step
        ]
    splitters = compute_exact_ranks(samples, segment_rows, collected_samples).where(
        f"rank % {splitter_step} = 0"
    )
    return np.sort(_as_strings(splitters.toArrow()["key"].combine_chunks()))


def _split_runs(
    batches: Iterator[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split the stored runs into sorted chunks that each fall within a single segment."""
    for batch in filter(len, batches):
        keys = _as_strings(batch["key"])
        segments = np.searchsorted(splitters, keys, side="right")
        starts = np.flatnonzero(
            np.append(True, (keys[1:] < keys[:-1]) | (np.diff(segments) != 0))
        )
        bounds = np.append(starts, len(keys))
        chunks = pa.array(
            [keys[start:stop].tobytes() for start, stop in pairwise(bounds)]
        )
        yield pa.record_batch(
            {"segment": segments[starts], "n": np.diff(bounds), "keys": chunks}
        )


def merge_sorted(arrays: list[np.ndarray]) -> np.ndarray:
    """Merge sorted arrays pairwise into a single sorted array."""
    while len(arrays) > 1:
        pairs = zip(arrays[::2], arrays[1::2])
        merged = [
            np.insert(left, np.searchsorted(left, right), right)
            for left, right in pairs
        ]
        arrays = merged + arrays[2 * len(merged) :]
    return arrays[0]


def compute_exact_ranks(
    keys: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    collected_samples: int = COLLECTED_SAMPLES,
) -> DataFrame:
    """Return `key`, 1-based `rank` and `segment` for a DataFrame of distinct `sort_key` values.

    Each task holds about `segment_rows` keys. The driver collects only splitters and segment sizes
    (at most `spark.driftwing.mostTasks` of each) and up to about `collected_samples` samples.
    """
    sc = keys.sparkSession.sparkContext
    runs = _build_sorted_runs(keys.select("key"))
    splitters = sc.broadcast(_select_splitters(runs, segment_rows, collected_samples))
    chunks = materialize(
        runs.rows.select("key").mapInArrow(
            lambda batches: _split_runs(batches, splitters.value),
            "segment BIGINT, n BIGINT, keys BINARY",
        )
    )
    sizes = np.zeros(len(splitters.value) + 1, np.int64)
    segment_counts = summarise(chunks, ["segment"], n="sum(n)").toArrow()
    sizes[segment_counts["segment"].to_numpy()] = segment_counts["n"].to_numpy()
    segment_offsets = sc.broadcast(lengths_to_offsets(sizes))

    def merge_and_rank(group: pa.Table) -> pa.Table:
        segment = group["segment"][0].as_py()
        packed = group["keys"].to_pylist()
        width = len(packed[0]) // group["n"][0].as_py()
        merged = merge_sorted([np.frombuffer(chunk, f"S{width}") for chunk in packed])
        sorted_keys = pa.Array.from_buffers(
            pa.binary(width), len(merged), [None, pa.py_buffer(merged)]
        )
        ranks = segment_offsets.value[segment] + 1 + np.arange(len(merged))
        segments = np.full(len(merged), segment)
        return pa.table(
            {"key": sorted_keys.cast(pa.binary()), "rank": ranks, "segment": segments}
        )

    grouped = chunks.repartition(len(sizes), "segment").groupBy("segment")
    return grouped.applyInArrow(
        merge_and_rank, "key BINARY, rank BIGINT, segment BIGINT"
    )
