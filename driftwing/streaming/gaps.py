"""Streaming interpolation: buffer each row until readings close its gaps, then release it.

State is keyed by series and time block, so a glider's data is spread over many keys. Each block
also receives the rows within an hour of its boundaries, which is all the context needed to
interpolate its own rows. Each row is stored with a `status`:

    held        a surrounding gap is still open; consumers should not act on it yet
    released    final values, emitted once: its gaps have closed, or the block timed out
    corrected   later updated or inserted because of a late or duplicate row

Block timeouts use arrival time, since delayed-mode data lags real-time data by days. On timeout,
held rows are emitted as they are and the block's state is evicted. Rows that reach the block after
that are interpolated from the stored table instead.

The per-key overhead of calling Python far exceeds the cost of processing a sparse block. Adjacent
blocks therefore share a state key, their `bundle`, but each keeps its own rows and deadline.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftwing.functions.times import from_epoch_micros, to_epoch_micros
from driftwing.operators.columns import derive, project
from driftwing.operators.interpolate import interpolate
from driftwing.operators.lookup import broadcast_if_small
from driftwing.operators.ranking import keep_last
from driftwing.operators.series import by_time
from driftwing.plans.products.cleaning import (
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    TIME_FIRST_KEY,
    normalize_staged_rows,
)
from driftwing.sensors import SERIES_KEYS
from driftwing.session import run_concurrently
from driftwing.sinks.upserts import UpsertTable
from driftwing.streaming.rows import ATTITUDE
from driftwing.streaming.runner import (
    DEFAULT_MIN_BATCHES,
    replay_staged_rows,
    start,
    with_timer_watermark,
)
from driftwing.workspace import CountedTable, materialize, output_root, write_counted

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gaps longer than GAP_HOURS are not interpolated. A block must be at least twice that long.
GAP_HOURS, BLOCK_HOURS = 1, 6
# A block times out after receiving no rows for this long.
IDLE_HOURS = 12
BLOCKS_PER_BUNDLE = 16

_GAP = GAP_HOURS * 3600 * 10**6
_BLOCK = BLOCK_HOURS * 3600 * 10**6
_BLOCK_KEYS = [*SERIES_KEYS, "block"]
_VALUE_COLUMNS = [*ATTITUDE.values(), *ATTITUDE]
_BUNDLE_KEYS = [*SERIES_KEYS, "bundle"]
_STATE_COLUMN_TYPES = {
    "block": "BIGINT",
    "clock": "BIGINT",
    "source_file": "STRING",
    "row_no": "BIGINT",
    **dict.fromkeys(_VALUE_COLUMNS, "DOUBLE"),
    "status": "STRING",
}
_DTYPES = {"BIGINT": np.int64, "DOUBLE": np.float64, "STRING": object}
_ROW_DTYPE = np.dtype(
    [(name, _DTYPES[sql_type]) for name, sql_type in _STATE_COLUMN_TYPES.items()]
)
_NEW_ROW_DEFAULTS = {"status": "new", **dict.fromkeys(ATTITUDE, np.nan)}
_STATUS_LABELS = np.array(["held", "released", "corrected"], object)
# Matches the status row that each block emits alongside its data rows.
_BLOCK_STATUS_FILTER = "status IN ('active', 'expired')"


def _to_records(columns: Mapping) -> np.ndarray:
    """Build a structured array. Blocks are so small that pandas overhead would dominate."""
    rows = np.empty(len(columns["clock"]), _ROW_DTYPE)
    for name in _STATE_COLUMN_TYPES:
        rows[name] = columns[name]
    return rows


def _to_matrix(rows: np.ndarray, names: Iterable[str]) -> np.ndarray:
    return np.column_stack([rows[name] for name in names])


def _deduplicate_by_time(rows: np.ndarray) -> np.ndarray:
    """Return the highest-precedence row per timestamp, in time order. Ties keep the last row."""
    rows = rows[
        np.lexsort((rows["row_no"], rows["source_file"].astype(str), rows["clock"]))
    ]
    return rows[np.append(np.diff(rows["clock"]) != 0, True)]


def _interpolate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate time-sorted rows; return the values and a mask of rows no later row affects."""
    sample_times = rows["clock"]
    columns = []
    is_final = np.ones(len(rows), bool)
    for values in _to_matrix(rows, ATTITUDE.values()).T:
        has_value = ~np.isnan(values)
        times = np.concatenate(
            [sample_times[:1] - _GAP, sample_times[has_value], sample_times[-1:] + _GAP]
        )
        readings = np.concatenate([[np.nan], values[has_value], [np.nan]])
        next_idx = np.searchsorted(times, sample_times, side="right")
        gap_start = times[next_idx - 1]
        gap = times[next_idx] - times[next_idx - 1]
        delta = (readings[next_idx] - readings[next_idx - 1]) * (
            (sample_times - gap_start) / gap
        )
        interpolated = np.where(gap <= _GAP, readings[next_idx - 1] + delta, np.nan)
        columns.append(np.where(has_value, values, interpolated))
        is_final &= (
            has_value
            | (next_idx < len(times) - 1)
            | (sample_times[-1] - gap_start >= _GAP)
        )
    return np.column_stack(columns), is_final


def _update_block(
    rows: np.ndarray, previous_rows: np.ndarray, block: int, expired: bool
) -> list[np.ndarray]:
    """Update a block's rows in place; return the changed rows in its range and a status row."""
    old_values = _to_matrix(rows, ATTITUDE)
    is_new = rows["status"] == "new"
    values, is_final = _interpolate_rows(rows)
    was_released = np.isin(
        rows["clock"], previous_rows["clock"][previous_rows["status"] != "held"]
    )
    rows["status"] = _STATUS_LABELS[np.where(was_released, 2, is_final | expired)]
    for name, column in zip(ATTITUDE, values.T):
        rows[name] = column

    is_changed = ~np.isclose(values, old_values, 0, 0, equal_nan=True).all(axis=1)
    in_block = rows["clock"] // _BLOCK == block
    updates = rows[in_block & (is_new | is_changed | (rows["status"] == "released"))]
    status_row = rows[:1].copy()
    status_row["clock"] = block * _BLOCK
    status_row["status"] = "expired" if expired else "active"
    return [updates, status_row]


def _iter_block_masks(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block and its row mask, in ascending block order."""
    return ((block, blocks == block) for block in np.unique(blocks).tolist())


def _update_bundle_state(
    idle_hours: float,
    bundle_key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Handle a bundle's input or timeout, calling `_update_block` on updated or expired blocks."""
    empty = np.empty(0, _ROW_DTYPE)
    watermark = state.getCurrentWatermarkMs()
    previous_blocks, deadlines = {}, {}
    if state.exists:
        *columns, timeouts = state.get
        stored = _to_records(dict(zip(_STATE_COLUMN_TYPES, columns)))
        previous_blocks = {
            block: stored[mask] for block, mask in _iter_block_masks(stored["block"])
        }
        deadlines = dict(zip(previous_blocks, timeouts))

    blocks, last_arrival = dict(previous_blocks), {}
    for pdf in filter(len, batches):
        new_rows = _to_records(dict(pdf.items()) | _NEW_ROW_DEFAULTS)
        arrival_times = pdf["arrived"].to_numpy()
        for block, mask in _iter_block_masks(new_rows["block"]):
            last_arrival[block] = max(
                last_arrival.get(block, watermark), int(arrival_times[mask].max())
            )
            blocks[block] = _deduplicate_by_time(
                np.concatenate([new_rows[mask], blocks.get(block, empty)])
            )
    idle_ms = max(round(idle_hours * 3_600_000), 1)
    deadlines |= {
        block: arrival_ms + idle_ms for block, arrival_ms in last_arrival.items()
    }

    emitted = [empty]
    for block, rows in blocks.items():
        if (expired := deadlines[block] < watermark) or block in last_arrival:
            emitted += _update_block(
                rows, previous_blocks.get(block, empty), block, expired
            )
    if active := sorted(block for block in blocks if deadlines[block] >= watermark):
        state_rows = np.concatenate([blocks[x] for x in active])
        timeouts = [deadlines[x] for x in active]
        state.update(
            (*(state_rows[name].tolist() for name in _STATE_COLUMN_TYPES), timeouts)
        )
        state.setTimeoutTimestamp(min(timeouts))
    else:
        state.remove()
    output = np.concatenate(emitted)
    yield pd.DataFrame(
        dict(zip(SERIES_KEYS, bundle_key))
        | {name: output[name] for name in _STATE_COLUMN_TYPES}
    )


def _replicate_to_blocks(rows: DataFrame) -> DataFrame:
    """Replicate each row to its own `block` and to any adjacent block within `GAP_HOURS`."""
    bounds = (f"({to_epoch_micros('sample_time')} {sign} {_GAP})" for sign in "-+")
    blocks_sql = ", ".join(
        f"({bound} - pmod({bound}, {_BLOCK})) DIV {_BLOCK}" for bound in bounds
    )
    return derive(rows, block=f"explode(array_distinct(array({blocks_sql})))")


def _table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/rows", TIME_FIRST_KEY, "sample_time")


def _compute_corrections(
    emitted: DataFrame, reopened: CountedTable, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Recompute blocks with evicted state from the stored table; return new and changed rows."""
    columns = [*_BLOCK_KEYS, "sample_time", *PRECEDENCE_COLUMNS, *_VALUE_COLUMNS]

    def replicate_to_reopened(rows: DataFrame) -> DataFrame:
        return _replicate_to_blocks(rows).join(
            broadcast_if_small(reopened), _BLOCK_KEYS, "left_semi"
        )

    versions = replicate_to_reopened(
        table.versions_near(reopened.rows, batch_id, BLOCK_HOURS + GAP_HOURS)
    )
    stored = materialize(
        keep_last(versions, ["sample_time", *_BLOCK_KEYS], ["batch"]).select(columns)
    )
    candidates = stored.union(replicate_to_reopened(emitted).select(columns))
    deduplicated = materialize(
        keep_last(candidates, ["sample_time", *_BLOCK_KEYS], PRECEDENCE_COLUMNS)
    )
    interpolated = interpolate(
        deduplicated, by_time(deduplicated, _BLOCK_KEYS, "sample_time"), ATTITUDE, _GAP
    )
    block_rows = interpolated.where(
        f"{to_epoch_micros('sample_time')} - block * {_BLOCK} BETWEEN 0 AND {_BLOCK - 1}"
    )
    return derive(block_rows.select(columns).subtract(stored), status="'corrected'")


def _write_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    table = _table(spark, root)
    expired_table = UpsertTable(spark, f"{root}/expired", time="sample_time")
    emitted = materialize(
        derive(batch, sample_time=from_epoch_micros("clock")).drop("clock")
    )
    blocks = emitted.where(_BLOCK_STATUS_FILTER).select(
        *_BLOCK_KEYS, "sample_time", "status"
    )
    rows = emitted.where(f"NOT {_BLOCK_STATUS_FILTER}")
    if batch_id:
        expired_blocks = expired_table.versions_near(blocks, batch_id)
        reopened = write_counted(blocks.join(expired_blocks, _BLOCK_KEYS, "left_semi"))
        if reopened.n_rows:
            unaffected = rows.join(
                broadcast_if_small(reopened), _BLOCK_KEYS, "left_anti"
            )
            rows = unaffected.unionByName(
                _compute_corrections(rows, reopened, table, batch_id)
            )
    run_concurrently(
        spark,
        lambda: table.commit(
            rows.select(*ROW_KEY, *PRECEDENCE_COLUMNS, *_VALUE_COLUMNS, "status"),
            batch_id,
        ),
        lambda: expired_table.commit(blocks.where("status = 'expired'"), batch_id),
    )


def start_interpolation(
    rows: DataFrame, root: str, every: str | None = None, idle_hours: float = IDLE_HOURS
) -> StreamingQuery:
    """Interpolate depth and attitude over gaps of up to an hour, upserting into table `rows`."""
    input_rows = project(
        _replicate_to_blocks(
            with_timer_watermark(normalize_staged_rows(rows), "arrived_at")
        ),
        *_BLOCK_KEYS,
        *PRECEDENCE_COLUMNS,
        "watermarked",
        bundle=f"block DIV {BLOCKS_PER_BUNDLE}",
        clock=to_epoch_micros("sample_time"),
        arrived=f"coalesce({to_epoch_micros('arrived_at')} DIV 1000, 0)",
        **{sensor: f"double({sensor})" for sensor in ATTITUDE.values()},
    )
    output_types = dict(input_rows.select(*SERIES_KEYS).dtypes) | _STATE_COLUMN_TYPES
    state_types = _STATE_COLUMN_TYPES | {"deadline": "BIGINT"}
    emitted = input_rows.groupBy(_BUNDLE_KEYS).applyInPandasWithState(
        lambda bundle_key, batches, state: _update_bundle_state(
            idle_hours, bundle_key, batches, state
        ),
        outputStructType=", ".join(
            f"{name} {sql_type}" for name, sql_type in output_types.items()
        ),
        stateStructType=", ".join(
            f"{name} ARRAY<{sql_type}>" for name, sql_type in state_types.items()
        ),
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return start(emitted, partial(_write_batch, root), root, every)


def read_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Return the current version of every row. Rows still `held` have nulls in their open gaps."""
    return _table(spark, root).current()


def read_change_feed(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Return the rows that a batch `released` or `corrected`, for downstream consumers."""
    return _table(spark, root).batch(batch_id).where("status != 'held'")


def stream_interpolation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
    idle_hours: float = IDLE_HOURS,
) -> DataFrame:
    """Interpolate depth and attitude as rows arrive, filling each gap once a reading closes it."""
    root = output_root(spark, out_dir)
    starter = partial(start_interpolation, idle_hours=idle_hours)
    replay_staged_rows(spark, data_dir, root, starter, deliveries, ATTITUDE.values())
    return project(read_interpolated(spark, root), *ROW_KEY, *ATTITUDE)
