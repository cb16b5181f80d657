"""Streaming deduplication of staged rows, and upserts into a clean table.

Duplicates and late rows can arrive at any time, so these jobs need the full row history. They
keep it in their output table rather than in the state store, and each batch reads back only the
weeks that it touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import derive, project
from driftwing.operators.ranking import keep_first
from driftwing.plans.products.cleaning import (
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    TIME_FIRST_KEY,
    normalize_staged_rows,
)
from driftwing.sensors import INTERPOLATED, SERIES_KEYS
from driftwing.sinks.upserts import UpsertTable
from driftwing.streaming.runner import DEFAULT_MIN_BATCHES, replay_staged_rows, start
from driftwing.workspace import output_root

HOUR_MICROS = 3600 * 10**6

FIRST_ARRIVAL_ORDER = ("arrived_at", *PRECEDENCE_COLUMNS)
LAST_IN_FILES_ORDER = tuple(f"{name} DESC" for name in PRECEDENCE_COLUMNS)
ATTITUDE = {name: INTERPOLATED[name] for name in ("imdepth", "impitch", "imroll")}

_HOUR_BUCKET_SQL = f"{to_epoch_micros('sample_time')} DIV {HOUR_MICROS}"


def _table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/rows", TIME_FIRST_KEY, "sample_time")


def _filter_to_arrival_hours(rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keep the rows that share a series and sample hour with a row in `new_rows`."""
    hours = project(new_rows, *SERIES_KEYS, hour=_HOUR_BUCKET_SQL).distinct()
    return (
        derive(rows, hour=_HOUR_BUCKET_SQL)
        .join(hours, hours.columns, "left_semi")
        .drop("hour")
    )


def _deduplicate_arrivals(
    table: UpsertTable, new_rows: DataFrame, batch_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate new and nearby stored rows, keeping the first by `order_by` with its `batch`.

    Ties keep the row from the earliest batch, so reprocessing the same input is idempotent.
    """
    candidates = derive(new_rows, batch=str(batch_id))
    if batch_id:
        stored = _filter_to_arrival_hours(
            table.versions_near(new_rows, batch_id), new_rows
        )
        candidates = candidates.unionByName(stored.select(candidates.columns))
    return keep_first(candidates, TIME_FIRST_KEY, [*order_by, "batch"])


def _start_upserts(
    rows: DataFrame, root: str, order_by: Sequence[str], every: str | None
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, root)
        deduplicated = _deduplicate_arrivals(table, batch, batch_id, order_by)
        table.commit(deduplicated.where(f"batch = {batch_id}").drop("batch"), batch_id)

    return start(normalize_staged_rows(rows), upsert, root, every)


def start_dedupe(
    rows: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append the first row per series and timestamp to table `rows`, dropping later duplicates."""
    return _start_upserts(rows, root, FIRST_ARRIVAL_ORDER, every)


def start_clean_upsert(
    rows: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert into table `rows`, resolving duplicates with the same precedence as batch cleaning."""
    return _start_upserts(rows, root, LAST_IN_FILES_ORDER, every)


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """Read the `rows` table written under `root` by one of this module's streams."""
    return _table(spark, root).current()


def stream_dedupe_first(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Emit each sample on first arrival only, for consumers that cannot handle retractions."""
    root = output_root(spark, out_dir)
    replay_staged_rows(spark, data_dir, root, start_dedupe, deliveries)
    return project(
        read_rows(spark, root),
        *ROW_KEY,
        *FIRST_ARRIVAL_ORDER,
        "m_depth",
        "sci_water_temp",
    )


def stream_clean_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Upsert incoming rows into a clean table of all sensors, and return its depth and attitude."""
    root = output_root(spark, out_dir)
    replay_staged_rows(spark, data_dir, root, start_clean_upsert, deliveries)
    return project(
        read_rows(spark, root),
        *ROW_KEY,
        *PRECEDENCE_COLUMNS,
        "depth",
        *ATTITUDE.values(),
    )
