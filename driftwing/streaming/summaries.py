"""Incremental aggregates over a stream of staged rows.

A watermark would drop late rows, and without one Spark's state store would grow unbounded. The
stream is therefore stateless: each micro-batch is aggregated, merged with the stored aggregates
for the affected hours, and upserted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftwing.operators.columns import project, summarise
from driftwing.plans.products.cleaning import normalize_staged_rows
from driftwing.sensors import SERIES_KEYS
from driftwing.sinks.upserts import UpsertTable
from driftwing.streaming.runner import DEFAULT_MIN_BATCHES, replay_staged_rows, start
from driftwing.workspace import materialize, output_root


def _hourly_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{root}/hours", (*SERIES_KEYS, "hour_start"), "hour_start"
    )


def _make_summary_handler(
    table_factory: Callable[[SparkSession, str], UpsertTable],
    root: str,
    agg_funcs: Mapping[str, str],
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that merges per-row summaries using each column's `agg_funcs` entry."""
    agg_exprs = {name: f"{function}({name})" for name, function in agg_funcs.items()}

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = table_factory(batch_df.sparkSession, root)
        updates = summarise(batch_df, table.keys, **agg_exprs)
        if batch_id:
            updates = materialize(updates)
            existing = table.versions_near(updates, batch_id).join(
                updates, list(table.keys), "left_semi"
            )
            updates = summarise(
                updates.unionByName(table.latest(existing)), table.keys, **agg_exprs
            )
        table.commit(updates, batch_id)

    return upsert_batch


def start_hourly_coverage(
    rows: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting hourly row counts, fix counts, and position and depth ranges into `hours`."""
    range_exprs = {"lat": "latitude", "lon": "longitude", "depth": "double(depth)"}
    bounds = {
        f"{name}_{agg}": (agg, expr)
        for name, expr in range_exprs.items()
        for agg in ("min", "max")
    }
    row_summaries = project(
        normalize_staged_rows(rows),
        *SERIES_KEYS,
        hour_start="cast(date_trunc('HOUR', sample_time) AS TIMESTAMP_NTZ)",
        n_rows="1L",
        n_fixes="bigint(latitude IS NOT NULL AND longitude IS NOT NULL)",
        **{name: expr for name, (_, expr) in bounds.items()},
    )
    agg_funcs = {"n_rows": "sum", "n_fixes": "sum"} | {
        name: agg for name, (agg, _) in bounds.items()
    }
    return start(
        row_summaries,
        _make_summary_handler(_hourly_table, root, agg_funcs),
        root,
        every,
    )


def read_hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest version of each summary written by `start_hourly_coverage`."""
    return _hourly_table(spark, root).current()


def stream_hourly_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Replay staged rows and return each glider's hourly counts and position and depth ranges."""
    root = output_root(spark, out_dir)
    sensors = ("latitude", "longitude", "depth")
    replay_staged_rows(
        spark, data_dir, root, start_hourly_coverage, deliveries, sensors
    )
    return read_hourly_coverage(spark, root)
