"""Helpers for joining per-deployment or per-profile lookup tables back to samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.operators.columns import derive, summarise
from driftwing.session import get_setting
from driftwing.workspace import CountedTable, stored_bytes, write_counted


def is_broadcastable(table: CountedTable) -> bool:
    """Whether a table is within both `spark.driftwing.broadcastRows` and `broadcastBytes`."""
    spark = table.rows.sparkSession
    within_row_limit = table.n_rows <= get_setting(spark, "broadcastRows")
    return within_row_limit and stored_bytes(spark, table.path) <= get_setting(
        spark, "broadcastBytes"
    )


def broadcast_if_small(table: CountedTable) -> DataFrame:
    """Return the table with a broadcast hint if it `is_broadcastable`, or else a merge hint.

    Broadcasting avoids shuffling the other side. A sort-merge join shuffles both sides, and
    adaptive query execution splits a skewed key across tasks. That works for a materialized table,
    but not directly on the output of an aggregation.
    """
    return (
        F.broadcast(table.rows) if is_broadcastable(table) else table.rows.hint("merge")
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` and broadcast it only if small, since its size grows with the fleet."""
    return broadcast_if_small(write_counted(lookup))


def has_small_groups(table: CountedTable, keys: Sequence[str]) -> bool:
    """Whether no value of `keys` has more rows than `spark.driftwing.blockRows`."""
    limit = get_setting(table.rows.sparkSession, "blockRows")
    if table.n_rows <= limit:
        return True
    return (
        summarise(table.rows, keys, _rows="count(1)")
        .where(f"_rows > {limit}")
        .isEmpty()
    )


def with_window_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over a window partitioned by `keys`. Groups must be small."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    return derive(
        rows, **{name: f"{expr} {over_clause}" for name, expr in aggregates.items()}
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, for groups of any size. Keys must be non-null.

    The input is materialized and counted. If every group fits in one task, this uses
    `with_window_aggregates`; otherwise it uses map-side aggregation and joins the results back.
    """
    table = write_counted(rows)
    if has_small_groups(table, keys):
        return with_window_aggregates(table.rows, keys, **aggregates)
    return table.rows.join(
        materialize_lookup(summarise(table.rows, keys, **aggregates)), list(keys)
    )
