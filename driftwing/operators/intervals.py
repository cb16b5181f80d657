"""Range joins of points in time to the spans containing them, as equi-joins on hourly bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import derive
from driftwing.operators.lookup import broadcast_if_small
from driftwing.workspace import CountedTable, materialize, write_counted

# Spans longer than this are only assigned to the hourly bins that contain points.
SHORT_SPAN_HOURS = 48
HOURS_PER_PERIOD = 1024


def _epoch_hour(time_column: str) -> str:
    return f"({to_epoch_micros(time_column)} DIV 3600000000)"


def bin_spans_by_hour(
    spans: DataFrame, point_times: DataFrame, keys: Sequence[str], time_column: str
) -> CountedTable:
    """Explode each span into one row per hour from its `start_time` to its `end_time`.

    A span starting in 1970 because of an unset clock covers half a million hours, so long spans
    are joined, in six-week periods, to only the hours that contain points. `point_times` can be any
    DataFrame that includes the keys and times of all points, such as their source before expensive
    transformations.
    """
    start_hour = _epoch_hour("start_time")
    end_hour = _epoch_hour("end_time")
    spans = spans.where("start_time <= end_time")
    is_short = f"{end_hour} - {start_hour} <= {SHORT_SPAN_HOURS}"
    short_spans = derive(
        spans.where(is_short), _hour=f"explode(sequence({start_hour}, {end_hour}))"
    )

    point_hours = (
        derive(point_times, _hour=_epoch_hour(time_column))
        .select(*keys, "_hour")
        .distinct()
    )
    periods = f"sequence({start_hour} DIV {HOURS_PER_PERIOD}, {end_hour} DIV {HOURS_PER_PERIOD})"
    long_spans = (
        derive(spans.where(f"NOT ({is_short})"), _period=f"explode({periods})")
        .hint("merge")
        .join(
            derive(point_hours, _period=f"_hour DIV {HOURS_PER_PERIOD}"),
            [*keys, "_period"],
        )
        .where(f"_hour BETWEEN {start_hour} AND {end_hour}")
        .drop("_period")
    )
    return write_counted(short_spans.unionByName(long_spans))


def _filter_within_span(joined: DataFrame, time_column: str) -> DataFrame:
    return joined.where(
        f"{time_column} >= start_time AND {time_column} <= end_time"
    ).drop("_hour")


def join_hours(
    points: DataFrame, binned_spans: CountedTable, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each point to the spans from `bin_spans_by_hour` that contain it, bounds included."""
    joined = derive(points, _hour=_epoch_hour(time_column)).join(
        broadcast_if_small(binned_spans), ["_hour", *keys]
    )
    return _filter_within_span(joined, time_column)


def join_hours_by_partition(
    points: DataFrame,
    binned_spans: CountedTable,
    keys: Sequence[str],
    time_column: str,
    partition_column: str,
) -> DataFrame:
    """Join materialized points as in `join_hours`, with one task per id in `partition_column`.

    Spans are replicated to the partitions with points in their hours, so partitions stay intact.
    """
    binned_points = derive(points, _hour=_epoch_hour(time_column))
    join_keys = [*keys, "_hour"]
    partition_lookup = materialize(
        binned_points.select(*join_keys, partition_column).distinct()
    )
    [n_partitions] = partition_lookup.selectExpr(
        f"coalesce(max({partition_column}), 0) + 1"
    ).first()
    partitioned_spans = (
        binned_spans.rows.join(partition_lookup, join_keys)
        .repartitionById(n_partitions, partition_column)
        .hint("merge")
    )
    return _filter_within_span(
        binned_points.repartitionById(n_partitions, partition_column).join(
            partitioned_spans, [*join_keys, partition_column]
        ),
        time_column,
    )


def join_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Bin the spans and apply `join_hours`. Use this when `points` is cheap to read twice."""
    return join_hours(
        points, bin_spans_by_hour(spans, points, keys, time_column), keys, time_column
    )
