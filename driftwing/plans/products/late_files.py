"""Incrementally merge late-arriving files into the stored clean table.

A late row can change a sensor's interpolated values anywhere between that sensor's previous and
next readings, which may be months away. A monthly summary identifies the affected partitions. Only
those are cleaned and rewritten; the other months supply their first and last values as boundary
points for interpolation.
"""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.times import year_month, seconds_between
from driftwing.operators.columns import (
    derive,
    get_existing_columns,
    project,
    stack,
    summarise,
)
from driftwing.operators.lookup import materialize_lookup
from driftwing.plans.products import cleaning
from driftwing.plans.products.cleaning import (
    CLEAN_PARTITION_COLUMNS,
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    TIME_FIRST_KEY,
)
from driftwing.sensors import INTERPOLATED, SERIES_KEYS
from driftwing.sinks.tables import (
    recover_pending_update,
    update_partitions,
    write_partitions,
)
from driftwing.sources.inputs import read_input
from driftwing.workspace import held, materialize, output_root

# Changes in interpolated depth within this tolerance (in metres) are not reported.
DEPTH_TOLERANCE = 1e-6

_CHANGE_KIND = f"""CASE
    WHEN was IS NULL THEN 'inserted'
    WHEN source_file != was.source_file OR row_no != was.row_no THEN 'replaced'
    WHEN coalesce(abs(imdepth - was.imdepth) > {DEPTH_TOLERANCE}, NOT imdepth <=> was.imdepth)
        THEN 'reinterpolated' END"""


def _summarise_months(
    stored_df: DataFrame, late_df: DataFrame, sensors: list[str]
) -> DataFrame:
    """Return the first (`head`) and last (`tail`) values per month and sensor.

    The `reached` column flags months that are affected by late rows.
    """
    columns = (*CLEAN_PARTITION_COLUMNS, "sample_time", *sensors)
    late_rows = derive(
        late_df, month=year_month("sample_time"), late_time="sample_time"
    )
    combined = project(late_rows, *columns, "late_time").union(
        project(stored_df, *columns, "NULL")
    )
    aggregations = {"first_late": "min(late_time)", "last_late": "max(late_time)"}
    for name in sensors:
        reading_time = f"if({name} IS NULL, NULL, sample_time)"
        for agg in ("min", "max"):
            value = f"double({agg}_by({name}, {reading_time}))"
            aggregations[f"{agg}_{name}"] = (
                f"struct({agg}({reading_time}) AS sample_time, {value} AS value)"
            )
    cases = {name: {"head": f"min_{name}", "tail": f"max_{name}"} for name in sensors}
    id_columns = (*CLEAN_PARTITION_COLUMNS, "first_late", "last_late")
    months = stack(
        summarise(combined, CLEAN_PARTITION_COLUMNS, **aggregations),
        id_columns,
        "sensor",
        cases,
    )

    def build_neighbour_check(offset_function: str, condition: str) -> str:
        """Build SQL that checks for late rows at or past the nearest non-empty month's boundary value."""
        flag = f"if(head.value IS NULL, NULL, coalesce({condition}, false))"
        window_spec = "PARTITION BY deployment, data_mode, sensor ORDER BY month"
        return f"coalesce({offset_function}({flag}) IGNORE NULLS OVER ({window_spec}), false)"

    affected_by_previous = build_neighbour_check("lag", "last_late >= tail.sample_time")
    affected_by_next = build_neighbour_check("lead", "first_late <= head.sample_time")
    flagged = derive(
        months,
        reached=f"first_late IS NOT NULL OR {affected_by_previous} OR {affected_by_next}",
    )
    return derive(
        flagged,
        reached=f"any(reached) OVER (PARTITION BY {', '.join(CLEAN_PARTITION_COLUMNS)})",
    )


def _boundary_rows(months: DataFrame, sensor_types: dict[str, str]) -> DataFrame:
    """Return the first and last values of unaffected months as rows with no source file."""
    boundaries = project(
        months.where("NOT reached"), *SERIES_KEYS, "sensor", "inline(array(head, tail))"
    )
    columns = {
        name: f"cast(max(if(sensor = '{name}', value, NULL)) AS {data_type})"
        for name, data_type in sensor_types.items()
    }
    return summarise(boundaries, ROW_KEY, **columns)


def _detect_changes(merged_df: DataFrame, overlapping_df: DataFrame) -> DataFrame:
    """Return the rows of `merged_df` that changed, labelled with their `change_kind`.

    Retained rows carry their previous depth in `stayed`, so only late rows need a join. They are
    joined to `overlapping_df`, the stored rows they may have replaced.
    """
    after = merged_df.select(*ROW_KEY, *PRECEDENCE_COLUMNS, "imdepth", "stayed")
    previous_state = (
        f"struct({', '.join(PRECEDENCE_COLUMNS)}, stayed.imdepth AS imdepth)"
    )
    retained = derive(after.where("stayed IS NOT NULL"), was=previous_state)
    before = project(overlapping_df, *ROW_KEY, was=previous_state)
    upserted = after.where("stayed IS NULL").join(before, list(TIME_FIRST_KEY), "left")
    changes = derive(retained.unionByName(upserted), change_kind=_CHANGE_KIND).where(
        "change_kind IS NOT NULL"
    )
    return project(changes, *ROW_KEY, "change_kind", *PRECEDENCE_COLUMNS, "imdepth")


def merge_late_rows(staged: DataFrame, path: str) -> DataFrame:
    """Upsert staged rows into the clean table at `path`, and return the rows that changed.

    The resulting table matches a full rebuild from all rows, so the merge is idempotent. Any
    interrupted merge is completed first.
    """
    with held(
        cleaning.other_sensors_to_array(cleaning.normalize_staged_rows(staged))
    ) as late_df:
        return _merge_materialized(late_df, path)


def _merge_materialized(late_df: DataFrame, path: str) -> DataFrame:
    """Implement `merge_late_rows` on rows that are already materialized, as each pass rereads them."""
    affected_series = materialize_lookup(late_df.select(*SERIES_KEYS).distinct())
    table = recover_pending_update(late_df.sparkSession, path)
    stored_df = table.join(affected_series, list(SERIES_KEYS), "left_semi")
    sensors = get_existing_columns(late_df, INTERPOLATED.values())
    months = materialize(_summarise_months(stored_df, late_df, sensors))
    affected_months = (
        months.where("reached")
        .select(*CLEAN_PARTITION_COLUMNS, "first_late", "last_late")
        .distinct()
    )
    affected_rows = derive(
        table.join(materialize_lookup(affected_months), list(CLEAN_PARTITION_COLUMNS)),
        stayed="struct(imdepth)",
    )
    stale_columns = (name for name in INTERPOLATED if name not in late_df.columns)
    existing_rows = affected_rows.drop(
        "month", "first_late", "last_late", *stale_columns
    )
    boundaries = _boundary_rows(
        months, {name: dict(late_df.dtypes)[name] for name in sensors}
    )
    rows = late_df.unionByName(existing_rows, allowMissingColumns=True)
    rows = rows.unionByName(boundaries, allowMissingColumns=True)
    rows_in_late_range = affected_rows.where(
        "sample_time BETWEEN first_late AND last_late"
    )
    with held(
        rows_in_late_range.select(*ROW_KEY, *PRECEDENCE_COLUMNS, "stayed")
    ) as overlapping_df:
        series = cleaning.clean_series(rows, in_order=True).where(
            "source_file IS NOT NULL"
        )
        with_month = derive(series, month=year_month("sample_time"))
        merged_df = update_partitions(
            with_month, path, CLEAN_PARTITION_COLUMNS, ["sample_time"], ["stayed"]
        )
        return materialize(_detect_changes(merged_df, overlapping_df))


def late_file_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    late_hours: float = 72,
) -> DataFrame:
    """Build the `clean` table from on-time rows, merge the late rows, and return the changes.

    Each changed row is `inserted`, `replaced`, or `reinterpolated` (a nearby depth arrived late).
    """
    path = f"{output_root(spark, out_dir)}/clean"
    staged = read_input(spark, data_dir, "sensor_rows")
    is_late = f"{seconds_between('sample_time', 'arrived_at')} > {late_hours * 3600}"
    on_time_df = cleaning.clean_series(staged.where(f"NOT {is_late}"), in_order=True)
    with_month = derive(on_time_df, month=year_month("sample_time"))
    write_partitions(
        with_month,
        path,
        CLEAN_PARTITION_COLUMNS,
        ["sample_time"],
        cleaning.distinct_series_keys(staged),
    )
    return merge_late_rows(staged.where(is_late), path)
