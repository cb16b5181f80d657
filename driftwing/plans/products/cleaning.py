"""Clean staged rows: deduplicate by timestamp and interpolate depth and attitude."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.times import EPOCH, year_month
from driftwing.operators.columns import (
    derive,
    lower_case_names,
    null_non_finite,
    get_existing_columns,
    project,
    summarise,
)
from driftwing.operators.interpolate import interpolate
from driftwing.operators.lookup import broadcast_if_small
from driftwing.operators.ranking import keep_last
from driftwing.operators.series import AT, Series, by_time, split_into_blocks
from driftwing.sensors import INTERPOLATED, SENSOR_COLUMNS, SERIES_KEYS
from driftwing.session import run_concurrently, get_setting, sort_partition_count
from driftwing.sinks.datasets import sort_range_partitions
from driftwing.sinks.tables import (
    repartition_for_write,
    replace_partitions,
    write_report,
)
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root, write_counted

ROW_KEY = (*SERIES_KEYS, "sample_time")
# ROW_KEY reordered for grouping. With the timestamp first, sorts rarely need to compare strings.
TIME_FIRST_KEY = ("sample_time", *SERIES_KEYS)
# Tie-breakers for duplicate timestamps: keep the last row of the last file.
PRECEDENCE_COLUMNS = ("source_file", "row_no")

# Partition the clean table by month so a late-arriving file does not rewrite years of a series.
CLEAN_PARTITION_COLUMNS = (*SERIES_KEYS, "month")


def time_series(df: DataFrame) -> Series:
    """Return a `Series` spec keyed by deployment and mode and ordered by sample time."""
    return by_time(df, SERIES_KEYS, "sample_time")


def deduplicated_time_series(df: DataFrame) -> Series:
    """Return a `time_series` spec that keeps only the highest-precedence row per timestamp."""
    return replace(time_series(df), ties=PRECEDENCE_COLUMNS, last_only=True)


def normalize_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Lowercase column names, drop null or epoch timestamps, and set non-finite values to null.

    A glider that has not set its clock yet logs exactly the epoch.
    """
    return null_non_finite(lower_case_names(staged_df).where(f"sample_time != {EPOCH}"))


def other_sensors_to_array(df: DataFrame) -> DataFrame:
    """Convert the `other_sensors` map to an array of (lowercase `sensor`, finite `reading`).

    It cannot stay a map because lowercasing the names may produce duplicate keys within a row.
    """
    if not dict(df.dtypes).get("other_sensors", "").startswith("map"):
        return df
    finite = "filter(map_entries(other_sensors), entry -> abs(entry.value) < double('Infinity'))"
    entry_struct = "struct(lower(entry.key) AS sensor, entry.value AS reading)"
    return derive(df, other_sensors=f"transform({finite}, entry -> {entry_struct})")


def clean_rows(df: DataFrame) -> DataFrame:
    """Normalize and deduplicate staged rows, keeping one per deployment, mode and timestamp."""
    return other_sensors_to_array(
        keep_last(normalize_staged_rows(df), TIME_FIRST_KEY, PRECEDENCE_COLUMNS)
    )


def clean_series(
    df: DataFrame,
    variables: Iterable[str] = tuple(INTERPOLATED),
    in_order: bool = False,
    with_gaps: bool = False,
) -> DataFrame:
    """Return `clean_rows` plus the interpolated `variables`, shuffling the full rows only once.

    Flight and science values are logged at different times, so few rows have both. Variables that
    are already staged are kept, and those whose sensor column is missing are skipped. See `Series`
    for `in_order`. `with_gaps` adds a `gap` column with the seconds since the previous row.
    """
    normalized_df = normalize_staged_rows(df)
    targets = {
        name: INTERPOLATED[name]
        for name in variables
        if name not in normalized_df.columns
        and INTERPOLATED[name] in normalized_df.columns
    }
    if not targets and not with_gaps:
        return (
            repartition_for_write(clean_rows(df), *ROW_KEY)
            if in_order
            else clean_rows(df)
        )
    series_spec = replace(deduplicated_time_series(normalized_df), in_order=in_order)
    filled_df = interpolate(
        normalized_df, series_spec, targets, step="gap" if with_gaps else None
    )
    return other_sensors_to_array(
        derive(filled_df, gap="gap / 1e6") if with_gaps else filled_df
    )


def materialize_clean_series(
    df: DataFrame,
    variables: Iterable[str] = tuple(INTERPOLATED),
    with_gaps: bool = False,
) -> DataFrame:
    """Materialize `clean_series` in sorted range partitions so Parquet products avoid a re-sort."""
    return materialize(
        sort_range_partitions(clean_series(df, variables, True, with_gaps), *ROW_KEY)
    )


def distinct_series_keys(df: DataFrame) -> DataFrame:
    """Return the distinct deployment and mode pairs in `df`."""
    return df.select(*SERIES_KEYS).distinct()


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `sensor_rows` staging table and apply `clean_rows`."""
    return clean_rows(read_input(spark, data_dir, "sensor_rows"))


def write_clean_table(
    df: DataFrame, path: str, covered_df: DataFrame | None = None
) -> DataFrame:
    """Write clean rows partitioned by deployment, mode and month.

    Every series in `covered_df` is overwritten in full.
    """
    output_df = derive(df, month=year_month("sample_time"))
    return replace_partitions(
        output_df, path, CLEAN_PARTITION_COLUMNS, ["sample_time"], covered_df
    )


def count_removed(staged_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Count dropped epoch rows (`n_epoch`) and duplicates (`n_repeats`) per deployment and mode."""
    is_epoch = f"sample_time = {EPOCH}"
    deltas_df = project(
        staged_df, *SERIES_KEYS, epoch=is_epoch, n=f"if(NOT {is_epoch}, 1, 0)"
    )
    deltas_df = deltas_df.union(project(clean_df, *SERIES_KEYS, "false", "-1"))
    counts_df = summarise(
        deltas_df,
        SERIES_KEYS,
        n_epoch="count_if(epoch)",
        n_repeats="sum(n)",
        _own="max(n)",
    )
    return counts_df.where("_own >= 0").drop("_own")


def _coalesce_sorted(df: DataFrame, sensors: list[str]) -> DataFrame:
    """Coalesce duplicates with a single sort. All rows for a timestamp must fit in one task."""
    precedence = ", ".join(PRECEDENCE_COLUMNS)
    window_spec = f"PARTITION BY {', '.join(TIME_FIRST_KEY)} ORDER BY {precedence}"
    over_clause = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    has_source = " AND ".join(f"{name} IS NOT NULL" for name in PRECEDENCE_COLUMNS)
    merged_df = project(
        df,
        *ROW_KEY,
        _place=f"row_number() OVER ({window_spec})",
        _copies=f"count(1) {over_clause}",
        _sources=f"size(collect_set(if({has_source}, struct({precedence}), NULL)) {over_clause})",
        **{name: f"last({name}) IGNORE NULLS {over_clause}" for name in sensors},
    )
    n_sources_expr = "bigint(if(_copies = 1, 1, _sources)) AS n_sources"
    return project(
        merged_df.where("_place = _copies"), *ROW_KEY, n_sources_expr, *sensors
    )


def coalesce_duplicates(staged_df: DataFrame) -> DataFrame:
    """Merge rows that share a timestamp, taking the last non-null value of each sensor.

    The row count sets the number of partitions for a single shuffle. Skewed timestamps with too
    many rows for one task (e.g. from a stuck clock) use map-side partial aggregation instead.
    """
    spark = staged_df.sparkSession
    df = normalize_staged_rows(staged_df)
    sensors = get_existing_columns(df, SENSOR_COLUMNS)
    precedence = ", ".join(PRECEDENCE_COLUMNS)
    blocks = split_into_blocks(df, time_series(df), at=f"min({AT})")
    join_keys = [AT, *SERIES_KEYS]
    oversized_blocks_df = blocks.summary.where(
        f"_rows > {get_setting(spark, 'blockRows')}"
    )
    hot_keys = write_counted(project(oversized_blocks_df, f"at AS {AT}", *SERIES_KEYS))
    unskewed_df = (
        blocks.rows.join(broadcast_if_small(hot_keys), join_keys, "left_anti")
        if hot_keys.n_rows
        else df
    )
    n_partitions = sort_partition_count(spark, blocks.n_rows)
    merged_df = _coalesce_sorted(
        (
            unskewed_df.repartition(n_partitions, *TIME_FIRST_KEY)
            if n_partitions
            else unskewed_df
        ),
        sensors,
    )
    if not hot_keys.n_rows:
        return merged_df
    aggregated_df = summarise(
        blocks.rows.join(broadcast_if_small(hot_keys), join_keys, "left_semi"),
        ROW_KEY,
        n_sources=f"count(DISTINCT {precedence})",
        **{
            s: f"max_by({s}, if({s} IS NULL, NULL, struct({precedence})))"
            for s in sensors
        },
    )
    return merged_df.union(aggregated_df)


def clean_interpolate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the `clean` table that all products derive from, and return its depth and attitude.

    Rows with a null timestamp are quarantined, and the counts of removed rows are reported.
    """
    root = output_root(spark, out_dir)
    df = read_input(spark, data_dir, "sensor_rows")
    covered_df = distinct_series_keys(df)
    undated_df = df.where("sample_time IS NULL")
    clean_df, _ = run_concurrently(
        spark,
        lambda: write_clean_table(
            clean_series(df, in_order=True), f"{root}/clean", covered_df
        ),
        lambda: write_report(
            undated_df, root, "undated_rows", warn=True, covered=covered_df
        ),
    )
    write_report(count_removed(df, clean_df), root, "removed_rows", covered=covered_df)
    return project(
        clean_df,
        *ROW_KEY,
        *PRECEDENCE_COLUMNS,
        "idepth",
        "imdepth",
        "impitch",
        "imroll",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by outcome: null timestamp, epoch timestamp, retained or duplicate."""
    timestamp_counts_df = summarise(
        read_input(spark, data_dir, "sensor_rows"),
        TIME_FIRST_KEY,
        n="count(1)",
        several_files="min(source_file) != max(source_file)",
    )
    return summarise(
        timestamp_counts_df,
        SERIES_KEYS,
        n_rows="sum(n)",
        n_null_time="sum(if(sample_time IS NULL, n, 0))",
        n_epoch=f"sum(if(sample_time = {EPOCH}, n, 0))",
        n_clean=f"count_if(sample_time != {EPOCH})",
        n_repeats=f"sum(if(sample_time != {EPOCH}, n - 1, 0))",
        n_cross_file=f"count_if(sample_time != {EPOCH} AND several_files)",
    )


def dedupe_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce duplicate timestamps per sensor, keeping values that dropping rows would lose."""
    return coalesce_duplicates(read_input(spark, data_dir, "sensor_rows"))
