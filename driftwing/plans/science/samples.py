"""Archived profiles as per-deployment time series: numbering, gap filling, statistics, extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftwing.operators.columns import (
    derive,
    null_non_finite,
    project,
    stack,
    summarise,
)
from driftwing.operators.interpolate import interpolate
from driftwing.operators.lookup import broadcast_if_small
from driftwing.operators.percentiles import exact_percentiles
from driftwing.operators.ranking import top_n_per_group
from driftwing.operators.series import Series, by_time, number_rows, running_total
from driftwing.sinks.tables import repartition_for_write, replace_partitions
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root, write_counted

RAW_SAMPLES = "profile_samples"
CONTROLLED_SAMPLES = "science"

PROFILE_KEY = ["deployment", "profile_id"]
SAMPLE_KEY = [*PROFILE_KEY, "sample_time"]
DIVE = "profile_no / 2 + 0.5"

CTD_VARIABLES = ("salinity", "temperature", "pressure", "density")
OPTICAL_VARIABLES = ("bb700_raw", "flr_raw", "cdom", "par_raw")
SCIENCE_VARIABLES = ("idepth", *CTD_VARIABLES, *OPTICAL_VARIABLES, "oxy4_oxygen")


def read_samples(
    spark: SparkSession, data_dir: str, table: str = RAW_SAMPLES
) -> DataFrame:
    """Read the archived or quality-controlled samples, replacing non-finite values with null."""
    return null_non_finite(read_input(spark, data_dir, table))


def sample_series(samples: DataFrame) -> Series:
    """Define each deployment's time series; a turning-point sample appears once per profile."""
    return by_time(samples, ["deployment"], "sample_time", "profile_id")


def select_sample_columns(samples: DataFrame, *columns: str) -> DataFrame:
    """Select the sample key and the given columns, casting FLOAT to DOUBLE."""
    dtypes = dict(samples.dtypes)
    exprs = {
        name: f"double({name})" if dtypes[name] == "float" else name for name in columns
    }
    return project(samples, *SAMPLE_KEY, **exprs)


def distinct_profiles(samples: DataFrame) -> DataFrame:
    """Return the distinct profile keys in `samples`."""
    return samples.select(*PROFILE_KEY).distinct()


def fill_gaps(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in `columns` by linear interpolation in time, across profile boundaries."""
    return interpolate(
        samples, sample_series(samples), {name: name for name in columns}
    )


def profile_starts(samples: DataFrame) -> DataFrame:
    """Materialize one row per profile with its first sample's key and chronological `profile_no`."""
    starts = summarise(samples, PROFILE_KEY, sample_time="min(sample_time)")
    numbered = number_rows(
        starts, ["deployment"], ["sample_time", "profile_id"], "profile_no"
    )
    return materialize(numbered)


def number_dives(samples: DataFrame) -> DataFrame:
    """Add `profile_no`, the running count of profile starts, and `dive` (1, 1.5, 2 and so on).

    A dive spans two profiles: a descent and an ascent. Each profile's start is unioned into the
    series as a marker row, which avoids joining the starts to the samples.
    """
    starts = summarise(
        samples, PROFILE_KEY, sample_time="min(sample_time)", _is_sample="false"
    )
    with_markers = derive(samples, _is_sample="true").unionByName(
        starts, allowMissingColumns=True
    )
    series = by_time(
        with_markers, ["deployment"], "sample_time", "profile_id", "_is_sample"
    )
    numbered = running_total(
        with_markers, series, "NOT _is_sample", "profile_no"
    ).where("_is_sample")
    return derive(numbered, dive=DIVE).drop("_is_sample")


def dive_numbering(
    spark: SparkSession, data_dir: str, *, dive: float | None = None
) -> DataFrame:
    """Number each deployment's dives chronologically, optionally filtering to a single `dive`."""
    files = read_input(spark, data_dir, "profile_files").select(
        "profile_id", "profile_direction"
    )
    numbered = number_dives(read_samples(spark, data_dir).select(*SAMPLE_KEY))
    selected = numbered if dive is None else numbered.where(f"dive = {dive}")
    with_direction = selected.join(files, "profile_id", "left")
    return select_sample_columns(
        with_direction, "profile_no", "dive", "profile_direction"
    )


def science_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the CTD variables so that samples from other sensors also have CTD values."""
    return select_sample_columns(
        fill_gaps(read_samples(spark, data_dir), CTD_VARIABLES), *CTD_VARIABLES
    )


def variable_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles per variable, to help set limits and scales."""
    cases = {name: {"value": name} for name in SCIENCE_VARIABLES}
    readings = stack(read_samples(spark, data_dir), ["deployment"], "variable", cases)
    group_keys = ["deployment", "variable"]
    aggregates = {
        "n_values": "count(value)",
        "mean_value": "avg(value)",
        "std_value": "if(count(value) > 1, stddev_samp(value), NULL)",
        "min_value": "double(min(value))",
    }
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    stats = summarise(
        readings, group_keys, **aggregates, max_value="double(max(value))"
    ).join(
        exact_percentiles(readings, group_keys, "value", quartiles), group_keys, "left"
    )
    return project(stats, *group_keys, *aggregates, *quartiles, "max_value")


def profile_attribute_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge file attributes per deployment, dropping any attribute with conflicting values."""
    files = read_input(spark, data_dir, "profile_files")
    merged = summarise(
        project(files, "deployment", "explode(attrs) AS (attr_name, value)"),
        ["deployment", "attr_name"],
        attr_value="min(value)",
        n_files="count(value)",
        _agreed="min(value) = max(value)",
    )
    return merged.where("_agreed").drop("_agreed")


def profile_sample_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first: int = 204,
    last: int = 230,
) -> DataFrame:
    """Write a range of consecutive profiles from each deployment to a small `sample` table."""
    files = read_input(spark, data_dir, "profile_files")
    file_names = files.select("profile_id", "deployment", "file_name")
    ranked = top_n_per_group(
        file_names, ["deployment"], ["file_name", "profile_id"], last, "position"
    )
    selected = write_counted(ranked.where(f"position >= {first}"))
    archive = read_input(spark, data_dir, RAW_SAMPLES)
    samples = archive.join(
        broadcast_if_small(selected), "profile_id", "left_semi"
    ).select(archive.columns)
    path = f"{output_root(spark, out_dir)}/sample"
    repartitioned = repartition_for_write(samples, *SAMPLE_KEY)
    deployments = files.select("deployment").distinct()
    written = replace_partitions(
        repartitioned, path, ["deployment"], SAMPLE_KEY, deployments
    )
    sample_counts = summarise(written, ["profile_id"], n_samples="count(1)")
    return selected.rows.join(sample_counts, "profile_id", "left").fillna(
        0, "n_samples"
    )
