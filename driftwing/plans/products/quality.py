"""Coverage metrics and data quality checks for the clean series."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import number
from driftwing.functions.text import is_in
from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import (
    derive,
    get_existing_columns,
    project,
    stack,
    summarise,
)
from driftwing.operators.interpolate import interpolate
from driftwing.operators.series import by_time, with_previous
from driftwing.plans.fleet.catalog import one_per_sensor
from driftwing.plans.products.cleaning import (
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    normalize_staged_rows,
    deduplicated_time_series,
    read_clean,
)
from driftwing.plans.products.description import (
    TITLE,
    fill_attributes,
    measure_coverage,
)
from driftwing.sensors import DATA_MODES, SENSOR_COLUMNS, SERIES_KEYS
from driftwing.sinks.tables import write_table
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def _logged_coverage(staged: DataFrame) -> DataFrame:
    """Run `measure_coverage` on the logged positions and depths of each deployment and mode."""
    rows = normalize_staged_rows(staged)
    sample_micros = to_epoch_micros("sample_time")
    lagged = with_previous(
        rows, deduplicated_time_series(rows), sample_micros, "previous"
    )
    extent_columns = {"lat": "latitude", "lon": "longitude", "vertical": "depth"}
    clean_df = project(
        lagged,
        *ROW_KEY,
        *extent_columns.values(),
        gap=f"({sample_micros} - previous) / 1e6",
    )
    return measure_coverage(materialize(clean_df), SERIES_KEYS, extent_columns)


def find_out_of_range(clean_df: DataFrame, sensor_defs: DataFrame) -> DataFrame:
    """Return the sensor column readings that fall outside their defined valid range."""
    definitions = one_per_sensor(sensor_defs).select(
        "sensor", "valid_low", "valid_high"
    )
    valid_ranges = definitions.where(
        is_in("sensor", get_existing_columns(clean_df, SENSOR_COLUMNS))
    ).dropna()
    # Collects at most one row per sensor column. Literal bounds let the scan prune unbounded sensors.
    cases = {
        name: {
            "reading": f"double({name})",
            "valid_low": number(low),
            "valid_high": number(high),
        }
        for name, low, high in valid_ranges.collect()
    }
    null_case = {
        "": dict.fromkeys(("reading", "valid_low", "valid_high"), "double(NULL)")
    }
    readings = stack(clean_df, ROW_KEY, "sensor", cases or null_case)
    return readings.where("reading < valid_low OR reading > valid_high")


def sketch_quartiles(clean_df: DataFrame) -> DataFrame:
    """Compute counts and approximate quartiles per deployment, mode and non-empty sensor column."""
    sensors = get_existing_columns(clean_df, SENSOR_COLUMNS)
    sketches = {
        name: f"struct(count({name}) AS n,"
        f" percentile_approx(double({name}), array(0.25, 0.5, 0.75), {SKETCH_ACCURACY}) AS q)"
        for name in sensors
    }
    cases = {
        name: {
            "n_values": f"{name}.n",
            **{f"q{i + 1}": f"{name}.q[{i}]" for i in range(3)},
        }
        for name in sensors
    }
    quartiles = stack(
        summarise(clean_df, SERIES_KEYS, **sketches), SERIES_KEYS, "sensor", cases
    )
    return quartiles.where("n_values > 0")


def compare_modes(staged: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Compute the absolute error of each variable's real-time estimate at delayed-mode timestamps."""
    readings, precedence = (
        f"struct({', '.join(names)})" for names in (variables, PRECEDENCE_COLUMNS)
    )
    latest_by_mode = {
        m: f"max_by({readings}, if(data_mode = '{m}', {precedence}, NULL))"
        for m in DATA_MODES
    }
    mode_columns = {
        f"{mode}_{name}": f"{mode}.{name}" for mode in DATA_MODES for name in variables
    }
    key = ["sample_time", "deployment"]
    pivoted = summarise(normalize_staged_rows(staged), key, **latest_by_mode)
    samples = materialize(
        project(pivoted, *key, in_full="delayed IS NOT NULL", **mode_columns)
    )
    series = by_time(samples, ["deployment"], "sample_time")
    estimates = interpolate(
        samples, series, {name: name for name in mode_columns}
    ).where("in_full")
    errors = {name: {"error": f"abs(rt_{name} - delayed_{name})"} for name in variables}
    return summarise(
        stack(estimates, ["deployment"], "variable", errors).where("error IS NOT NULL"),
        ["deployment", "variable"],
        n_compared="count(1)",
        mean_error="avg(error)",
        max_error="max(error)",
    )


def coverage_attributes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute each product's spatial and temporal coverage, and write the populated `attributes`."""
    metrics = _logged_coverage(read_input(spark, data_dir, "sensor_rows"))
    configured_attributes = read_input(spark, data_dir, "deployments").select(
        "deployment", "global_attributes"
    )
    coverage = materialize(metrics.join(configured_attributes, "deployment", "left"))
    attributes = fill_attributes(coverage).select(*SERIES_KEYS, "global_attributes")
    write_table(attributes, f"{output_root(spark, out_dir)}/attributes")
    return project(
        coverage, *SERIES_KEYS, f"{TITLE} title", *metrics.columns[len(SERIES_KEYS) :]
    )


def valid_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings outside their sensor's valid range. They are not removed from the products."""
    return find_out_of_range(
        read_clean(spark, data_dir), read_input(spark, data_dir, "sensor_defs")
    )


def approx_outlier_bounds(
    spark: SparkSession, data_dir: str, *, multiplier: float = 1.5
) -> DataFrame:
    """Compute approximate quartiles and IQR outlier bounds for every sensor in a single pass."""
    quartiles = sketch_quartiles(read_clean(spark, data_dir))
    iqr_margin = f"{number(multiplier)} * (q3 - q1)"
    return derive(
        quartiles, low_limit=f"q1 - {iqr_margin}", high_limit=f"q3 + {iqr_margin}"
    )


def realtime_delayed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the depth and attitude error of real-time products against delayed-mode data."""
    return compare_modes(
        read_input(spark, data_dir, "sensor_rows"), ("depth", "m_pitch", "m_roll")
    )
