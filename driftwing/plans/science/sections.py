"""Build quality-controlled, gridded sections from the profile product."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import number
from driftwing.functions.times import to_epoch_micros, parse_timestamp_strict
from driftwing.operators.columns import derive, null_non_finite, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.percentiles import known_group_sizes
from driftwing.plans.products.description import MEASURED, measure_coverage
from driftwing.plans.products.profiles import staged_to_profiles
from driftwing.plans.science.dataset import clean_ctd, despike_and_sort, write_samples
from driftwing.plans.science.gridding import bin_sizes, grid_by_sampling
from driftwing.plans.science.optics import OpticalSensor, fluorescence_calibration
from driftwing.plans.science.samples import CONTROLLED_SAMPLES, PROFILE_KEY, RAW_SAMPLES
from driftwing.plans.science.settings import (
    SettingsOverrides,
    ScienceSettings,
    science_settings,
)
from driftwing.session import run_concurrently
from driftwing.sinks.tables import replace_partitions
from driftwing.sources.tables import table_path
from driftwing.workspace import output_root, scratch_scope

SECTION_VARIABLES = ("temp_qc", "salt_qc", "dens0", "flr_qc", "cdom")
_PASSTHROUGH_COLUMNS = (
    "lat",
    "lon",
    "pressure",
    "temperature",
    "salinity",
    "density",
    "cdom",
    "oxy4_oxygen",
)


def _to_raw_counts(column: str, sensor: OpticalSensor) -> str:
    return f"{column} / {number(sensor.scale)} + {number(sensor.factory_dark)}"


def to_profile_samples(
    profiles: DataFrame, settings: ScienceSettings = ScienceSettings()
) -> DataFrame:
    """Convert one mode of the profile product to the `profile_samples` schema for science jobs.

    `profile_id` packs a deployment hash into the high bits and the profile name's timestamp, in
    seconds, into the low bits, so it is deterministic and increases with the name. The product's
    optical values are already scaled, so they are converted back to the raw counts the jobs expect.
    """
    required_columns = (*_PASSTHROUGH_COLUMNS, "idepth", "chlorophyll_a", "beta700")
    null_defaults = {
        name: "float(NULL)" for name in required_columns if name not in profiles.columns
    }
    with_stamp = derive(
        profiles, **null_defaults, _stamp="split_part(profile_name, '_', -2)"
    )
    with_time = derive(
        with_stamp, profile_time=parse_timestamp_strict("_stamp", "yyyyMMddTHHmmss")
    )
    offset_seconds = f"{to_epoch_micros('profile_time')} DIV 1000000 + {2**36}"
    return project(
        with_time,
        "deployment",
        f"shiftleft(pmod(xxhash64(deployment), {2**24}), 39) + {offset_seconds} AS profile_id",
        *("time AS sample_time", "profile_name", "profile_time", "profile_direction"),
        *_PASSTHROUGH_COLUMNS,
        "chlorophyll_a",
        idepth="round(idepth, 6)",
        flr_raw=_to_raw_counts("chlorophyll_a", settings.fluorescence),
        bb700_raw=_to_raw_counts("beta700", settings.backscatter),
        par_raw="float(NULL)",
    )


def to_profile_files(samples: DataFrame) -> DataFrame:
    """Build `profile_files` from `to_profile_samples` output, with coverage as attributes."""
    keys = (
        "profile_id",
        "deployment",
        "file_name",
        "profile_time",
        "profile_direction",
    )
    coordinates = {"lat": "lat", "lon": "lon", "vertical": "idepth"}
    coverage = measure_coverage(
        derive(samples, file_name="profile_name"), keys, coordinates
    )
    return project(
        coverage, *keys, attrs=f"map_filter({MEASURED}, (name, x) -> x IS NOT NULL)"
    )


def _write_science_table(
    samples: DataFrame, settings: ScienceSettings, root: str, deployments: DataFrame
) -> DataFrame:
    """Write the `science` table. Chlorophyll is already scaled, so no factory constants apply."""
    sensor = replace(settings.fluorescence, factory_dark=0, scale=1)
    cleaned = clean_ctd(
        samples,
        settings,
        lambda: fluorescence_calibration(samples, sensor, "chlorophyll_a"),
    )
    despiked = despike_and_sort(cleaned, sensor.despiking("chlorophyll", "flr_qc"))
    effective_settings = replace(settings, fluorescence=sensor)
    return write_samples(
        despiked.drop("chlorophyll"),
        root,
        CONTROLLED_SAMPLES,
        effective_settings,
        deployments,
    )


def profiles_to_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: SettingsOverrides = None,
) -> DataFrame:
    """Write and clean the delayed-mode profiles, and return `sections` gridded by profile and depth.

    Also writes the `profile_samples`, `profile_files` and `science` tables to `out_dir`, so it can
    be used as the `data_dir` of any other science job.
    """
    root, settings = output_root(spark, out_dir), science_settings(settings)
    store = staged_to_profiles(spark, data_dir, root, "delayed")
    deployments = materialize_lookup(store.covered.select("deployment"))

    def write_table(df: DataFrame, table: str, *sort_columns: str) -> DataFrame:
        return replace_partitions(
            df, table_path(root, table), ["deployment"], sort_columns, deployments
        )

    def rebalance_and_write(df: DataFrame, table: str, *sort_columns: str) -> DataFrame:
        return write_table(df.hint("rebalance", "deployment"), table, *sort_columns)

    # Each product file holds a single deployment, so there is no need to rebalance by deployment.
    archive = to_profile_samples(store.own(store.table("profiles")), settings)
    samples = null_non_finite(write_table(archive, RAW_SAMPLES, "sample_time"))
    with scratch_scope(spark), known_group_sizes(samples, PROFILE_KEY):
        cleaned, sizes, _ = run_concurrently(
            spark,
            lambda: _write_science_table(samples, settings, root, deployments),
            lambda: materialize_lookup(bin_sizes(samples)),
            lambda: rebalance_and_write(
                to_profile_files(samples), "profile_files", "profile_id"
            ),
        )
        dives = materialize_lookup(
            summarise(cleaned, [*PROFILE_KEY, "profile_name"], dive="min(dive)")
        )
        grid = grid_by_sampling(cleaned, SECTION_VARIABLES, sizes).join(
            dives, PROFILE_KEY
        )
        cell_columns = (
            "deployment",
            "profile_name",
            "dive",
            "bin_top",
            "bin_bottom",
            "n_samples",
        )
        return rebalance_and_write(
            grid.select(*cell_columns, *SECTION_VARIABLES),
            "sections",
            "profile_name",
            "bin_top",
        )
