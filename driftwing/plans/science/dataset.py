"""Build the quality-controlled science datasets, with processing history for derived variables.

The pipelines never join two sample-level tables. Thresholds and QC flags are computed concurrently
as small lookup tables, then applied to the single table that passes through the rolling filters.
"""

from collections.abc import Callable
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwing.operators.columns import Step, derive, project
from driftwing.operators.interpolate import interpolate
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.percentiles import known_group_sizes
from driftwing.operators.rolling import rolling
from driftwing.operators.series import cut_once
from driftwing.plans.science import calibration, optics, physics, quenching
from driftwing.plans.science.samples import (
    CONTROLLED_SAMPLES,
    DIVE,
    PROFILE_KEY,
    SAMPLE_KEY,
    sample_series,
    fill_gaps,
    profile_starts,
    read_samples,
)
from driftwing.plans.science.settings import (
    SettingsOverrides,
    ScienceSettings,
    science_settings,
)
from driftwing.session import run_concurrently
from driftwing.sinks.tables import (
    repartition_for_write,
    replace_partitions,
    write_report,
)
from driftwing.sources.inputs import read_input
from driftwing.sources.tables import table_path
from driftwing.workspace import held, materialize, output_root, scratch_scope

_GAP_FILL_DESCRIPTION = "gaps filled linearly in time"
DERIVED_VARIABLES = (
    "dive",
    "temp_qc",
    "salt_qc",
    "dens0",
    "flr_qc",
    "bbp700",
    "bbp700_spikes",
)
# Differences in cleaned salinity below this tolerance are only rounding error.
MIN_SALINITY_SPREAD = 1e-9


def _describe(steps: str, parameters: object, **extra: float) -> str:
    settings = (
        f"{name}={value}" for name, value in {**asdict(parameters), **extra}.items()
    )
    return f"{steps} ({', '.join(settings)})"


def processing_history(settings: ScienceSettings) -> dict[str, str]:
    """Describe how each of the `DERIVED_VARIABLES` is computed, for use as column metadata."""
    steps = (
        "quartile limits; outlying profiles masked; despiking; Savitzky-Golay smoothing"
    )
    limits = {
        name: getattr(settings, name)
        for name in ("profile_multiplier", "profile_fraction")
    }
    temperature, salinity = (
        _describe(f"{_GAP_FILL_DESCRIPTION}; {steps}", parameters, **limits)
        for parameters in (settings.temperature, settings.salinity)
    )
    backscatter = _describe(
        "quartile limits; fouled profiles masked; total backscatter with temp_qc and salt_qc;"
        " in-situ dark count; despiking",
        settings.backscatter,
    )
    fluorescence = _describe(
        "fouled profiles masked; factory and in-situ dark counts; scaling; despiking",
        settings.fluorescence,
    )
    return {
        "dive": "profile_id: profiles counted along time, two to a dive",
        "temp_qc": f"temperature: {temperature}; {_GAP_FILL_DESCRIPTION}",
        "salt_qc": f"salinity: {salinity}",
        "dens0": "salt_qc, temp_qc and filled pressure: EOS-80 potential density at 0 dbar",
        "flr_qc": f"fluorescence: {fluorescence}; the baseline",
        "bbp700": f"bb700_raw: {backscatter}; the baseline",
        "bbp700_spikes": f"bb700_raw: {backscatter}; the spikes",
    }


def _smooth_ctd(samples: DataFrame, settings: ScienceSettings) -> DataFrame:
    aliases = {"temp_qc": "temperature", "salt_qc": "salinity", "_pressure": "pressure"}
    column_settings = {"temp_qc": settings.temperature, "salt_qc": settings.salinity}
    limits = (settings.profile_multiplier, settings.profile_fraction)
    with held(fill_gaps(derive(samples, **aliases), list(aliases))) as filled:
        return materialize(physics.clean_physics(filled, column_settings, *limits))


def clean_ctd(
    samples: DataFrame, settings: ScienceSettings, *step_factories: Callable[[], Step]
) -> DataFrame:
    """Add `dive`, `temp_qc`, `salt_qc` and `dens0` to the samples and materialize the result.

    `step_factories` run concurrently with CTD smoothing, and the steps they return are applied
    before materializing.
    """
    smoothed, starts, *steps = run_concurrently(
        samples.sparkSession,
        lambda: _smooth_ctd(samples, settings),
        lambda: profile_starts(samples),
        *step_factories,
    )
    # Union the profile starts to avoid a join: each sorts just before its profile's first sample.
    combined = derive(smoothed, _is_sample="true").unionByName(
        derive(starts, _is_sample="false"), allowMissingColumns=True
    )
    series = replace(sample_series(samples), ties=("profile_id", "_is_sample"))
    interpolated = interpolate(
        combined, series, {"temp_qc": "temp_qc"}, carried=["profile_no"]
    )
    interpolated = interpolated.where("_is_sample").drop("_is_sample")
    with_density = physics.add_potential_density(
        interpolated, "salt_qc", "temp_qc", "_pressure"
    )
    cleaned = derive(with_density, dive=DIVE).drop("_pressure", "profile_no", "theta")
    return materialize(reduce(DataFrame.transform, steps, cleaned))


def despike_and_sort(samples: DataFrame, steps: dict) -> DataFrame:
    """Apply the `rolling` steps as a pipeline's final shuffle, leaving rows sorted for writing."""
    return rolling(samples, replace(sample_series(samples), in_order=True), steps)


def quality_control(
    samples: DataFrame, settings: ScienceSettings = ScienceSettings()
) -> DataFrame:
    """Return the samples with all `DERIVED_VARIABLES`, partitioned by deployment and time."""
    backscatter = settings.backscatter
    fluorescence = settings.fluorescence
    steps = fluorescence.despiking("chlorophyll", "flr_qc")
    steps |= backscatter.despiking("bback", "bbp700")
    with known_group_sizes(samples, PROFILE_KEY), cut_once():
        cleaned = clean_ctd(
            samples,
            settings,
            lambda: optics.backscatter_screen(samples, backscatter),
            lambda: optics.fluorescence_calibration(samples, fluorescence),
        )
        calibrated = optics.calibrate_backscatter(
            cleaned, "temp_qc", "salt_qc", backscatter
        )
        despiked = derive(
            despike_and_sort(calibrated, steps), bbp700_spikes="bback - bbp700"
        )
    return despiked.select(*samples.columns, *DERIVED_VARIABLES)


def write_samples(
    samples: DataFrame,
    root: str,
    table_name: str,
    settings: ScienceSettings,
    deployments: DataFrame | None = None,
) -> DataFrame:
    """Write range-partitioned samples with history metadata, partitioned by deployment."""
    history = processing_history(settings)
    columns = (
        (
            F.col(name).alias(name, metadata={"history": history[name]})
            if name in history
            else name
        )
        for name in samples.columns
    )
    path = table_path(root, table_name)
    sort_cols = ["sample_time", "profile_id"]
    return replace_partitions(
        samples.select(*columns), path, ["deployment"], sort_cols, deployments
    )


def science_qc_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: SettingsOverrides = None,
) -> DataFrame:
    """Run the full QC pipeline, write the `science` table and return the derived variables.

    The gridding, oxygen and mixed-layer jobs can read that table from `out_dir`. `settings`
    overrides thresholds, window sizes and factory constants, e.g. `salinity.iqr_multiplier=3`.
    """
    root = output_root(spark, out_dir)
    settings = science_settings(settings)
    samples = read_samples(spark, data_dir)
    deployments = samples.select("deployment").distinct()
    with scratch_scope(spark):
        dataset = quality_control(samples, settings)
        stored = write_samples(dataset, root, CONTROLLED_SAMPLES, settings, deployments)
    return project(stored, *SAMPLE_KEY, *DERIVED_VARIABLES)


def _fit_to_bottles(
    samples: DataFrame, bottles: DataFrame, root: str, epsilon: float
) -> DataFrame:
    """Fit and save salinity calibrations, and report invalid input.

    Returns `n_pairs` and the fit coefficients for each deployment.
    """
    matches = calibration.match_bottles(bottles, samples, "depth", "salt_qc")
    fits = calibration.fit_calibrations(matches, "depth", epsilon, MIN_SALINITY_SPREAD)
    invalid_bottles = calibration.validate_bottles(bottles, "depth").where(
        "reason IS NOT NULL"
    )
    write_report(invalid_bottles, root, "unusable_bottles", warn=True)
    return calibration.save_calibrations(
        fits, samples.select("deployment").distinct(), root
    )


def science_calibrated_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: SettingsOverrides = None,
    epsilon: float = 1.5,
    layer_threshold: float = 0.03,
    night: str = "following",
    delay_hours: float = 2,
    lit_metres: int = quenching.LIT_METRES,
) -> DataFrame:
    """Clean and calibrate the samples, and write the `calibrated_science` table.

    Cleaned salinity is calibrated against bottle samples to give `salinity_qc`. Mixed layer depth
    and oxygen saturation are derived from cleaned values, and despiked fluorescence is corrected
    for quenching. The fit coefficients are saved to `calibrations`.
    """
    root = output_root(spark, out_dir)
    settings = science_settings(settings)
    samples = read_samples(spark, data_dir)
    bottles = read_input(spark, data_dir, "bottle_samples")
    sensors = (settings.fluorescence, settings.backscatter)
    deployments = samples.select("deployment").distinct()
    with scratch_scope(spark), known_group_sizes(samples, PROFILE_KEY), cut_once():
        cleaned = clean_ctd(
            samples,
            settings,
            lambda: optics.fluorescence_calibration(samples, sensors[0]),
        )
        corrected, fits, layers = run_concurrently(
            spark,
            lambda: quenching.despike_and_correct(
                cleaned, night, delay_hours, lit_metres, *sensors
            ),
            lambda: _fit_to_bottles(cleaned, bottles, root, epsilon),
            lambda: materialize_lookup(
                physics.mixed_layers(cleaned, layer_threshold).drop("ref_depth")
            ),
        )
        enriched = physics.add_oxygen(corrected, "salt_qc", "temp_qc").join(
            layers, PROFILE_KEY
        )
        derived_cols = (
            "temp_qc",
            "salt_qc",
            "dens0",
            "mld",
            "o2_percent",
            "aou_ml_l",
            "flr_corrected",
        )
        derived_cols += ("n_pairs", "slope", "intercept", "sigma", "salinity_qc")
        dataset = calibration.apply_calibrations(enriched, fits, "salt_qc")
        repartitioned = repartition_for_write(
            dataset.select(*samples.columns, "dive", *derived_cols),
            "deployment",
            "sample_time",
        )
        stored = write_samples(
            repartitioned, root, "calibrated_science", settings, deployments
        )
    return project(stored, *SAMPLE_KEY, *derived_cols)
