"""Process photosynthetically available radiation (PAR) and estimate its attenuation with depth."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import finite_or_null, number
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.percentiles import exact_percentiles
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    select_sample_columns,
    read_samples,
)


@dataclass(frozen=True)
class LightSensor:
    """Factory calibration and QC settings for the PAR sensor."""

    offset_volts: float = 0.0108
    volts_per_unit: float = 6.202e-4
    # Readings from this minute of the UTC day until midnight are used for the dark count.
    night_from_minute: int = 23 * 60 + 1
    # Depth range for the decay fit. Waves and hull shading make shallower readings unreliable.
    surface_metres: float = 5
    curve_metres: float = 80


LIGHT_SENSOR = LightSensor()


def subtract_dark_count(
    samples: DataFrame, sensor: LightSensor = LIGHT_SENSOR
) -> DataFrame:
    """Add `par_scaled`, the deployment's `dark` count, and their difference `par_dark`.

    The dark count is the median of the late-night readings at or below their 90th percentile.
    Scaling is linear, so the percentiles are computed on the raw voltages.
    """

    def scale_volts(volts: str) -> str:
        return f"({volts} - {number(sensor.offset_volts)}) / {number(sensor.volts_per_unit)}"

    minute_of_day = "hour(sample_time) * 60 + minute(sample_time)"
    night_samples = samples.where(f"{minute_of_day} >= {sensor.night_from_minute}")
    upper_bounds = materialize_lookup(
        exact_percentiles(night_samples, ["deployment"], "par_raw", {"ceiling": 0.9})
    )
    trimmed = night_samples.join(upper_bounds, "deployment").where("par_raw <= ceiling")
    medians = exact_percentiles(trimmed, ["deployment"], "par_raw", {"volts": 0.5})
    dark_counts = materialize_lookup(
        project(medians, "deployment", dark=scale_volts("volts"))
    )
    scaled = derive(
        samples.join(dark_counts, "deployment", "left"),
        par_scaled=scale_volts("par_raw"),
    )
    return derive(scaled, par_dark="par_scaled - coalesce(dark, 0)")


def fit_decay_curves(samples: DataFrame, par_col: str, condition: str) -> DataFrame:
    """Regress ln(`par_col`) on depth per profile, over the `n_used` samples matching `condition`.

    `slope` and `intercept` are null with fewer than three distinct depths.
    """
    return summarise(
        project(
            samples,
            *PROFILE_KEY,
            z=f"if({condition}, double(idepth), NULL)",
            y=f"ln({par_col})",
        ),
        PROFILE_KEY,
        n_used="count(z)",
        slope="if(count(DISTINCT z) >= 3, regr_slope(y, z), NULL)",
        intercept="if(count(DISTINCT z) >= 3, regr_intercept(y, z), NULL)",
    )


def process_light(samples: DataFrame, sensor: LightSensor = LIGHT_SENSOR) -> DataFrame:
    """Add `par_qc`, which is never null or negative.

    Near-surface values are extrapolated from the profile's decay curve and flagged as `refilled`.
    """
    corrected = subtract_dark_count(samples, sensor)
    fit_condition = f"idepth BETWEEN {sensor.surface_metres} AND {sensor.curve_metres} AND par_dark > 1e-6"
    curves = materialize_lookup(
        fit_decay_curves(corrected, "par_dark", fit_condition).where(
            "slope IS NOT NULL"
        )
    )
    at_surface = f"idepth < {sensor.surface_metres}"
    extrapolated = derive(
        corrected.join(curves, PROFILE_KEY, "left"),
        par_qc=f"if({at_surface}, exp(intercept + slope * idepth), par_dark)",
        refilled=f"coalesce({at_surface} AND slope IS NOT NULL, false)",
    ).drop("n_used", "slope", "intercept")
    return derive(extrapolated, par_qc=f"greatest({finite_or_null('par_qc')}, 0D)")


def par_dark_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sensor voltage to PAR and subtract the dark count."""
    corrected = subtract_dark_count(read_samples(spark, data_dir))
    return select_sample_columns(corrected, "par_scaled", "dark", "par_dark")


def par_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality-controlled PAR, extrapolating each profile's decay curve to the surface."""
    return select_sample_columns(
        process_light(read_samples(spark, data_dir)), "par_qc", "refilled"
    )


def photic_depth(
    spark: SparkSession, data_dir: str, *, percent: float = 1
) -> DataFrame:
    """Compute each profile's attenuation coefficient `kd` and euphotic depth.

    The euphotic depth is where PAR falls to `percent` percent of its surface value.
    """
    fit_condition = f"idepth BETWEEN 0 AND {LIGHT_SENSOR.curve_metres} AND par_qc >= 1"
    return project(
        fit_decay_curves(
            process_light(read_samples(spark, data_dir)), "par_qc", fit_condition
        ),
        *PROFILE_KEY,
        n_lit="n_used",
        kd="-slope",
        surface_par="exp(intercept)",
        euphotic_depth=f"if(-slope > 1e-6, ln({number(100 / percent)}) / -slope, NULL)",
    )
