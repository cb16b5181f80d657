"""Convert raw backscatter and fluorescence counts to calibrated, despiked values."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions import scattering
from driftwing.functions.numeric import (
    finite_or_null,
    number,
    null_to_nan,
    scale_and_offset,
)
from driftwing.operators.columns import Step, derive, derive_once
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.percentiles import column_percentiles
from driftwing.operators.rolling import Filter
from driftwing.plans.science.filters import baseline_steps, despike
from driftwing.plans.science.outliers import fouling_mask, quartile_mask
from driftwing.plans.science.samples import select_sample_columns, read_samples

DARK_FRACTION = 0.95


@dataclass(frozen=True)
class OpticalSensor:
    """Factory calibration and QC settings for an optical sensor."""

    factory_dark: float
    scale: float
    deep_statistic: str
    spike_method: str
    dark_band: tuple[float, float]
    deep_multiplier: float = 1
    spike_window: int = 11
    dark_fraction: float = DARK_FRACTION

    def scaled(self, counts_col: str) -> str:
        """Return a SQL expression that converts raw counts to physical units."""
        return scale_and_offset(counts_col, self.factory_dark, self.scale)

    def fouling_mask(self, samples: DataFrame, column: str) -> Step:
        """Build a step that masks fouled profiles using this sensor's settings."""
        return fouling_mask(samples, column, self.deep_statistic, self.deep_multiplier)

    def dark_correction(self, samples: DataFrame, column: str) -> Step:
        """Build a step that subtracts the in-situ dark count using this sensor's settings."""
        return dark_correction(samples, {column: self.dark_band}, self.dark_fraction)

    def despiking(
        self, column: str, baseline_col: str
    ) -> dict[str, tuple[str, Filter]]:
        """Build the `baseline_steps` for `column` using this sensor's settings."""
        return baseline_steps(
            column, baseline_col, self.spike_window, self.spike_method
        )

    def despiked(
        self, samples: DataFrame, column: str, baseline_col: str, spike_col: str
    ) -> DataFrame:
        """Apply `despike` to `column` using this sensor's settings."""
        return despike(
            samples,
            column,
            self.spike_window,
            self.spike_method,
            baseline_col,
            spike_col,
        )


@dataclass(frozen=True)
class BackscatterSensor(OpticalSensor):
    """An `OpticalSensor` with a fixed scattering angle (degrees) and wavelength (nanometres)."""

    angle: float = 124
    wavelength: float = 700
    chi: float = 1.076
    iqr_multiplier: float = 2


BACKSCATTER = BackscatterSensor(49, 3.217e-5, "median", "minmax", dark_band=(200, 400))
FLUORESCENCE = OpticalSensor(53, 0.0121, "mean", "median", dark_band=(300, 400))


def dark_correction(
    samples: DataFrame,
    bands: Mapping[str, tuple[float, float]],
    fraction: float = DARK_FRACTION,
) -> Step:
    """Build a step that subtracts each column's in-situ dark count and adds it as `{column}_dark`.

    Sensors drift from their factory dark count, so it is re-estimated per deployment as a
    percentile of the values in a band of clear, deep water. Deployments with no samples in that
    band are left uncorrected.
    """
    in_band = {
        name: f"idepth BETWEEN {top} AND {bottom}"
        for name, (top, bottom) in bands.items()
    }
    values = {
        name: f"if({condition}, {name}, NULL)" for name, condition in in_band.items()
    }
    deep_samples = samples.where(" OR ".join(in_band.values()))
    dark_counts = materialize_lookup(
        column_percentiles(deep_samples, ["deployment"], values, {"dark": fraction})
    )
    corrections = {name: f"{name} - coalesce({name}_dark, 0)" for name in bands}
    return lambda df: derive(df.join(dark_counts, "deployment", "left"), **corrections)


def add_total_backscatter(
    samples: DataFrame,
    counts_col: str = "bb700_raw",
    temperature_col: str = "temperature",
    salinity_col: str = "salinity",
    sensor: BackscatterSensor = BACKSCATTER,
) -> DataFrame:
    """Add measured scattering `beta`, seawater scattering `beta_sw` and total backscatter `bback`.

    The sensor measures at a single angle. Particles and seawater have different phase functions,
    so their contributions are extrapolated to all backward angles separately.
    """
    in_model_range = (
        f"{temperature_col} BETWEEN -5 AND 50 AND {salinity_col} BETWEEN 0 AND 50"
    )
    df = derive(
        samples,
        beta=sensor.scaled(counts_col),
        _t=null_to_nan(f"if({in_model_range}, {temperature_col}, NULL)"),
        _s=null_to_nan(salinity_col),
    )
    df = derive(
        derive(df, _n=scattering.refractive_index("_s", "_t", sensor.wavelength)),
        _model=scattering.water_scattering(
            "_s", "_t", "_n", sensor.angle, sensor.wavelength
        ),
    )
    df = derive_once(df, beta_sw=finite_or_null("_model"))
    particle_term = f"{number(2 * math.pi * sensor.chi)} * (beta - beta_sw)"
    seawater_term = (
        f"{number(scattering.water_backscatter_ratio(sensor.angle))} * beta_sw"
    )
    return derive(df, bback=f"{particle_term} + {seawater_term}").drop(
        "_t", "_s", "_n", "_model"
    )


def backscatter_screen(
    samples: DataFrame, sensor: BackscatterSensor = BACKSCATTER
) -> Step:
    """Build a step adding `bb700_screened`: raw counts with outliers and fouled profiles masked."""
    aliases = {"bb700_screened": "bb700_raw"}
    mask_outliers = quartile_mask(
        derive(samples, **aliases), {"bb700_screened": sensor.iqr_multiplier}
    )
    mask_fouling = sensor.fouling_mask(
        mask_outliers(derive(samples, **aliases)), "bb700_screened"
    )
    return lambda df: mask_fouling(mask_outliers(derive(df, **aliases))).drop(
        "bad_profile"
    )


def calibrate_backscatter(
    screened: DataFrame,
    temperature_col: str,
    salinity_col: str,
    sensor: BackscatterSensor = BACKSCATTER,
) -> DataFrame:
    """Add dark-corrected total backscatter `bback` and its dark count `bback_dark`."""
    converted = add_total_backscatter(
        screened, "bb700_screened", temperature_col, salinity_col, sensor
    )
    return sensor.dark_correction(converted, "bback")(converted).drop("beta", "beta_sw")


def fluorescence_calibration(
    samples: DataFrame,
    sensor: OpticalSensor = FLUORESCENCE,
    counts_col: str = "flr_raw",
) -> Step:
    """Build a step that adds the `bad_profile` flag and `chlorophyll`.

    `chlorophyll` is the dark-corrected, scaled counts, and is null for flagged profiles.
    """
    mask_fouling = sensor.fouling_mask(derive(samples, _counts=counts_col), "_counts")
    subtract_dark = sensor.dark_correction(
        mask_fouling(derive(samples, _counts=counts_col)), "_counts"
    )
    # An in-situ dark count estimated from raw counts already includes the factory dark count.
    factory_expr = sensor.scaled("_counts")
    in_situ_expr = f"_counts * {number(sensor.scale)}"

    def calibrate(df: DataFrame) -> DataFrame:
        corrected = subtract_dark(mask_fouling(derive(df, _counts=counts_col)))
        scaled = derive(
            corrected,
            chlorophyll=f"if(_counts_dark IS NULL, {factory_expr}, {in_situ_expr})",
        )
        return scaled.drop("_counts", "_counts_dark")

    return calibrate


def total_backscatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert single-angle backscatter counts to total backscatter per metre."""
    converted = add_total_backscatter(read_samples(spark, data_dir))
    return select_sample_columns(converted, "beta", "beta_sw", "bback")


def dark_count_correction(
    spark: SparkSession, data_dir: str, *, fraction: float = DARK_FRACTION
) -> DataFrame:
    """Correct backscatter and fluorescence counts for drift using deep-water dark counts."""
    samples = derive(read_samples(spark, data_dir), bb700="bb700_raw", flr="flr_raw")
    bands = {"bb700": BACKSCATTER.dark_band, "flr": FLUORESCENCE.dark_band}
    corrected = dark_correction(samples, bands, fraction)(samples)
    aliased = derive(corrected, bb700_corrected="bb700", flr_corrected="flr")
    return select_sample_columns(
        aliased, "bb700_dark", "flr_dark", "bb700_corrected", "flr_corrected"
    )


def backscatter_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen, calibrate and despike backscatter, returning its baseline and particle spikes."""
    samples = read_samples(spark, data_dir)
    screened = backscatter_screen(samples)(samples)
    calibrated = calibrate_backscatter(screened, "temperature", "salinity")
    processed = derive(
        BACKSCATTER.despiked(calibrated, "bback", "bbp700", "bbp700_spikes"),
        masked="bb700_raw IS NOT NULL AND bb700_screened IS NULL",
        dark="bback_dark",
    )
    return select_sample_columns(processed, "masked", "dark", "bbp700", "bbp700_spikes")


def fluorescence_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen, calibrate and despike fluorescence, without applying the quenching correction."""
    samples = read_samples(spark, data_dir)
    calibrated = fluorescence_calibration(samples)(samples)
    cleaned = FLUORESCENCE.despiked(
        calibrated, "chlorophyll", "flr_clean", "flr_spikes"
    )
    return select_sample_columns(cleaned, "bad_profile", "flr_clean", "flr_spikes")
