"""Clean temperature and salinity, and derive density, mixed-layer depth and oxygen variables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions import seawater
from driftwing.functions.numeric import finite_or_null, number, null_to_nan
from driftwing.operators import rolling
from driftwing.operators.columns import derive, derive_once, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.series import by_range
from driftwing.plans.science.filters import baseline_steps
from driftwing.plans.science.outliers import mask_by_quartiles, mask_horizontal_outliers
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    RAW_SAMPLES,
    sample_series,
    select_sample_columns,
    read_samples,
)


@dataclass(frozen=True)
class PhysicsCleaning:
    """Per-variable cleaning settings for `clean_physics`."""

    iqr_multiplier: float
    depth_threshold: float
    spike_window: int = 5
    spike_method: str = "median"
    smoothing_window: int = 11
    smoothing_degree: int = 2


PHYSICS_CLEANING = {
    "temp_qc": PhysicsCleaning(1.5, 0),
    "salt_qc": PhysicsCleaning(2.5, 400),
}
PROFILE_MULTIPLIER, PROFILE_FRACTION = 3, 0.2

# Coefficients for the middle Runge-Kutta-Gill stages of the UNESCO potential temperature algorithm:
# the temperature update weight, then the slope and carry weights that update the carried term.
_GILL_STAGES = (
    (0.29289322, 0.58578644, 0.121320344),
    (1.707106781, 3.414213562, -4.121320344),
)


def clean_physics(
    samples: DataFrame,
    column_configs: Mapping[str, PhysicsCleaning],
    multiplier: float = PROFILE_MULTIPLIER,
    fraction: float = PROFILE_FRACTION,
) -> DataFrame:
    """Mask IQR outliers and outlier profiles, then despike and smooth, overwriting each column.

    `multiplier` and `fraction` are passed to `horizontal_outliers`. Masked values stay null.
    """
    iqr_multipliers = {
        name: config.iqr_multiplier for name, config in column_configs.items()
    }
    thresholds = {
        name: config.depth_threshold for name, config in column_configs.items()
    }
    iqr_masked = mask_by_quartiles(samples, iqr_multipliers)
    masked = mask_horizontal_outliers(iqr_masked, thresholds, multiplier, fraction)
    steps = {}
    for name, config in column_configs.items():
        smoothing = rolling.savitzky_golay(
            config.smoothing_window, config.smoothing_degree
        )
        steps |= baseline_steps(
            name, f"_despiked_{name}", config.spike_window, config.spike_method
        )
        steps[f"_smoothed_{name}"] = (f"_despiked_{name}", smoothing)
    smoothed = rolling.rolling(masked, sample_series(masked), steps)
    return derive(
        smoothed, **{name: f"_smoothed_{name}" for name in column_configs}
    ).drop(*steps)


def add_potential_density(
    samples: DataFrame,
    salinity: str = "salinity",
    temperature: str = "temperature",
    pressure: str = "pressure",
) -> DataFrame:
    """Add potential temperature `theta` and potential density `dens0`, referenced to the surface."""

    def temperature_delta(pressure_fraction: float) -> str:
        """Return SQL for the full adiabatic change, using the lapse rate at `pressure_fraction`."""
        return f"-_p * {seawater.lapse_rate('_s', '_t', f'_p * {number(pressure_fraction)}')}"

    inputs = {"_s": salinity, "_t": temperature, "_p": pressure}
    df = derive_once(
        samples, **{name: null_to_nan(column) for name, column in inputs.items()}
    )
    df = derive(derive(df, _carried=temperature_delta(1)), _t="_t + _carried / 2")
    for update_weight, slope_weight, carry_weight in _GILL_STAGES:
        df = derive(
            derive(df, _slope=temperature_delta(0.5)),
            _t=f"_t + {number(update_weight)} * (_slope - _carried)",
            _carried=f"{number(slope_weight)} * _slope + {number(carry_weight)} * _carried",
        )
    df = derive(df, _t=f"_t + ({temperature_delta(0)} - 2 * _carried) / 6")
    df = derive(df, _rho=seawater.surface_density("_s", "_t"))
    df = derive_once(
        df,
        theta=f"if({finite_or_null('_rho')} IS NULL, NULL, _t)",
        dens0=finite_or_null("_rho"),
    )
    return df.select(*samples.columns, "theta", "dens0")


def mixed_layers(
    samples: DataFrame, threshold: float = 0.03, reference_depth: float = 10
) -> DataFrame:
    """Compute mixed-layer depth `mld` per profile by the threshold method (de Boyer Montegut 2004).

    `mld` is the shallowest depth below `ref_depth` at which `dens0` differs from its value there
    by more than `threshold`. `ref_depth` is the depth of the sample nearest `reference_depth`, which
    lies below the diurnal warming layer. A missing `dens0` column is computed from the raw values.
    """
    if "dens0" not in samples.columns:
        samples = add_potential_density(samples)
    with_depth = derive(samples, z="if(dens0 IS NULL, NULL, double(idepth))")
    candidate = f"struct(abs(z - {number(reference_depth)}), sample_time, z, dens0)"
    closest = summarise(
        with_depth, PROFILE_KEY, _best=f"min(if(z IS NULL, NULL, {candidate}))"
    )
    references = project(
        closest, *PROFILE_KEY, ref_depth="_best.z", _anchor="_best.dens0"
    )
    return summarise(
        with_depth.join(materialize_lookup(references), PROFILE_KEY),
        [*PROFILE_KEY, "ref_depth"],
        mld=f"min(if(z > ref_depth AND abs(dens0 - _anchor) > {number(threshold)}, z, NULL))",
    )


def add_oxygen(
    samples: DataFrame, salinity: str = "salinity", temperature: str = "temperature"
) -> DataFrame:
    """Add oxygen in mL/L, its `solubility`, percent saturation and apparent utilisation."""
    scaled = derive(samples, _scaled=seawater.oxygen_temperature(temperature))
    with_solubility = derive(
        scaled, solubility=seawater.oxygen_solubility(salinity, "_scaled")
    )
    converted = derive(
        with_solubility,
        o2_ml_l=f"oxy4_oxygen / {number(seawater.OXYGEN_MICROMOLES_PER_ML)}",
        solubility=finite_or_null("solubility"),
    )
    return derive(
        converted,
        o2_percent=finite_or_null("try_divide(100 * o2_ml_l, solubility)"),
        aou_ml_l="solubility - o2_ml_l",
    ).drop("_scaled")


def physics_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all cleaning steps on temperature and salinity to produce `temp_qc` and `salt_qc`."""
    samples = derive(
        read_samples(spark, data_dir), temp_qc="temperature", salt_qc="salinity"
    )
    return select_sample_columns(
        clean_physics(samples, PHYSICS_CLEANING), *PHYSICS_CLEANING
    )


def potential_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential temperature and density, which are comparable across depths."""
    return select_sample_columns(
        add_potential_density(read_samples(spark, data_dir)), "theta", "dens0"
    )


def density_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profile's archived density with the density recomputed from its CTD values.

    `mean_offset` and `max_abs_offset` summarise archived minus recomputed in-situ density, which
    reveals sensor or unit mismatches. `mean_compression` is the mean density due to pressure.
    """
    samples = add_potential_density(read_samples(spark, data_dir))
    in_situ = derive(
        samples, _rho=seawater.density("salinity", "temperature", "pressure")
    )
    return summarise(
        derive(in_situ, off=finite_or_null("density - _rho")),
        PROFILE_KEY,
        n_compared="count(off)",
        mean_offset="avg(off)",
        max_abs_offset="max(abs(off))",
        mean_compression=f"avg({finite_or_null('_rho - dens0')})",
    )


def mixed_layer_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.03,
    table: str = RAW_SAMPLES,
) -> DataFrame:
    """Compute each profile's mixed-layer depth and its trailing mean over ten profiles."""
    layers = mixed_layers(read_samples(spark, data_dir, table), threshold)
    layers, profile_series = by_range(layers, ["deployment"], ["profile_id"])
    smoothed = rolling.trailing_mean(
        layers, profile_series, "mld", "mld_smoothed", size=10, at_least=3
    )
    return project(smoothed, *PROFILE_KEY, "ref_depth", "mld", "mld_smoothed")


def mixed_layer_mask(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.03,
    table: str = RAW_SAMPLES,
) -> DataFrame:
    """Mask temperature and salinity outside each profile's mixed layer."""
    samples = read_samples(spark, data_dir, table)
    layers = mixed_layers(samples, threshold).drop("ref_depth")
    masked = derive(
        samples.join(materialize_lookup(layers), PROFILE_KEY),
        in_layer="idepth <= mld",
        layer_temperature="if(idepth <= mld, temperature, NULL)",
        layer_salinity="if(idepth <= mld, salinity, NULL)",
    )
    return select_sample_columns(
        masked, "mld", "in_layer", "layer_temperature", "layer_salinity"
    )


def oxygen_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = RAW_SAMPLES,
    salinity: str = "salinity",
    temperature: str = "temperature",
) -> DataFrame:
    """Convert dissolved oxygen to mL/L and compute solubility, saturation and apparent utilisation."""
    converted = add_oxygen(read_samples(spark, data_dir, table), salinity, temperature)
    return select_sample_columns(
        converted, "o2_ml_l", "solubility", "o2_percent", "aou_ml_l"
    )
