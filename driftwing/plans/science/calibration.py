"""Calibrate glider salinity against shipboard bottle samples."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import number
from driftwing.functions.times import seconds_between, parse_timestamp_strict
from driftwing.operators.asof import join_asof, nearest
from driftwing.operators.columns import derive, null_non_finite, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.robust_fit import fit_huber_regression
from driftwing.operators.series import by_time, by_value
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    SAMPLE_KEY,
    select_sample_columns,
    read_samples,
)
from driftwing.session import run_concurrently
from driftwing.sinks.tables import write_partitions, write_report, write_table
from driftwing.sources.folders import read_bottle_sheets
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root

CAST_TIME_FORMAT = "dd/MM/yyyy HH:mm"

# Maps each match axis to its glider column and the block width used by the as-of join.
MATCH_AXES = {"depth": ("idepth", 250), "density": ("density", 1)}

# Tolerances for a valid bottle-glider pair, and the minimum valid pairs to calibrate a deployment.
MAX_TIME_GAP_SECONDS = 7200
MAX_LEVEL_GAP = {"depth": 5, "density": 0.05}
MIN_PAIRS = 10


def validate_bottles(bottles: DataFrame, by: str) -> DataFrame:
    """Add the parsed `cast_at` timestamp and a rejection `reason`, null for valid bottles."""
    trimmed = derive(null_non_finite(bottles), _text="trim(cast_time)")
    return derive(
        derive(trimmed, cast_at=parse_timestamp_strict("_text", CAST_TIME_FORMAT)).drop(
            "_text"
        ),
        reason=f"""CASE WHEN cast_at IS NULL THEN 'bad_time' WHEN {by} IS NULL THEN 'no_{by}'
                        WHEN sal IS NULL THEN 'no_salinity' END""",
    )


def _nearest_profiles(casts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each cast to the profile of the candidate nearest in time, and add the time gap."""
    times = summarise(
        candidates, ["deployment", "sample_time"], profile_id="max(profile_id)"
    )
    series = by_time(casts, ["deployment"], "cast_at")
    matched = join_asof(
        casts, derive(times, cast_at="sample_time"), series, "cast_at", nearest()
    )
    gap = f"abs({seconds_between('cast_at', 'sample_time')})"
    return derive(matched.where("profile_id IS NOT NULL"), time_gap_seconds=gap).drop(
        "sample_time"
    )


def _nearest_levels(
    casts: DataFrame, candidates: DataFrame, block_width: float
) -> DataFrame:
    """Match each cast to the nearest `level` in its profile, taking the earliest sample on ties."""
    profile_keys = materialize_lookup(casts.select(*PROFILE_KEY).distinct())
    levels = summarise(
        candidates.join(profile_keys, PROFILE_KEY, "left_semi"),
        [*PROFILE_KEY, "level"],
        sample_time="min(sample_time)",
        glider_salinity="double(min_by(salinity, sample_time))",
        glider_level="level",
    )
    strategy = nearest(lambda a, b: f"if({a}.sample_time < {b}.sample_time, {a}, {b})")
    return join_asof(
        casts, levels, by_value(PROFILE_KEY, "level", block_width), "level", strategy
    )


def match_bottles(
    bottles: DataFrame, samples: DataFrame, by: str, salinity_col: str = "salinity"
) -> DataFrame:
    """Match each valid bottle to one glider sample using two as-of joins.

    The first join selects the profile of the sample nearest in time. The second selects that
    profile's nearest sample `by` depth or density. Matching by density tracks a water mass even
    when internal waves displace it vertically.
    """
    level_col, block_width = MATCH_AXES[by]
    valid_bottles = validate_bottles(bottles, by).where("reason IS NULL")
    bottle_cols = ("bottle_id", "deployment", "cast_at")
    casts = materialize(
        project(valid_bottles, *bottle_cols, level=by, bottle_salinity="sal")
    )
    projected = project(
        samples, *SAMPLE_KEY, salinity=salinity_col, level=f"double({level_col})"
    )
    candidates = projected.dropna()
    with_profile = materialize(_nearest_profiles(casts, candidates))
    matched = _nearest_levels(with_profile, candidates, block_width)
    gap_cols = ("time_gap_seconds", f"abs(level - glider_level) AS {by}_gap")
    salinity_cols = ("glider_salinity", "bottle_salinity")
    return project(
        matched, *bottle_cols, "profile_id", "sample_time", *gap_cols, *salinity_cols
    )


def fit_calibrations(
    matches: DataFrame, by: str, epsilon: float = 1.5, min_spread: float = 0
) -> DataFrame:
    """Fit a Huber regression per matched deployment on its `n_pairs` pairs within tolerance.

    `slope`, `intercept` and `sigma` are null if there are too few pairs, the range of glider values
    does not exceed `min_spread`, or the fit did not converge.
    """
    is_valid = f"time_gap_seconds <= {MAX_TIME_GAP_SECONDS} AND {by}_gap <= {MAX_LEVEL_GAP[by]}"
    valid_salinity = f"if({is_valid}, glider_salinity, NULL)"
    pairs = materialize(
        project(matches, "deployment", x=valid_salinity, y="bottle_salinity")
    )
    has_spread = f"max(x) - min(x) > {number(min_spread)}"
    counts = summarise(pairs, ["deployment"], n_pairs="count(x)", varied=has_spread)
    fits = fit_huber_regression(pairs, ["deployment"], "x", "y", epsilon)
    can_fit = f"n_pairs >= {MIN_PAIRS} AND varied"
    fit_exprs = {
        name: f"if({can_fit}, {name}, NULL)" for name in ("slope", "intercept", "sigma")
    }
    return project(
        counts.join(fits, "deployment", "left"), "deployment", "n_pairs", **fit_exprs
    )


def save_calibrations(fits: DataFrame, deployments: DataFrame, root: str) -> DataFrame:
    """Write successful fits to `calibrations` and report the `deployments` without one.

    Returns both calibrated and uncalibrated deployments.
    """
    fits = materialize(
        deployments.join(fits, "deployment", "left").fillna(0, "n_pairs")
    )
    unfitted = fits.where("slope IS NULL").select("deployment", "n_pairs")
    fitted = fits.where("slope IS NOT NULL")
    covered = fits.select("deployment")
    run_concurrently(
        fits.sparkSession,
        lambda: write_partitions(
            fitted, f"{root}/calibrations", ["deployment"], covered=covered
        ),
        lambda: write_report(unfitted, root, "uncalibrated_deployments", True, covered),
    )
    return fits


def apply_calibrations(
    samples: DataFrame, calibrations: DataFrame, salinity_col: str = "salinity"
) -> DataFrame:
    """Join each deployment's coefficients and add the `calibrated` flag and `salinity_qc`."""
    return derive(
        samples.join(materialize_lookup(calibrations), "deployment", "left"),
        calibrated="slope IS NOT NULL",
        salinity_qc=f"coalesce(intercept + slope * {salinity_col}, {salinity_col})",
    )


def _load_bottle_matches(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    bottles = read_input(spark, data_dir, "bottle_samples")
    return match_bottles(bottles, read_samples(spark, data_dir), by)


def bottle_matchup_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bottle_sheets: str | None = None,
) -> DataFrame:
    """Match bottles to glider samples by time and depth, and report matches and invalid bottles.

    `bottle_sheets` is a CSV file or directory to read instead of the bottles in `data_dir`.
    """
    root = output_root(spark, out_dir)
    if bottle_sheets:
        bottles = read_bottle_sheets(spark, bottle_sheets)
    else:
        bottles = read_input(spark, data_dir, "bottle_samples")
    invalid_bottles = validate_bottles(bottles, "depth").where("reason IS NOT NULL")
    matches, _ = run_concurrently(
        spark,
        lambda: materialize(
            match_bottles(bottles, read_samples(spark, data_dir), "depth")
        ),
        lambda: write_report(invalid_bottles, root, "unusable_bottles", warn=True),
    )
    metrics = {"n_matched": "count(1)", "least_time_gap": "min(time_gap_seconds)"}
    write_report(summarise(matches, ["deployment"], **metrics), root, "bottle_matches")
    return matches


def bottle_matchup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bottles to glider samples by time and density."""
    return _load_bottle_matches(spark, data_dir, "density")


def salinity_calibration_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    epsilon: float = 1.5,
) -> DataFrame:
    """Fit and save a linear salinity calibration per deployment, robust to outlier bottles.

    The saved `calibrations` table is the input to `apply_calibrations`.
    """
    fits = fit_calibrations(
        _load_bottle_matches(spark, data_dir, "depth"), "depth", epsilon
    )
    deployments = (
        read_input(spark, data_dir, "bottle_samples").select("deployment").distinct()
    )
    return save_calibrations(fits, deployments, output_root(spark, out_dir)).where(
        "slope IS NOT NULL"
    )


def salinity_calibrated(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    epsilon: float = 1.5,
) -> DataFrame:
    """Calibrate salinity against density-matched bottles and write it with the fit coefficients."""
    fits = fit_calibrations(
        _load_bottle_matches(spark, data_dir, "density"), "density", epsilon
    )
    corrected = apply_calibrations(read_samples(spark, data_dir), fits)
    output = select_sample_columns(
        corrected, "calibrated", "salinity", "salinity_qc", "slope", "intercept"
    )
    return write_table(output, f"{output_root(spark, out_dir)}/calibrated").drop(
        "slope", "intercept"
    )
