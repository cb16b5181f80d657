"""Correct daytime fluorescence for quenching, following Thomalla et al. (2018).

Plankton fluoresce less in bright light, so daytime readings underestimate chlorophyll near the
surface. Backscatter is unaffected, so multiplying daytime backscatter by the night-time ratio of
fluorescence to backscatter estimates the unquenched fluorescence.
"""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import floor_to_multiple
from driftwing.functions.position import daylight_hours, is_daytime
from driftwing.operators import rolling
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import broadcast_if_small, materialize_lookup
from driftwing.operators.series import by_range, running_total, with_previous
from driftwing.plans.science.optics import (
    BACKSCATTER,
    FLUORESCENCE,
    OpticalSensor,
    fluorescence_calibration,
)
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    sample_series,
    select_sample_columns,
    read_samples,
)
from driftwing.session import run_concurrently
from driftwing.workspace import materialize, write_counted

BIN_METRES = 5
# Quenching is strongest above SURFACE_METRES; LIT_METRES is the default maximum search depth.
SURFACE_METRES, LIT_METRES = 10, 100
# Despike backscatter first so that spikes from single particles are not converted to chlorophyll.
BACKSCATTER_WINDOW = 5

CORRECTION_COLUMNS = ("is_day", "quenching_depth", "quenched", "flr_corrected")


def day_night_cycles(samples: DataFrame, delay_hours: float = 1) -> DataFrame:
    """Compute `daylight_hours`, `is_day` and `cycle_no` for each profile with a valid position.

    A cycle is a night and the following day. `delay_hours` is the lag in the plankton's response
    to sunlight.
    """
    starts = summarise(
        samples.where("abs(lat) < 90 AND abs(lon) <= 180"),
        PROFILE_KEY,
        start="min(sample_time)",
        lat="min_by(lat, sample_time)",
        lon="min_by(lon, sample_time)",
    )
    with_daylight = derive(starts, daylight_hours=daylight_hours("start", "lat"))
    is_day = is_daytime("start", "lon", "daylight_hours", delay_hours)
    periods = project(with_daylight, *PROFILE_KEY, "daylight_hours", is_day=is_day)
    partitioned, profile_series = by_range(periods, ["deployment"], ["profile_id"])
    lagged = with_previous(partitioned, profile_series, "is_day", "was_day")
    is_cycle_start = "was_day IS NULL OR was_day AND NOT is_day"
    numbered = running_total(lagged, profile_series, is_cycle_start, "cycle_no")
    return numbered.select(*periods.columns, "cycle_no")


def _night_profiles(cells: DataFrame, lit_metres: int) -> DataFrame:
    """Compute each night's mean fluorescence and its ratio to backscatter per depth bin.

    Empty bins are filled from the nearest populated bin.
    """
    means = summarise(
        cells.where("NOT is_day"),
        ["deployment", "night_no", "bin"],
        flr="sum(flr * n) / sum(n)",
        beta="sum(beta * n) / sum(n)",
    )
    nights = summarise(
        means.where("beta > 0"),
        ["deployment", "night_no"],
        known="collect_list(struct(bin, flr, flr / beta AS ratio))",
    )
    nearest = "array_min(transform(known, cell -> struct(abs(cell.bin - bin) AS off, cell))).cell"
    bins = f"sequence(0, {(lit_metres - 1) // BIN_METRES})"
    return project(
        nights, "deployment", "night_no", night=f"transform({bins}, bin -> {nearest})"
    )


def _quenching_depths(deficits: DataFrame) -> DataFrame:
    """Find the quenching depth of each daytime profile with a near-surface fluorescence deficit.

    Candidates are the five bins with the smallest absolute night-day difference and those where it
    changes sign. The one with the steepest decline from the surface peak is selected. Each window
    partition is bounded by the number of sunlit bins in one profile.
    """
    partition_by = "PARTITION BY deployment, profile_id"
    at_surface = f"bin < {SURFACE_METRES // BIN_METRES} OR above IS NULL"
    peak = f"max(if({at_surface}, struct(deficit, bin), NULL)) OVER ({partition_by})"
    lagged = derive(deficits, above=f"lag(deficit) OVER ({partition_by} ORDER BY bin)")
    ranked = derive(
        derive(lagged, peak=peak).where("peak.deficit > 0 AND bin > peak.bin"),
        closeness=f"row_number() OVER ({partition_by} ORDER BY abs(deficit), bin)",
    )
    gradient = "struct((peak.deficit - greatest(deficit, 0)) / (bin - peak.bin), -bin)"
    return summarise(
        ranked.where("closeness <= 5 OR deficit * above <= 0"),
        PROFILE_KEY,
        quenching_depth=f"(max_by(bin, {gradient}) + 0.5D) * {BIN_METRES}",
    )


def correct_quenching(
    samples: DataFrame,
    cycles: DataFrame,
    fluorescence: str,
    night: str = "preceding",
    lit_metres: int = LIT_METRES,
) -> DataFrame:
    """Add `is_day`, `quenching_depth`, `quenched` (true above that depth) and `flr_corrected`.

    `samples` must be materialized and have backscatter in `beta`. Each day is corrected using the
    `preceding` or `following` night from `day_night_cycles`; days without that night are left
    unchanged. Values are only ever increased, and only at depths shallower than `lit_metres`.
    """
    if night not in ("preceding", "following"):
        raise ValueError(f"The night must be 'preceding' or 'following', not {night!r}")
    night_no = "cycle_no + int(is_day)" if night == "following" else "cycle_no"
    periods = write_counted(project(cycles, *PROFILE_KEY, "is_day", night_no=night_no))
    depth_bin = f"if(idepth < {lit_metres}, int(floor(greatest(idepth, 0) / {BIN_METRES})), NULL)"
    binned = derive(
        samples.join(broadcast_if_small(periods), PROFILE_KEY, "left"), bin=depth_bin
    )
    cells = summarise(
        binned.dropna(subset=["bin", "is_day", fluorescence, "beta"]),
        [*PROFILE_KEY, "is_day", "night_no", "bin"],
        n="count(1)",
        flr=f"avg({fluorescence})",
        beta="avg(beta)",
    )
    nights = materialize_lookup(_night_profiles(cells, lit_metres))
    day_cells = cells.where("is_day").join(nights, ["deployment", "night_no"])
    # Round so that ties between deficits do not depend on floating-point summation order.
    deficits = project(
        day_cells, *PROFILE_KEY, "bin", deficit="round(night[bin].flr - flr, 9)"
    )
    # Build a single per-profile lookup first, so the full-width samples are joined only once.
    with_depths = periods.rows.join(
        materialize_lookup(_quenching_depths(deficits)), PROFILE_KEY, "left"
    )
    profile_lookup = project(
        with_depths.join(nights, ["deployment", "night_no"], "left"),
        *(*PROFILE_KEY, "is_day", "quenching_depth"),
        _ratios="if(quenching_depth IS NULL, NULL, night.ratio)",
    )
    flagged = derive(
        samples.join(materialize_lookup(profile_lookup), PROFILE_KEY, "left"),
        bin=depth_bin,
        quenched="coalesce(idepth < quenching_depth, false)",
    )
    estimate = "_ratios[bin] * beta"
    corrected = derive(
        flagged,
        flr_corrected=f"if(quenched AND {estimate} > {fluorescence}, {estimate}, {fluorescence})",
    )
    return project(corrected, *samples.columns, *CORRECTION_COLUMNS)


def _with_backscatter(
    samples: DataFrame, sensor: OpticalSensor, **steps: tuple
) -> DataFrame:
    """Add despiked backscatter `beta` and any extra rolling `steps` together, then materialize."""
    scaled = derive(samples, _beta=sensor.scaled("bb700_raw"))
    steps["beta"] = ("_beta", rolling.median(BACKSCATTER_WINDOW))
    return materialize(
        rolling.rolling(scaled, sample_series(scaled), steps).drop("_beta")
    )


def despike_and_correct(
    calibrated: DataFrame,
    night: str,
    delay_hours: float,
    lit_metres: int = LIT_METRES,
    fluorescence: OpticalSensor = FLUORESCENCE,
    backscatter: OpticalSensor = BACKSCATTER,
) -> DataFrame:
    """Despike `chlorophyll` into `flr_clean`, then apply `correct_quenching` to that column."""
    despike_steps = fluorescence.despiking("chlorophyll", "flr_clean")
    despiked, cycles = run_concurrently(
        calibrated.sparkSession,
        lambda: _with_backscatter(calibrated, backscatter, **despike_steps),
        lambda: day_night_cycles(calibrated, delay_hours),
    )
    return correct_quenching(despiked, cycles, "flr_clean", night, lit_metres)


def _read_optical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_sample_columns(
        read_samples(spark, data_dir), "lat", "lon", "idepth", "flr_raw", "bb700_raw"
    )


def day_night_periods(
    spark: SparkSession, data_dir: str, *, delay_hours: float = 1
) -> DataFrame:
    """Classify profiles as day or night by solar time, and number each night-day cycle."""
    return day_night_cycles(read_samples(spark, data_dir), delay_hours)


def night_fluorescence_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unquenched fluorescence-to-backscatter ratio per night and depth bin."""
    samples = read_samples(spark, data_dir)
    nights = (
        day_night_cycles(samples).where("NOT is_day").select(*PROFILE_KEY, "cycle_no")
    )
    valid_samples = samples.where(
        "flr_raw IS NOT NULL AND bb700_raw IS NOT NULL AND idepth >= 0"
    )
    binned = derive(valid_samples, bin_top=floor_to_multiple("idepth", BIN_METRES))
    means = summarise(
        binned.join(materialize_lookup(nights), PROFILE_KEY),
        ["deployment", "cycle_no", "bin_top"],
        n_samples="count(1)",
        night_flr=FLUORESCENCE.scaled("avg(flr_raw)"),
        night_beta=BACKSCATTER.scaled("avg(bb700_raw)"),
    )
    return derive(means, ratio="if(night_beta > 0, night_flr / night_beta, NULL)")


def quenching_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    night: str = "preceding",
    delay_hours: float = 1,
    lit_metres: int = LIT_METRES,
) -> DataFrame:
    """Correct daytime fluorescence for quenching and flag the samples in the quenched layer.

    `flr` is chlorophyll from the factory calibration alone; `flr_corrected` is the corrected value.
    """
    samples = derive(
        _read_optical_samples(spark, data_dir), flr=FLUORESCENCE.scaled("flr_raw")
    )
    with_beta, cycles = run_concurrently(
        spark,
        lambda: _with_backscatter(samples.drop("lat", "lon", "flr_raw"), BACKSCATTER),
        lambda: day_night_cycles(samples, delay_hours),
    )
    corrected = correct_quenching(with_beta, cycles, "flr", night, lit_metres)
    return select_sample_columns(corrected, "idepth", "flr", *CORRECTION_COLUMNS)


def fluorescence_processing(
    spark: SparkSession,
    data_dir: str,
    *,
    night: str = "following",
    delay_hours: float = 2,
    lit_metres: int = LIT_METRES,
) -> DataFrame:
    """Convert raw counts to cleaned chlorophyll `flr_clean`, then correct it for quenching."""
    samples = _read_optical_samples(spark, data_dir)
    calibrated = fluorescence_calibration(samples)(samples)
    corrected = despike_and_correct(calibrated, night, delay_hours, lit_metres)
    return select_sample_columns(
        corrected, "idepth", "bad_profile", "flr_clean", *CORRECTION_COLUMNS
    )
