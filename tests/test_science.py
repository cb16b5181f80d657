"""Tests for quality control, derived quantities, gridding and calibration."""

import csv

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftwing.plans.science import (
    calibration,
    dataset,
    filters,
    gridding,
    light,
    optics,
    outliers,
    physics,
    quenching,
    samples,
    sections,
    sql,
)
from driftwing.plans.science.settings import science_settings
from driftwing.sources.tables import read_partitions
from tests.odd_rows import sample
from tests.support import (
    assert_same_table,
    at,
    data_dir,
    huber_loss,
    min_huber_loss,
    run_sql,
    sql_job_params,
    values,
    write_files,
    write_tables,
)


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


def test_physics_cleaning_is_unchanged_with_small_blocks_and_no_broadcasts(strained):
    input_dir = data_dir("sf0.001")
    cleaned = physics.physics_cleaning(strained, input_dir).toArrow()
    assert_same_table(cleaned, run_sql(sql.PHYSICS_CLEANING, input_dir))


def test_potential_temperature_matches_unesco_check_value(spark):
    df = spark.sql("SELECT 40D AS salinity, 40D AS temperature, 10000D AS pressure")
    assert physics.add_potential_density(df).first().theta == pytest.approx(
        36.89073, abs=1e-5
    )


def test_dive_number_increments_at_first_sample_of_each_profile(strained, tmp_path):
    rows = [
        sample("g", profile, 7 * step)
        for step, profile in enumerate((1, 1, 2, 2, 1, 3))
    ]
    input_dir = write_tables(tmp_path, profile_samples=rows, profile_files=[])
    dives = values(samples.dive_numbering(strained, input_dir), "sample_time", "dive")
    assert [dive for _, dive in dives] == [1, 1, 1.5, 1.5, 1.5, 2]
    assert values(
        samples.dive_numbering(strained, input_dir, dive=1.5), "profile_id"
    ) == [1, 2, 2]


def test_rolling_statistics_accept_window_size_and_custom_statistic(spark, tmp_path):
    rows = [
        sample("g", 1, step, salinity=value)
        for step, value in enumerate((1, None, 2, 4, 8))
    ]
    input_dir = write_tables(tmp_path, profile_samples=rows)
    custom_stats = {
        "rise": lambda window: F.element_at(window, -1) - F.element_at(window, 1)
    }
    result_df = filters.rolling_statistics(
        spark, input_dir, size=3, custom=custom_stats
    )
    assert [rise for _, rise in values(result_df, "sample_time", "rise")] == [
        1,
        None,
        3,
        6,
        4,
    ]


def test_sample_extract_writes_selected_profiles_unchanged(spark, run, fleet):
    extract_run = run(samples.profile_sample_extract)
    query = f"FROM profile_samples SEMI JOIN ({sql.PROFILE_SAMPLE_EXTRACT}) USING (profile_id)"
    written = read_partitions(spark, str(extract_run.folder / "sample")).toArrow()
    assert written.num_rows > 0
    assert_same_table(written, run_sql(query, fleet))


def test_science_dataset_keeps_original_columns_and_history_metadata(spark, run):
    qc_df = spark.read.parquet(
        str(run(dataset.science_qc_dataset).folder / "science.parquet")
    )
    assert set(samples.SCIENCE_VARIABLES) < set(qc_df.columns)
    assert "iqr_multiplier=2.5" in qc_df.schema["salt_qc"].metadata["history"]
    assert all(
        qc_df.schema[name].metadata["history"] for name in dataset.DERIVED_VARIABLES
    )


def test_gridding_and_oxygen_jobs_accept_science_dataset_as_input(spark, run):
    qc_dir = str(run(dataset.science_qc_dataset).folder)
    predicate = "deployment = 'steady'"
    grid_df = gridding.section_grid_auto(
        spark, qc_dir, table="science", variables=["salt_qc"]
    )
    assert set(values(grid_df.where(predicate), "salt_qc")) == {float(np.float32(34.1))}
    qc_columns = {"salinity": "salt_qc", "temperature": "temp_qc"}
    oxygen_df = physics.oxygen_conversion(spark, qc_dir, table="science", **qc_columns)
    non_null = (
        run(dataset.science_qc_dataset)
        .result.select([*qc_columns.values()])
        .drop_null()
    )
    in_range = non_null.to_pandas().query("-273.15 < temp_qc < 298.15")
    assert oxygen_df.dropna(subset="solubility").count() == len(in_range)


def test_section_csv_has_one_column_per_bin(run):
    grid_run = run(gridding.section_grid_custom)
    header, *lines = csv.reader(grid_run.lines("steady-flr_raw.csv"))
    assert header[:3] == ["profile_id", "0", "0.5"] and header[-1] == "996"
    written = [
        (int(profile), float(bin_top), float(value))
        for profile, *cells in lines
        for bin_top, value in zip(header[1:], cells, strict=True)
        if value
    ]
    cells = grid_run.result.to_pandas().query("deployment == 'steady'")
    assert written == sorted(zip(cells.profile_id, cells.bin_top, cells.flr_raw))


def test_bin_edges_are_configurable(spark, tmp_path):
    depths = (-2, -1, -0.0, 0.1, 6.9, 7)
    rows = [sample("g", 1, step, idepth=depth) for step, depth in enumerate(depths)]
    samples_df = samples.read_samples(
        spark, write_tables(tmp_path, profile_samples=rows)
    )
    grid_df = gridding.grid_by_edges(samples_df, [-1, 0, 7])
    assert values(grid_df, "bin_top", "bin_bottom", "n_samples") == [
        (-1, 0, 1),
        (0, 7, 3),
    ]
    with pytest.raises(ValueError, match="rising"):
        gridding.grid_by_edges(samples_df, [0, 0])


def quenched_transect() -> pd.DataFrame:
    """Generate two days of equatorial profiles with known true fluorescence.

    Biomass varies between profiles, and daytime quenching reduces fluorescence by up to 60% in
    the top 30 m. The fluorescence-to-backscatter ratio steps up at each dusk.
    """
    rng = np.random.default_rng(5)
    rows = []
    for hour in range(0, 50, 2):
        irradiance = max(0, np.sin((hour - 7) * np.pi / 12))
        biomass = rng.uniform(0.95, 1.05)
        ratio = 6 + (hour + 4) // 24
        for depth in np.arange(0.5, 120, 2):
            backscatter = biomass * (5 + 25 / (1 + np.exp((depth - 55) / 10)))
            fluorescence = (
                ratio * backscatter * (1 - 0.6 * irradiance * max(0, 1 - depth / 30))
            )
            counts = {"bb700_raw": 49 + backscatter, "flr_raw": 53 + fluorescence}
            position = {"idepth": depth, "lat": 0, "lon": 0}
            row = sample("g", hour, 3600 * hour + 10 * depth, **position, **counts)
            rows.append({**row, "truth": 0.0121 * ratio * backscatter})
    return pd.DataFrame(rows)


def test_quenching_correction_recovers_true_fluorescence(spark, tmp_path):
    def run_correction(night: str) -> pd.DataFrame:
        result = (
            quenching.quenching_correction(spark, input_dir, night=night)
            .toArrow()
            .to_pandas()
        )
        return result.merge(transect[["sample_time", "truth"]])

    transect = quenched_transect()
    input_dir = write_tables(tmp_path, profile_samples=transect.to_dict("records"))
    result = run_correction("preceding")
    errors = result[["flr", "flr_corrected"]].sub(result.truth, axis=0).abs().sum()
    assert errors.flr_corrected < 0.05 * errors.flr
    # The following night has a higher ratio (7 vs. 6), so the correction overshoots by that factor.
    quenched = run_correction("following").query("quenched and profile_id < 24")
    assert len(quenched) > 0
    np.testing.assert_allclose(
        quenched.flr_corrected / quenched.truth, 7 / 6, rtol=0.02
    )


@pytest.mark.parametrize(
    ("job", "before"),
    [
        (quenching.quenching_correction, "flr"),
        (quenching.fluorescence_processing, "flr_clean"),
    ],
)
def test_correction_only_raises_quenched_layer_towards_night_values(run, job, before):
    rows = run(job).result.to_pandas()
    assert len(rows) == run(optics.fluorescence_cleaning).result.num_rows
    assert rows.flr_corrected.isna().equals(rows[before].isna())
    rows = rows.dropna(subset=[before])
    quenched = rows[rows.quenched]
    unquenched = rows[~rows.quenched]
    assert quenched.is_day.all() and (quenched.idepth < quenched.quenching_depth).all()
    assert (
        quenched.flr_corrected >= quenched[before]
    ).all() and unquenched.flr_corrected.equals(unquenched[before])
    surface = rows[(rows.idepth < 10) & (rows.deployment == rows.deployment.mode()[0])]
    medians = surface.groupby("is_day")[[before, "flr_corrected"]].median()
    night, day = medians.loc[False], medians.loc[True]
    assert abs(day.flr_corrected - night[before]) < 0.3 * (night[before] - day[before])


def test_fluorescence_processing_starts_from_cleaned_values(run):
    cleaned = run(optics.fluorescence_cleaning).result.drop_columns("flr_spikes")
    processed = run(quenching.fluorescence_processing).result
    assert_same_table(processed.select(cleaned.column_names), cleaned)


def matched_salinities(
    input_dir: str, matchup_sql: str, predicate: str
) -> dict[str, tuple]:
    """Return glider and bottle salinities for each deployment with enough matchups for a fit."""
    pairs = run_sql(
        f"FROM ({matchup_sql}) WHERE time_gap_seconds <= 7200 AND {predicate}",
        input_dir,
    )
    return {
        deployment: (group.glider_salinity.to_numpy(), group.bottle_salinity.to_numpy())
        for deployment, group in pairs.to_pandas().groupby("deployment")
        if len(group) >= 10 and group.glider_salinity.nunique() > 1
    }


@pytest.mark.parametrize("job", [calibration.salinity_calibration_fit])
def test_calibration_fits_minimize_huber_loss_and_are_saved(run, fleet, job):
    fit = run(job)
    pairs = matched_salinities(fleet, sql.BOTTLE_MATCHUP_DEPTH, "depth_gap <= 5")
    assert sorted(fit.result["deployment"].to_pylist()) == sorted(pairs) != []
    for deployment, n_pairs, *fit_params in fit.result.to_pandas().values:
        x, y = pairs[deployment]
        assert n_pairs == len(x)
        assert huber_loss(x, y, *fit_params) <= 1.0001 * min_huber_loss(x, y)
    assert_same_table(fit.table("calibrations"), fit.result)
    assert {"deployment": "steady", "n_pairs": 2} in fit.report(
        "uncalibrated_deployments"
    )


@pytest.mark.parametrize("job", [calibration.salinity_calibrated])
def test_salinity_calibration_applies_one_optimal_fit_per_deployment(run, fleet, job):
    pairs = matched_salinities(fleet, sql.BOTTLE_MATCHUP_DENSITY, "density_gap <= 0.05")
    written = run(job).table("calibrated")
    assert_same_table(written.drop_columns(["slope", "intercept"]), run(job).result)
    for deployment, rows in written.to_pandas().groupby("deployment"):
        assert (rows.calibrated == (deployment in pairs)).all()
        if deployment not in pairs:
            np.testing.assert_array_equal(rows.salinity_qc, rows.salinity)
            continue
        [(slope, intercept)] = set(zip(rows.slope, rows.intercept))
        np.testing.assert_allclose(rows.salinity_qc, intercept + slope * rows.salinity)
        sigmas = np.geomspace(1e-4, 1, 400)
        loss = min(huber_loss(*pairs[deployment], slope, intercept, s) for s in sigmas)
        assert loss <= 1.001 * min_huber_loss(*pairs[deployment])


def test_bottle_csv_dates_are_parsed_day_first(spark, tmp_path):
    days = {1: 0, 2: 264}
    rows = [
        sample("g", p, day * 86400, idepth=5, salinity=30 + p)
        for p, day in days.items()
    ]
    header = "bottle_id,deployment,cast_time,depth,density,sal"
    csv_text = f"{header}\n1,g,10/01/2023 00:05,4,,31\n2,g,,4,,31"
    write_files(tmp_path, {"bottle_samples/cruise.csv": csv_text})
    input_dir = write_tables(tmp_path, profile_samples=rows)
    out_dir = tmp_path / "out"
    matches_df = calibration.bottle_matchup_depth(
        spark, input_dir, out_dir=str(out_dir)
    )
    assert values(matches_df, "bottle_id", "profile_id", "depth_gap") == [(1, 1, 1)]
    assert pd.read_parquet(out_dir / "reports/unusable_bottles").reason.tolist() == [
        "bad_time"
    ]
    assert pd.read_parquet(out_dir / "reports/bottle_matches").values.tolist() == [
        ["g", 1, 300]
    ]


def test_mixed_layer_depth_is_first_depth_exceeding_density_threshold(spark, tmp_path):
    # A salinity change of 0.1 shifts density by about 0.08 kg/m3, so a change of 0.02 stays within
    # the 0.03 kg/m3 threshold and a change of 0.06 exceeds it.
    salinity_by_depth = {2: 33, 9: 34, 20: 34.02, 30: 34.06, 40: 35}
    rows = [
        sample(
            "g", 1, depth, idepth=depth, pressure=0, temperature=5, salinity=salinity
        )
        for depth, salinity in salinity_by_depth.items()
    ]
    mld_df = physics.mixed_layer_depth(
        spark, write_tables(tmp_path, profile_samples=rows)
    )
    assert values(mld_df, "ref_depth", "mld") == [(9, 30)]


def test_archived_density_is_compared_with_unesco_check_value(spark, tmp_path):
    ctd = {"salinity": 35, "temperature": 5, "pressure": 0}
    rows = [
        sample("g", 1, n, density=1027.67547 + bias, **ctd)
        for n, bias in enumerate((0.5, -1.5))
    ]
    [row] = physics.density_comparison(
        spark, write_tables(tmp_path, profile_samples=rows)
    ).collect()
    assert row[2:] == pytest.approx((2, -0.5, 1.5, 0), abs=1e-3)


def test_euphotic_depth_matches_known_attenuation_coefficient(spark, tmp_path):
    volts = {
        depth: 0.0108 + 6.202e-4 * 800 * np.exp(-0.1 * depth)
        for depth in range(6, 50, 4)
    }
    rows = [
        sample("g", 1, 43200 + depth, idepth=depth, par_raw=x)
        for depth, x in volts.items()
    ]
    [row] = light.photic_depth(
        spark, write_tables(tmp_path, profile_samples=rows)
    ).collect()
    assert (row.kd, row.surface_par, row.euphotic_depth) == pytest.approx(
        (0.1, 800, 46.05), 1e-3
    )


def test_only_profiles_with_deep_anomalies_are_flagged_as_outliers(spark, tmp_path):
    anomalies = {(20, 450), (20, 550), (40, 50)}
    rows = [
        sample(
            "g",
            profile,
            1000 * profile + depth,
            idepth=depth,
            salinity=34 + ((profile, depth) in anomalies),
        )
        for profile in range(60)
        for depth in (50, 450, 550)
    ]
    result_df = outliers.horizontal_outlier_profiles(
        spark, write_tables(tmp_path, profile_samples=rows)
    )
    assert values(result_df.where("masked"), "profile_id", "n_cells", "n_outliers") == [
        (20, 2, 2)
    ]


def test_standalone_jobs_accept_section_pipeline_output(spark, run):
    job_run = run(sections.profiles_to_sections)
    columns = ["deployment", "bin_top", "n_samples"]
    out_dir = str(job_run.folder)
    assert_same_table(
        gridding.section_grid_auto(spark, out_dir).select(columns).toArrow(),
        job_run.result.select(columns),
    )
    flr_df = optics.fluorescence_cleaning(spark, out_dir).selectExpr(
        *samples.SAMPLE_KEY, "flr_clean flr_qc"
    )
    assert_same_table(
        flr_df.toArrow(), job_run.table("science.parquet").select(flr_df.columns), 1e-6
    )
    assert samples.dive_numbering(spark, out_dir).count() == flr_df.count()


@pytest.mark.parametrize("job", [dataset.science_calibrated_dataset])
def test_calibrated_dataset_matches_standalone_jobs_on_cleaned_values(
    run, fleet, tmp_path, job
):
    def assert_columns_match(expected, *columns: str) -> None:
        columns = [*samples.SAMPLE_KEY, *columns]
        assert_same_table(run(job).result.select(columns), expected.select(columns))

    science = run(dataset.science_qc_dataset).table("science.parquet")
    assert_columns_match(science, "temp_qc", "salt_qc", "dens0")
    assert_columns_match(run(quenching.fluorescence_processing).result, "flr_corrected")
    cleaned = science.to_pandas().assign(
        temperature=science["temp_qc"], salinity=science["salt_qc"]
    )
    cleaned.to_parquet(tmp_path / "profile_samples.parquet")
    (tmp_path / "bottle_samples.parquet").symlink_to(f"{fleet}/bottle_samples.parquet")
    assert_columns_match(
        run_sql(sql.OXYGEN_CONVERSION, str(tmp_path)), "o2_percent", "aou_ml_l"
    )
    mld_sql = sql.MIXED_LAYER_DEPTH.replace(
        sql._DENSE_SAMPLES,
        "SELECT * REPLACE (idepth::DOUBLE AS idepth) FROM profile_samples",
    )
    assert_columns_match(
        run_sql(
            f"FROM profile_samples JOIN ({mld_sql}) USING ({sql.PROFILE})",
            str(tmp_path),
        ),
        "mld",
    )

    pairs = matched_salinities(
        str(tmp_path), sql.BOTTLE_MATCHUP_DEPTH, "depth_gap <= 5"
    )
    rows = run(job).result.to_pandas()
    fits = (
        rows[["deployment", "n_pairs", "slope", "intercept", "sigma"]]
        .dropna()
        .drop_duplicates()
    )
    assert sorted(fits.deployment) == sorted(pairs) != [] and rows.n_pairs.notna().all()
    for deployment, n_pairs, *fit_params in fits.values:
        assert n_pairs == len(pairs[deployment][0])
        assert huber_loss(*pairs[deployment], *fit_params) <= 1.0002 * min_huber_loss(
            *pairs[deployment]
        )
    np.testing.assert_allclose(
        rows.salinity_qc,
        (rows.intercept + rows.slope * rows.salt_qc).fillna(rows.salt_qc),
    )
    assert run(job).report("unusable_bottles") and run(job).report(
        "uncalibrated_deployments"
    )


def test_calibration_corrects_known_drift_despite_spikes_and_outlier_bottle(
    spark, tmp_path
):
    truth = 33 + np.arange(100) / 50
    raw = (truth - 0.5) / 0.98 + (np.arange(100) % 25 == 10)
    rows = [
        sample("g", 1, 60 * n, idepth=n, salinity=x, temperature=5)
        for n, x in enumerate(raw)
    ]
    bottles = [
        {
            "bottle_id": n,
            "deployment": "g",
            "cast_time": f"{at(60 * n):%d/%m/%Y %H:%M}",
            "depth": n,
            "sal": truth[n] + 3 * (n == 50),
        }
        for n in range(10, 90, 5)
    ]
    input_dir = write_tables(tmp_path, profile_samples=rows, bottle_samples=bottles)
    result_df = dataset.science_calibrated_dataset(
        spark, input_dir, settings={"salinity.spike_window": "3"}
    )
    calibrated = [value for _, value in values(result_df, "sample_time", "salinity_qc")]
    assert np.abs(calibrated - truth).max() < 0.02 < np.abs(raw - truth).min()


def test_settings_can_be_overridden_by_key():
    settings = science_settings(
        {"fluorescence.scale": "0.5", "salinity.spike_method": "minmax"}
    )
    assert (settings.fluorescence.scale, settings.salinity.spike_method) == (
        0.5,
        "minmax",
    )
    assert "scale=0.5" in dataset.processing_history(settings)["flr_qc"]
    with pytest.raises(ValueError, match="no science setting 'colour'"):
        science_settings({"salinity.colour": "blue"})
