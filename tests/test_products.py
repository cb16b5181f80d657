"""Tests for cleaning and the data products derived from the cleaned series."""

import csv
import json
import math

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from driftwing.plans.products import (
    acoustics,
    cleaning,
    described,
    late_files,
    profiles,
    quality,
    sql,
)
from driftwing.sinks import tables
from driftwing.sources.tables import read_partitions, read_table
from tests.odd_rows import DEFAULT_DEPLOYMENT, span, staged
from tests.support import (
    assert_same_table,
    data_dir,
    executed_plan,
    run_sql,
    sql_job_params,
    read_stored_contents,
    read_stored_table,
    values,
    write_tables,
)

BUSIEST_DEPLOYMENT = "unit0000-20210101"


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


def delayed_rows(table: pa.Table, deployment: str, sort_column: str) -> list[dict]:
    predicate = (pc.field("deployment") == deployment) & (
        pc.field("data_mode") == "delayed"
    )
    return table.filter(predicate).sort_by(sort_column).to_pylist()


def number(field: str) -> float | None:
    return float(field) if field else None


def test_cleaning_reports_removed_rows(run):
    clean_run = run(cleaning.clean_interpolate)
    audit = run(cleaning.cleaning_audit).result
    removed = clean_run.table("reports/removed_rows")
    assert_same_table(removed, audit.select(removed.column_names))
    assert (
        len(clean_run.report("undated_rows"))
        == pc.sum(audit["n_null_time"]).as_py()
        > 0
    )


def test_incremental_merge_matches_full_rebuild(spark, run):
    merged_df, rebuilt_df = (
        read_partitions(spark, str(run(job).folder / "clean"))
        for job in (late_files.late_file_merge, cleaning.clean_interpolate)
    )
    assert merged_df.dtypes == rebuilt_df.dtypes
    assert merged_df.count() == rebuilt_df.count()
    assert merged_df.exceptAll(rebuilt_df).isEmpty()


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def create_sensor_df(name: str, *rows: dict):
        input_dir = write_tables(tmp_path / name, sensor_rows=list(rows))
        return read_table(spark, input_dir, "sensor_rows")

    def get_partition_files() -> dict:
        return {file.parent.name: file for file in tmp_path.glob("clean/**/*.parquet")}

    path = str(tmp_path / "clean")
    seconds_per_day = 86400
    depths = {0: 0, 30: None, 40: 4, 60: None, 80: 8, 100: None, 120: 12}
    initial_rows = [
        staged(seconds_per_day * d, d, m_depth=depth) for d, depth in depths.items()
    ]
    cleaning.write_clean_table(
        cleaning.clean_series(create_sensor_df("timely", *initial_rows)), path
    )
    files_before = get_partition_files()
    late_df = create_sensor_df(
        "late", staged(70 * seconds_per_day, source_file="b.dat", m_depth=1)
    )
    changes = values(
        late_files.merge_late_rows(late_df, path), "imdepth", "change_kind"
    )
    assert changes == [(1, "inserted"), (2, "reinterpolated")]
    unchanged = {
        month
        for month, file in get_partition_files().items()
        if files_before[month] == file
    }
    assert unchanged == {"month=2023-01", "month=2023-04", "month=2023-05"}
    assert late_files.merge_late_rows(late_df, path).isEmpty()
    assert values(read_partitions(spark, path), "imdepth") == [0, 1, 2, 3, 4, 8, 10, 12]


def test_merge_recovers_from_interrupted_commit_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def truncate_and_fail(
        df, target: str, *args, original_write=tables.write_partitions, **kwargs
    ):
        # Pass other writes through: jobs shared with other tests keep running in the background.
        if target != str(path):
            return original_write(df, target, *args, **kwargs)
        [partition_file] = path.rglob("*.parquet")
        pq.write_table(pq.ParquetFile(partition_file).read()[:0], partition_file)
        raise InterruptedError

    rows = [
        staged(0, m_depth=0),
        staged(20, 2, m_depth=2),
        staged(10, source_file="late.dat"),
    ]
    sensor_df = read_table(
        spark, write_tables(tmp_path, sensor_rows=rows), "sensor_rows"
    )
    path = tmp_path / "clean"
    late_df = sensor_df.where("source_file = 'late.dat'")
    initial_df = cleaning.clean_series(sensor_df.where("source_file = 'a.dat'"))
    cleaning.write_clean_table(initial_df, str(path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_partitions", truncate_and_fail)
        late_files.merge_late_rows(late_df, str(path))
    late_files.merge_late_rows(late_df, str(path))
    assert values(read_partitions(spark, str(path)), "imdepth") == [0, 1, 2]


def test_cleaning_rerun_with_less_input_matches_fresh_run(spark, tmp_path):
    def run_cleaning(out_name: str, *rows: dict) -> dict:
        input_dir = write_tables(tmp_path / f"in-{len(rows)}", sensor_rows=list(rows))
        cleaning.clean_interpolate(spark, input_dir, out_dir=str(tmp_path / out_name))
        return read_stored_contents(tmp_path / out_name)

    run_cleaning("again", staged(0), staged(40 * 86400, 2), staged(None, 3))
    assert run_cleaning("again", staged(0)) == run_cleaning("fresh", staged(0))


def test_skewed_timestamp_is_deduplicated_before_shuffle(strained, tmp_path):
    strained.conf.set("spark.driftwing.blockRows", "20")
    rows = [staged(0, n, depth=n) for n in range(100)] + [
        staged(1, 100),
        staged(2, 101, depth=1),
    ]
    sensor_df = read_table(
        strained, write_tables(tmp_path, sensor_rows=rows), "sensor_rows"
    )
    clean_df = cleaning.clean_series(sensor_df, ["idepth"])
    assert "WindowGroupLimit" in executed_plan(clean_df)
    assert values(clean_df, "row_no", "idepth") == [(99, 99), (100, 50), (101, 1)]


def test_product_files_are_self_describing(run, fleet):
    job_run = run(described.described_products)
    prefix = f"products/{BUSIEST_DEPLOYMENT}/{BUSIEST_DEPLOYMENT}-delayed"
    summaries = {
        row["product_name"]: row
        for row in delayed_rows(job_run.result, BUSIEST_DEPLOYMENT, "n_rows")
    }
    trajectory = summaries.pop(f"{BUSIEST_DEPLOYMENT}-delayed-trajectory")
    for name, first_variable in (("profiles", 5), ("trajectory", 3)):
        schema = job_run.table(f"{prefix}-{name}").schema
        fields, description = list(schema)[first_variable:], json.loads(
            schema.metadata[b"description"]
        )
        units = (
            f"{x.name}[{(x.metadata or {}).get(b'units', b'').decode()}]"
            for x in fields
        )
        assert (
            ",".join(units) == trajectory["variables"] and description["platform"]["id"]
        )
        assert {x["nc_var_name"] for x in description["instruments"]} == set(
            trajectory["instruments"].split(",")
        )
    assert (
        float(description["global_attributes"]["geospatial_lat_max"])
        == trajectory["lat_max"]
    )

    times_by_profile = (
        job_run.table(f"{prefix}-profiles").to_pandas().groupby("profile_name").time
    )
    profile_index = job_run.table(f"{prefix}-profile-index").to_pylist()
    assert len(profile_index) == len(summaries)
    for profile in profile_index:
        times = times_by_profile.get_group(profile["profile_name"])
        attributes = dict(profile["global_attributes"])
        assert (
            profile["profile_lat"] == summaries[profile["profile_name"]]["profile_lat"]
        )
        assert abs(times.mean() - profile["mean_time"]).total_seconds() < 1e-3
        assert attributes["time_coverage_end"] == f"{times.max():%Y-%m-%dT%H:%M:%SZ}"


def test_blank_resolution_defaults_to_median_interval_per_product(spark, tmp_path):
    base_dir = write_tables(
        tmp_path,
        deployments=[
            {
                "deployment": DEFAULT_DEPLOYMENT,
                "global_attributes": {"time_coverage_resolution": " "},
            }
        ],
        sensor_defs=[],
        sensor_rows=[staged(second, second) for second in (0, 60, 120, 180, 181, 184)],
        profile_spans=[span(150, 190)],
    )
    described.described_products(spark, base_dir, out_dir=base_dir)
    prefix = f"products/{DEFAULT_DEPLOYMENT}/{DEFAULT_DEPLOYMENT}-delayed"
    assert (
        b"PT60.000S"
        in read_stored_table(tmp_path / f"{prefix}-trajectory").schema.metadata[
            b"description"
        ]
    )
    [attributes] = read_stored_table(tmp_path / f"{prefix}-profile-index")[
        "global_attributes"
    ].to_pylist()
    assert attributes == [("time_coverage_resolution", "PT2.000S")]


def test_profiles_match_reference_sql_when_spans_exceed_broadcast_threshold(strained):
    input_dir = data_dir("sf0.001")
    actual = profiles.profile_product(strained, input_dir).toArrow()
    assert_same_table(actual, run_sql(sql.PROFILE_PRODUCT, input_dir))


@pytest.mark.parametrize(
    ("name", "header", "fields"),
    [
        (
            "pitch",
            "Pitch_date,Pitch_time,Pitch_angle",
            "angle_date time_text pitch_angle",
        ),
        ("roll", "Roll_date,Roll_time,Roll_angle", "angle_date time_text roll_angle"),
        (
            "gps",
            "GPS_date,GPS_time,Latitude,Longitude",
            "gps_date time_text latitude longitude",
        ),
    ],
)
def test_support_files_match_returned_rows_in_time_order(run, name, header, fields):
    job_run = run(acoustics.acoustics_support_files)
    actual_header, *lines = job_run.lines(f"{BUSIEST_DEPLOYMENT}-delayed-{name}.csv")
    rows = delayed_rows(job_run.result, BUSIEST_DEPLOYMENT, "sample_time")
    assert actual_header == header
    assert [
        [day, time, *map(number, readings)]
        for day, time, *readings in csv.reader(lines)
    ] == [[row[field] for field in fields.split()] for row in rows]


def test_depth_file_matches_returned_lines(run):
    job_run = run(acoustics.acoustics_depth_file)
    version, count, *lines = job_run.lines(f"{BUSIEST_DEPLOYMENT}-delayed-depth.evl")
    assert (version, count) == ("EVBD 3 8.0.73.30735", str(len(lines)))
    assert [
        (d, t, number(z), s) for d, t, z, s in csv.reader(lines, delimiter="\t")
    ] == [
        (row["date_text"], row["time_text"], row["depth"], "3")
        for row in delayed_rows(job_run.result, BUSIEST_DEPLOYMENT, "line_no")[2:]
    ]


def test_only_blank_attributes_are_filled(run):
    job_run = run(quality.coverage_attributes)
    [coverage] = delayed_rows(job_run.result, BUSIEST_DEPLOYMENT, "deployment")
    filled, configured = (
        dict(
            delayed_rows(job_run.table("attributes"), name, "deployment")[0][
                "global_attributes"
            ]
        )
        for name in (BUSIEST_DEPLOYMENT, DEFAULT_DEPLOYMENT)
    )
    assert float(filled["geospatial_lat_min"]) == coverage["lat_min"]
    assert (
        filled["time_coverage_end"] == f"{coverage['coverage_end']:%Y-%m-%dT%H:%M:%SZ}"
    )
    assert configured == {"title": "\t", "geospatial_lat_min": "-1"}


@pytest.mark.parametrize("job", [quality.approx_outlier_bounds])
def test_approximate_quartiles_are_within_rank_error_bound(run, fleet, job):
    query = f"""SELECT deployment, data_mode, sensor, list(reading ORDER BY reading) AS readings
                 FROM ({sql.COLUMN_READINGS}) GROUP BY ALL"""
    readings_by_key = {
        tuple(key): readings
        for *key, readings in run_sql(query, fleet).to_pandas().values
    }
    bounds = run(job).result.to_pandas()
    assert len(bounds) == len(readings_by_key)
    for row in bounds.itertuples():
        readings = readings_by_key[row.deployment, row.data_mode, row.sensor]
        assert row.n_values == (n := len(readings))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n) + 1
            assert (
                readings[max(min_rank, 1) - 1]
                <= estimate
                <= readings[min(max_rank, n) - 1]
            )
        assert row.low_limit == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.high_limit == row.q3 + 1.5 * (row.q3 - row.q1)
