"""Tests that streaming results are correct regardless of batching, restarts and redelivery."""

import os
import shutil
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftwing.jobs import JOBS
from driftwing.session import run_concurrently
from driftwing.sources.folders import MERGED_FILES
from driftwing.sources.tables import read_table
from driftwing.streaming import files, pairing, refresh, rows, sql
from driftwing.streaming.runner import read_landing
from tests.odd_rows import DEFAULT_DEPLOYMENT, sensor_file, sensor_text, staged
from tests.support import (
    assert_same_table,
    at,
    run_sql,
    sql_job_params,
    read_stored_table,
    values,
    write_files,
    write_tables,
)


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


@pytest.fixture
def jumbled(tmp_path) -> str:
    """Write one day of out-of-order rows and files, with many duplicates, and return the path."""
    rng = np.random.default_rng(11)
    sensor_rows = [
        staged(
            600 * int(rng.integers(144)),
            index,
            source_file=f"{rng.integers(3)}.dat",
            arrived_at=at(86400 + index // 10),
            m_depth=float(index) if rng.random() < 0.4 else None,
        )
        for index in range(120)
    ]
    text = sensor_text("m_present_time", "1673308800", "bad line")
    raw = [
        sensor_file(f"{index}.{extension}", text, hours=int(rng.integers(20)))
        for index in range(12)
        for extension in ("sbd", "tbd")
    ]
    return write_tables(
        tmp_path / "in", sensor_rows=sensor_rows, segment_files=raw, dba_files=raw
    )


def test_incremental_runs_match_single_full_run(spark, jumbled, tmp_path, subtests):
    def write_subset(n_thirds: int) -> str:
        """Write a random subset, so later runs add tied and late arrivals as well as duplicates."""
        tables = {}
        for name in ("sensor_rows", "segment_files", "dba_files"):
            table = pq.read_table(f"{jumbled}/{name}.parquet")
            table = (
                pa.concat_tables([table, table[:20]])
                if name == "sensor_rows"
                else table
            )
            indices = np.random.default_rng(3).permutation(len(table))
            tables[name] = table.take(indices[: n_thirds * len(table) // 3]).to_pylist()
        return write_tables(tmp_path / f"third-{n_thirds}", **tables)

    def run_incrementally(name: str):
        for input_dir in input_dirs:
            result_df = JOBS[name](
                spark, input_dir, out_dir=str(tmp_path / name), deliveries=1
            )
        return result_df.toArrow()

    input_dirs = [*map(write_subset, (1, 2, 3))]
    names = [name for name in JOBS if name.startswith("stream_")]
    for name, result in zip(
        names,
        run_concurrently(spark, *(partial(run_incrementally, name) for name in names)),
    ):
        with subtests.test(name):
            assert_same_table(
                result, run_sql(getattr(sql, name.upper()), input_dirs[-1])
            )


def test_streams_return_no_rows_for_empty_input(spark, tmp_path):
    input_dir = write_tables(tmp_path, sensor_rows=[], segment_files=[], dba_files=[])
    jobs = [
        partial(job, spark, input_dir)
        for name, job in JOBS.items()
        if name.startswith("stream_")
    ]
    assert all(result_df.isEmpty() for result_df in run_concurrently(spark, *jobs))


def test_pending_file_is_paired_in_next_run_and_emitted_once(spark, tmp_path):
    def run_pairing(**arrivals: int) -> list:
        raw = [
            sensor_file(name.replace("_", "."), "", hours)
            for name, hours in arrivals.items()
        ]
        input_dir = write_tables(tmp_path / str(len(raw)), segment_files=raw)
        df = pairing.stream_segment_pairing(
            spark, input_dir, out_dir=str(tmp_path), deliveries=1
        )
        return [state for _, state in values(df, "file_path", "state")]

    assert run_pairing(a_sbd=0, z_sbd=-9) == ["flight_only"] * 2
    assert run_pairing(a_sbd=0, z_sbd=-9, a_tbd=1, b_sbd=2, b_tbd=3) == [
        "paired",
        "paired",
        "flight_only",
    ]
    assert read_stored_table(tmp_path / "pairs").num_rows == 3


def test_incremental_run_does_not_reread_processed_files(spark, tmp_path):
    def append_and_run(part_number: int, new_rows: list[dict]):
        part_dir = write_tables(tmp_path / str(part_number), sensor_rows=new_rows)
        shutil.copy(
            f"{part_dir}/sensor_rows.parquet", table_dir / f"part-{part_number}.parquet"
        )
        return JOBS["stream_hourly_coverage"](
            spark, str(tmp_path), out_dir=str(out_dir), deliveries=1
        )

    out_dir = tmp_path / "out"
    table_dir = tmp_path / "sensor_rows.parquet"
    table_dir.mkdir()
    append_and_run(0, [staged(-86400 * day, day) for day in range(3)])
    # Corrupt the processed files, preserving size and mtime, so any attempt to reread them fails.
    for file in (table_dir / "part-0.parquet", *out_dir.glob("landing/**/*.parquet")):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert values(append_and_run(1, [staged(600, source_file="b.dat")]), "n_rows") == [
        1,
        1,
        2,
    ]


def test_deduplication_appends_each_first_arrival_once(run):
    dedupe_run = run(rows.stream_dedupe_first)
    assert dedupe_run.table("rows").num_rows == dedupe_run.result.num_rows


def test_upsert_skips_redelivered_rows(spark, tmp_path):
    input_rows = [staged(0), staged(9, 2)]
    for delivery in ("first", "again"):
        batch_dir = write_tables(
            tmp_path / "landing" / delivery, sensor_rows=input_rows
        )
        schema = read_table(spark, batch_dir, "sensor_rows").schema
        stream_df = read_landing(spark, str(tmp_path / "landing"), schema)
        rows.start_clean_upsert(stream_df, str(tmp_path)).awaitTermination()
    assert read_stored_table(tmp_path / "rows")["batch"].to_pylist() == [0, 0]


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path):
    for depth in (1, 2):
        text = sensor_text("m_depth", str(depth), "garbled")
        write_files(
            tmp_path / "in" / DEFAULT_DEPLOYMENT / "data/ascii/rt",
            {f"{depth}.dat": text},
        )
        stream_df = MERGED_FILES.watch(
            spark, str(tmp_path / "in"), str(tmp_path / "ledger")
        )
        files.start_ingest(stream_df, str(tmp_path / "out")).awaitTermination()
    assert values(
        files.read_ingested(spark, str(tmp_path / "out"), "staged"), "m_depth"
    ) == [1, 2]
    assert files.read_ingested(spark, str(tmp_path / "out"), "rejects").count() == 2
