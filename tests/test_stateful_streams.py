"""Tests for when buffering, pairing and merging streams emit rows, restarting on each delivery."""

from pathlib import Path

import pyarrow.parquet as pq
from driftwing.sources.tables import read_table
from driftwing.streaming import gaps, pairing, sql
from driftwing.streaming.runner import read_landing
from tests.odd_rows import sensor_file, staged
from tests.support import (
    at,
    read_stored_table,
    values,
    write_tables,
)

HOUR_SECONDS = 3600


def append_and_read_stream(spark, landing_dir: Path, table: str, rows: list[dict]):
    """Write the rows to a new file in the landing directory and read the directory as a stream."""
    batch_dir = write_tables(
        landing_dir / str(len(list(landing_dir.glob("*")))), **{table: rows}
    )
    return read_landing(
        spark, str(landing_dir), read_table(spark, batch_dir, table).schema
    )


def test_adjacent_blocks_share_state_key_but_time_out_independently(spark, tmp_path):
    block_secs = gaps.BLOCK_HOURS * HOUR_SECONDS
    arrival_hours = {
        block_secs // 2: 10,
        block_secs + block_secs // 2: 30,
        2 * block_secs + block_secs // 2: 31,
    }
    rows = [
        staged(
            start + step,
            start + step,
            arrived_at=at(hours * HOUR_SECONDS),
            m_depth=depth,
        )
        for start, hours in arrival_hours.items()
        for step, depth in enumerate([1, None])
    ]
    stream_df = append_and_read_stream(spark, tmp_path / "in", "sensor_rows", rows)
    gaps.start_interpolation(stream_df, str(tmp_path)).awaitTermination()
    statuses = values(gaps.read_interpolated(spark, str(tmp_path)), "row_no", "status")
    assert [status for _, status in statuses] == ["released"] * 2 + [
        "released",
        "held",
    ] * 2
    state_df = spark.read.format("statestore").load(f"{tmp_path}/progress")
    assert values(state_df, "value.groupState.row_no") == [
        [row["row_no"] for row in rows[2:]]
    ]


def test_pairs_streams_and_emits_unmatched_flight_file_after_6_hours(
    spark, tmp_path, monkeypatch
):
    def run_pairing(**arrivals: float) -> list[tuple]:
        files = [
            sensor_file(name.replace("_", "."), "", hours)
            for name, hours in arrivals.items()
        ]
        streams = (
            append_and_read_stream(
                spark,
                tmp_path / ext,
                "segment_files",
                [x for x in files if ext in str(x)],
            )
            for ext in ("sbd", "tbd")
        )
        pairing.start_pairing(*streams, str(tmp_path)).awaitTermination()
        pairs = values(
            pairing.read_pairs(spark, str(tmp_path)), "file_path", "wait_seconds"
        )
        return [(Path(path).stem, wait_seconds) for path, wait_seconds in pairs]

    # Disable the fallback lookup: the stream-stream join alone must match in-order files.
    with monkeypatch.context() as patch:
        original_lookup = pairing._missed_pairs
        patch.setattr(
            pairing, "_missed_pairs", lambda *args: original_lookup(*args).limit(0)
        )
        assert run_pairing(a_sbd=0, b_sbd=1, c_tbd=1, d_sbd=2) == []
        assert run_pairing(b_tbd=7, c_sbd=7) == [
            ("a", None),
            ("b", 6 * HOUR_SECONDS),
            ("c", -6 * HOUR_SECONDS),
        ]
    assert values(pairing.read_pending(spark, str(tmp_path)), "state") == [
        "flight_only"
    ]
    corrected = [
        ("a", HOUR_SECONDS),
        ("b", 6 * HOUR_SECONDS),
        ("c", -6 * HOUR_SECONDS),
        ("e", None),
        ("f", 3 * HOUR_SECONDS),
    ]
    assert run_pairing(a_tbd=1, e_sbd=-9, f_sbd=5, f_tbd=8) == corrected
    assert read_stored_table(tmp_path / "pairs").num_rows == len(corrected) + 1
