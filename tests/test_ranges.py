"""Tests that byte-range reads return the same data as whole-file reads."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftwing.plans.ingest import sql
from driftwing.session import configure_session
from driftwing.sources.inputs import read_input
from driftwing.sources.ranges import header_of, lines_within
from tests.odd_rows import EDGE_CASE_BUILDERS, sensor_file, sensor_text
from tests.support import write_files, write_tables


@given(
    st.lists(st.sampled_from([b"\n", b"\r\n", b" ", b"1", "é".encode()])),
    st.integers(1, 9),
)
def test_splits_of_any_size_return_each_complete_line_exactly_once(tokens, split_size):
    header = b"a: b\n\nx:y\r\nm\n 8\n"
    body = b"".join(tokens)
    file = pa.BufferReader(header + body)
    size = len(header + body)
    splits = [
        lines_within(file, offset, offset + split_size, size)
        for offset in range(len(header), size, split_size)
    ]
    assert header_of(file) == header and b"".join(splits) == body
    assert all(split.endswith(b"\n") for split in list(filter(None, splits))[:-1])


def long_dive_record() -> str:
    """Generate sensor file text covering several dives.

    Includes sparse GPS fixes, duplicate and out-of-order timestamps, and malformed and blank lines.
    """
    rng, lines = np.random.default_rng(2), []
    for i in range(900):
        timestamp = 1673308800 + 30 * (i + int(rng.integers(-1, 2)))
        gps_fix = f"{-6330 + i / 100} 5500" if i % 170 == 5 else "NaN NaN"
        depth = abs(i % 60 - 30) // 2
        lines.append(
            rng.choice(
                [f"{timestamp} {gps_fix} {depth} 3 2 {depth}"] * 20 + ["", "1 garbled"]
            )
        )
    ctd_columns = "sci_water_cond sci_water_temp sci_water_pressure"
    return sensor_text(
        f"m_present_time m_gps_lat m_gps_lon m_depth {ctd_columns}", *lines
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    """Write the edge-case files and one long file to two directories: raw files and a table."""
    texts = [row["file_text"] for row in EDGE_CASE_BUILDERS["dba_files"]()]
    texts += [
        long_dive_record(),
        sensor_text("x", *[" "] * 30),
        sensor_text("x", *[""] * 30, "1"),
    ]
    rows = [sensor_file(f"data/ascii/rt/{i}.dat", text) for i, text in enumerate(texts)]
    raw_dir = tmp_path_factory.mktemp("loose")
    write_files(
        raw_dir / "dba_files", {row["file_path"]: row["file_text"] for row in rows}
    )
    return str(raw_dir), write_tables(tmp_path_factory.mktemp("packed"), dba_files=rows)


@pytest.fixture
def finely(spark):
    """Return a session that splits every file into byte ranges shorter than most of its lines."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.driftwing.pieceBytes", "7")
    session.conf.set("spark.driftwing.blockSeconds", "200")
    return session


def test_single_file_is_read_by_multiple_tasks(spark, folders):
    splits_df = read_input(spark, folders[0], "dba_files", piece_bytes=2000)
    split_stats = splits_df.selectExpr(
        "spark_partition_id()", "rows_before", "length(file_text)"
    ).collect()
    assert (
        len(
            {
                partition_id
                for partition_id, row_offset, _ in split_stats
                if row_offset is not None
            }
        )
        > 2
    )
    assert max(length for *_, length in split_stats) < 2400
