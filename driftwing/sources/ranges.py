"""Read sensor text files of any size in parallel, using byte-range splits.

A data line belongs to the split in which it starts. The file's header is prepended to each split,
so it can be parsed as a standalone sensor file by the same parser. Numbering rows also requires the
count of lines in earlier splits, so reading takes two passes: the first counts the lines in each
split, and the second receives the running total as `rows_before`.
"""

import io
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwing.operators.columns import derive, project
from driftwing.session import task_count
from driftwing.sinks.stores import open_store
from driftwing.sources.sensor_text import (
    BODY_LINES_SQL,
    ROW_OFFSET_COLUMN,
    parse_header,
)
from driftwing.workspace import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every split includes the header. A file is unreadable unless its label lines end within this limit.
MAX_HEADER_BYTES = 8 * 2**20
_BATCH_BYTES = 16 * 2**20
_PROBE_BYTES = 2**16


def file_bytes_column(
    root: str, read_fn: Callable[..., bytes], *arg_cols: str
) -> Column:
    """Return a binary column that calls `read_fn` with each row's opened `file_path` and `arg_cols`.

    The value is null if the file was deleted after it was listed.
    """

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        store, base_path = open_store(root)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for path, *args in map(dict.values, batch.to_pylist()):
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                buffer.append(
                    _read_if_exists(store, f"{base_path}/{path}", read_fn, args)
                )
                buffered_bytes += len(buffer[-1] or b"")
            yield pa.array(buffer, pa.binary())

    return F.arrow_udf(read_batches, "BINARY")(F.struct("file_path", *arg_cols))


def _read_if_exists(
    store, path: str, read_fn: Callable[..., bytes], args: list
) -> bytes | None:
    try:
        with store.open_input_file(path) as file:
            return read_fn(file, *args)
    except FileNotFoundError:
        return None


def header_of(file: pa.NativeFile) -> bytes:
    """Read the header through the third label line, or return empty bytes if that is not found."""
    buffer = io.BytesIO(file.read(MAX_HEADER_BYTES))
    n_labels = 0
    for line in buffer:
        first_field = (
            line.replace(b"\r\n", b"\n")
            .replace(b"\t", b" ")
            .strip(b" \n")
            .split(b" ")[0]
        )
        n_labels += bool(first_field) and (
            n_labels > 0 or not first_field.endswith(b":")
        )
        if n_labels == 3 and buffer.tell() < MAX_HEADER_BYTES:
            return buffer.getvalue()[: buffer.tell()]
    return b""


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after `position`, capped at `limit`."""
    for offset in range(position - 1, limit, _PROBE_BYTES):
        if (
            newline_index := file.read_at(
                min(_PROBE_BYTES, limit - offset), offset
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index + 1
    return limit


def lines_within(file: pa.NativeFile, start: int, stop: int, size: int) -> bytes:
    """Read the complete lines that start in `[start, stop)`, within the file's first `size` bytes."""
    size = min(size, file.size())
    first_line_offset = _find_line_start(file, start, min(stop, size))
    if first_line_offset == min(stop, size):
        return b""
    return file.read_at(
        _find_line_start(file, stop, size) - first_line_offset, first_line_offset
    )


def _with_range_text(ranges_df: DataFrame, root: str, n_partitions: int) -> DataFrame:
    lines_col = file_bytes_column(root, lines_within, "_start", "_stop", "size_bytes")
    text_col = F.make_valid_utf8(F.concat("_header", lines_col).cast("string"))
    return derive(
        ranges_df.repartition(n_partitions, "file_path", "_start"), file_text=text_col
    )


def read_splits(
    files: DataFrame, root: str, piece_bytes: int, total_bytes: int
) -> DataFrame:
    """Read the listed files as one row per split, with `file_text` and `rows_before`.

    `files` needs `file_path`, relative to the qualified `root`, and `size_bytes`, summing to
    `total_bytes`. Empty splits are dropped, but an unreadable file or one with no data lines keeps one.
    """
    n_partitions = task_count(files, total_bytes)
    passthrough_cols = [*files.columns, "_header"]
    headers_df = derive(
        files.repartition(n_partitions, "file_path"),
        _header=file_bytes_column(root, header_of),
    )
    parsed_headers_df = parse_header(
        derive(headers_df, file_text="make_valid_utf8(string(_header))")
    )
    body_offsets_sql = (
        f"sequence(bigint(length(_header)), size_bytes - 1, {piece_bytes})"
    )
    start_offsets_sql = f"if(readable AND length(_header) < size_bytes, {body_offsets_sql}, array(size_bytes))"
    ranges_df = project(
        parsed_headers_df,
        *passthrough_cols,
        _start=f"explode_outer({start_offsets_sql})",
    )
    ranges_df = derive(ranges_df, _stop=f"_start + {piece_bytes}")

    parsed_splits_df = parse_header(_with_range_text(ranges_df, root, n_partitions))
    line_counts_df = project(
        parsed_splits_df,
        *ranges_df.columns,
        _lines=f"coalesce(array_size({BODY_LINES_SQL}), 0)",
    )
    window_sql = "OVER (PARTITION BY file_path ORDER BY _start)"
    row_offsets_df = derive(
        line_counts_df,
        _last=f"lead(_start) {window_sql} IS NULL",
        **{ROW_OFFSET_COLUMN: f"sum(_lines) {window_sql} - _lines"},
    )
    splits_df = materialize(
        row_offsets_df.where(f"_lines > 0 OR (_last AND {ROW_OFFSET_COLUMN} = 0)")
    )
    return _with_range_text(splits_df, root, n_partitions).select(
        *files.columns, "file_text", ROW_OFFSET_COLUMN
    )
