"""Write text files with exact names, for programs that cannot read a directory of part files.

Lines are range-partitioned, sorted and formatted, so a large file is spread over many tasks. Rows
already stored in range partitions are not shuffled again. Each task spools its segments to a shared
directory. A second stage then concatenates each file's segments using small copy buffers. Files are
renamed into place only once complete, so executor loss or a rerun cannot leave partial or
duplicate output.
"""

import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from driftwing.operators.columns import project, summarise
from driftwing.session import task_count
from driftwing.sinks.datasets import RANGE_PARTITION_ID, sort_range_partitions
from driftwing.sinks.stores import (
    format_path,
    open_store,
    write_atomically,
    iter_group_slices,
)
from driftwing.workspace import make_folder, materialize, scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BUFFER_BYTES = 8 * 2**20
# Metadata for a spooled segment, in addition to its group and first-line sort key (`_place`).
_SEGMENT_SCHEMA = dict(
    kind="BIGINT", spool="STRING", start="BIGINT", stop="BIGINT", n_lines="BIGINT"
)


@dataclass(frozen=True)
class TextFile:
    """Specification of a text file to write for each group.

    `path` is a `str.format` template over the group columns, `line` is a SQL expression, and
    `header` is the header text, in which `{n_lines}` is replaced with the data line count.
    """

    path: str
    line: str
    header: str = ""


def _concat_lines(lines: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return pc.binary_join(list_array, pa.scalar("", lines.type))[0].as_buffer()


def _spool_lines(
    batches: Iterator[pa.RecordBatch],
    spool_dir: str,
    group_cols: Sequence[str],
    n_kinds: int,
) -> Iterator[pa.RecordBatch]:
    """Write this task's lines to one spool per file spec and yield each segment's metadata."""
    fs, spool_dir = open_store(spool_dir)
    names = [uuid.uuid4().hex for _ in range(n_kinds)]
    with ExitStack() as stack:
        spools = [
            stack.enter_context(fs.open_output_stream(f"{spool_dir}/{n}"))
            for n in names
        ]
        for _, slices in groupby(
            iter_group_slices(batches, [*group_cols, RANGE_PARTITION_ID]), itemgetter(0)
        ):
            starts, n_lines, keys = [spool.tell() for spool in spools], 0, {}
            for _, batch in slices:
                keys = keys or {
                    name: batch[name].take([0] * n_kinds)
                    for name in (*group_cols, "_place")
                }
                n_lines += len(batch)
                for kind, spool in enumerate(spools):
                    spool.write(_concat_lines(batch[f"_line_{kind}"]))
            stops = [spool.tell() for spool in spools]
            metadata = (list(range(n_kinds)), names, starts, stops, [n_lines] * n_kinds)
            yield pa.RecordBatch.from_pydict(
                keys | dict(zip(_SEGMENT_SCHEMA, metadata))
            )


def _assemble_files(
    batches: Iterator[pa.RecordBatch],
    spool_dir: str,
    root: str,
    file_specs: Sequence[TextFile],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's header and spooled segments and write them to the final path."""
    spool_fs, spool_dir = open_store(spool_dir)
    output_fs, root = open_store(root)

    def iter_chunks(header: str, segments: list[dict]) -> Iterator[bytes]:
        yield f"{header}\n".encode() if header else b""
        for segment in segments:
            with spool_fs.open_input_file(f"{spool_dir}/{segment['spool']}") as spool:
                for offset in range(
                    segment["start"], segment["stop"], COPY_BUFFER_BYTES
                ):
                    yield spool.read_at(
                        min(COPY_BUFFER_BYTES, segment["stop"] - offset), offset
                    )

    for batch in batches:
        for target in batch.to_pylist():
            spec, segments = file_specs[target["kind"]], target.pop("stretches")
            header = spec.header.replace("{n_lines}", str(target["n_lines"]))
            path = f"{root}/{format_path(spec.path, target)}"
            if segments or output_fs.get_file_info(path).is_file:
                write_atomically(output_fs, path, iter_chunks(header, segments))
        yield batch.drop_columns("stretches")


def write_text_files(
    df: DataFrame,
    root: str,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    *file_specs: TextFile,
    covered: DataFrame | None = None,
    homes: DataFrame | None = None,
) -> DataFrame:
    """Write one file per spec and group. `group_cols` must be non-null string columns.

    Lines are sorted by `sort_cols`. If the first is `RANGE_PARTITION_ID`, `df` must be stored
    output of `sort_range_partitions` and is not shuffled. Otherwise it is sampled before the
    shuffle, so pass a materialized table. If `homes` is given, only its groups are written, and
    path templates may use its additional columns.

    Returns one row per file: the group columns, `kind` (its index in `file_specs`) and `n_lines`.
    If a group in `covered` has files from an earlier run but no rows now, those files are
    rewritten without data lines.
    """
    spark, group_cols = df.sparkSession, list(group_cols)
    line_exprs = {
        f"_line_{kind}": rf"concat({spec.line}, '\n')"
        for kind, spec in enumerate(file_specs)
    }
    if sort_cols[0] == RANGE_PARTITION_ID:
        sorted_df = df.sortWithinPartitions(*group_cols, *sort_cols)
        sort_key = f"struct({', '.join(sort_cols)})"
    else:
        sorted_df = sort_range_partitions(
            df.repartitionByRange(*group_cols, *sort_cols), *group_cols, *sort_cols
        )
        sort_key = RANGE_PARTITION_ID
    lines_df = project(
        sorted_df, *group_cols, RANGE_PARTITION_ID, _place=sort_key, **line_exprs
    )
    segment_cols = {
        name: f"CAST(NULL AS {dtype})" for name, dtype in _SEGMENT_SCHEMA.items()
    }
    with scratch_path(spark) as spool_dir:
        make_folder(spark, spool_dir)
        segments_df = lines_df.mapInArrow(
            lambda batches: _spool_lines(
                batches, spool_dir, group_cols, len(file_specs)
            ),
            project(lines_df, *group_cols, "_place", **segment_cols).schema,
        )
        if covered is not None:
            kind_expr = f"explode(sequence(0L, {len(file_specs) - 1})) AS kind"
            placeholders_df = project(covered, *group_cols, kind_expr, n_lines="0L")
            segments_df = segments_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
        segment_expr = "if(spool IS NULL, NULL, struct(_place, struct(spool, start, stop) AS spooled))"
        targets_df = summarise(
            segments_df.repartition(task_count(df), *group_cols, "kind"),
            [*group_cols, "kind"],
            n_lines="sum(n_lines)",
            stretches=f"sort_array(collect_list({segment_expr})).spooled",
        )
        targets_df = targets_df if homes is None else targets_df.join(homes, group_cols)
        written_df = targets_df.mapInArrow(
            lambda batches: _assemble_files(batches, spool_dir, root, file_specs),
            targets_df.drop("stretches").schema,
        )
        return materialize(written_df).where("n_lines > 0")


def write_whole_files(files_df: DataFrame, root: str, path: str) -> None:
    """Write each row's `file_text` to `path`, a `str.format` template over its other columns."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(root)
        for batch in batches:
            for row, text in zip(
                batch.drop_columns("file_text").to_pylist(), batch["file_text"]
            ):
                write_atomically(
                    fs, f"{base_path}/{format_path(path, row)}", [text.as_buffer()]
                )
            yield pa.RecordBatch.from_pydict({"n_files": [len(batch)]})

    files_df.mapInArrow(write_batches, "n_files BIGINT").write.format("noop").mode(
        "append"
    ).save()
