"""Write Parquet datasets that each have their own schema and embedded metadata.

Spark's writer uses one schema for all partitions of a table, but each glider has different sensors,
named and typed by its own configuration. Tasks therefore write part files directly, using each
dataset's *layout*. Parts are staged as hidden files and only those from successful tasks are
committed by renaming, so executor loss cannot produce partial or duplicate output.
"""

import json
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from driftwing.functions.text import identifier
from driftwing.operators.columns import derive, project, summarise
from driftwing.session import task_count
from driftwing.sinks.stores import (
    SPARK_SCHEMA,
    format_path,
    open_file,
    open_store,
    write_atomically,
    iter_group_slices,
)
from driftwing.workspace import materialize, qualify_path, scratch_path

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column that identifies each contiguous range of rows; see `sort_range_partitions`.
RANGE_PARTITION_ID = "_piece"
# Array columns for a row's additional sensor readings, and for readings no variable can store.
LISTED, SPARE = "other_sensors", "spare_readings"
# File metadata key for the dataset description, stored as JSON.
DESCRIPTION = "description"
# File metadata key for the dataset's identifiers and the lineage of each variable.
ORIGINS = "origins"

_ROW_GROUP_BYTES = 64 * 2**20
_BATCH_ROWS = 8192
# Maps each data type to the array its columns are packed into for transfer to Python workers.
_PACKED_COLUMNS = {"float": "_floats", "double": "_doubles"}
_ARROW_TYPES = {
    "double": pa.float64(),
    "float": pa.float32(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "string": pa.string(),
}


def sort_range_partitions(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort within range partitions and add a partition ID so the ranges survive being stored."""
    return derive(
        df.sortWithinPartitions(*sort_cols),
        **{RANGE_PARTITION_ID: "spark_partition_id()"},
    )


def _pack_columns(df: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Pack readings into `_PACKED_COLUMNS`; return the DataFrame and each array's source columns.

    Spark measures every column of an Arrow batch after each row, so fewer columns transfer faster.
    """
    packed_cols, other_cols = {}, []
    for name, dtype in df.dtypes:
        (
            packed_cols.setdefault(_PACKED_COLUMNS[dtype], [])
            if dtype in _PACKED_COLUMNS
            else other_cols
        ).append(name)
    array_exprs = {
        array_col: f"array({', '.join(map(identifier, names))})"
        for array_col, names in packed_cols.items()
    }
    return project(df, *map(identifier, other_cols), **array_exprs), packed_cols


def _unpack_columns(
    batch: pa.RecordBatch, packed_cols: dict[str, list[str]]
) -> pa.RecordBatch:
    unpacked = batch.drop_columns(list(packed_cols))
    for array_col, names in packed_cols.items():
        readings = batch[array_col].flatten()
        row_offsets = np.arange(len(batch)) * len(names)
        for index, name in enumerate(names):
            unpacked = unpacked.append_column(name, readings.take(row_offsets + index))
    return unpacked


def _fits_type(readings: np.ndarray, dtype: pa.DataType) -> np.ndarray:
    if pa.types.is_integer(dtype):
        limit = 2 ** (dtype.bit_width - 1)
        return (readings >= -limit) & (readings < limit) & (readings % 1 == 0)
    return np.abs(readings) <= (
        np.finfo(np.float32).max if dtype == pa.float32() else np.inf
    )


def _iter_readings(batch: pa.RecordBatch, variables: list[dict]) -> Iterator[tuple]:
    """Yield `(row_indices, readings)` for each variable, sorted by row index."""
    if listed_sensors := [
        variable["sensor"] for variable in variables if variable["listed"]
    ]:
        entries = batch[LISTED].flatten()
        parent_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch[LISTED]).fill_null(0)
        )
        sensor_ids = pc.index_in(
            entries.field("sensor"), pa.array(listed_sensors)
        ).to_numpy()
        split_points = np.cumsum(np.bincount(sensor_ids, minlength=len(listed_sensors)))
        indices_by_sensor = dict(
            zip(
                listed_sensors,
                np.split(np.argsort(sensor_ids, kind="stable"), split_points),
            )
        )
    for variable in variables:
        row_indices = np.empty(0, np.int64)
        readings = np.empty(0)
        if variable["in_column"]:
            column = batch[variable["sensor"]]
            row_indices = np.flatnonzero(column.is_valid())
            readings = column.drop_null().to_numpy()
        if variable["listed"]:
            entry_indices = indices_by_sensor[variable["sensor"]]
            row_indices = np.append(row_indices, parent_indices[entry_indices])
            readings = np.append(readings, entries.field("reading").take(entry_indices))
        order = np.argsort(row_indices, kind="stable")
        yield row_indices[order], readings[order].astype(float)


def _typed_columns(batch: pa.RecordBatch, variables: list[dict]) -> dict[str, pa.Array]:
    """Build a column of the declared type for each variable, plus the `SPARE` column.

    `SPARE` holds readings that do not fit the type and a variable's extra readings in the same row.
    """
    columns = {}
    spare_indices = [np.empty(0, np.int64)]
    spare_readings = [("", 0.0)]
    for variable, (row_indices, readings) in zip(
        variables, _iter_readings(batch, variables)
    ):
        dtype = _ARROW_TYPES[variable["value_type"]]
        keep_mask = _fits_type(readings, dtype)
        keep_mask[keep_mask] = np.diff(row_indices[keep_mask], prepend=-1) > 0
        values = np.full(len(batch), np.nan)
        values[row_indices[keep_mask]] = readings[keep_mask]
        columns[variable["name"]] = pa.array(values, from_pandas=True).cast(dtype)
        spare_indices.append(row_indices[~keep_mask])
        spare_readings += [
            (variable["sensor"], reading) for reading in readings[~keep_mask].tolist()
        ]
    row_indices = np.concatenate(spare_indices)
    entries = pa.array(
        spare_readings, pa.struct({"sensor": pa.string(), "reading": pa.float64()})
    )[1:]
    offsets = np.searchsorted(np.sort(row_indices), np.arange(len(batch) + 1)).astype(
        np.int32
    )
    sorted_entries = entries.take(np.argsort(row_indices, kind="stable"))
    return columns | {SPARE: pa.ListArray.from_arrays(offsets, sorted_entries)}


def _apply_layout(
    batch: pa.RecordBatch, passthrough_cols: Sequence[str], layout: dict
) -> pa.RecordBatch:
    variables = layout["variables"] or []
    if layout["typed"]:
        columns = _typed_columns(batch, variables)
    else:
        columns = {
            variable["name"]: batch[variable["sensor"]] for variable in variables
        }
    return pa.record_batch({name: batch[name] for name in passthrough_cols} | columns)


def _with_schema_metadata(schema: pa.Schema, layout: dict) -> pa.Schema:
    """Return the schema with the layout's attributes added as both Arrow and Spark metadata."""
    attributes = {
        variable["name"]: {
            key: value for key, value in variable["attrs"] or () if value is not None
        }
        for variable in layout["variables"] or ()
    }
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    for field in spark_schema:
        field.metadata = attributes.get(field.name, {})
    sources = [{**variable, "attrs": None} for variable in layout["variables"] or ()]
    lineage_json = json.dumps({**layout["names"], "variables": sources})
    return pa.schema(
        [field.with_metadata(attributes.get(field.name, {})) for field in schema],
        {
            DESCRIPTION: layout["about"] or "{}",
            ORIGINS: lineage_json,
            SPARK_SCHEMA: spark_schema.json(),
        },
    )


def _write_part(
    fs: FileSystem, path: str, batches: Iterator[pa.RecordBatch], layout: dict
) -> int:
    first_batch = next(batches)
    buffer = []
    buffered_bytes = 0
    n_rows = 0
    schema = _with_schema_metadata(first_batch.schema, layout)
    with pq.ParquetWriter(path, schema, fs, compression="zstd") as writer:
        for batch in chain([first_batch], batches):
            if buffered_bytes > _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer, schema))
                buffer, buffered_bytes = [], 0
            buffer.append(batch)
            buffered_bytes, n_rows = buffered_bytes + batch.nbytes, n_rows + len(batch)
        writer.write_table(pa.Table.from_batches(buffer, schema))
    return n_rows


def _layout_file(folder: str, key: Iterable[str]) -> str:
    return f"{folder}/{sha256(json.dumps(list(key)).encode()).hexdigest()}"


def _write_empty_part(fs: FileSystem, path: str, like: str) -> None:
    schema = pq.read_schema(like, filesystem=fs)
    pq.write_table(schema.empty_table(), buffer := pa.BufferOutputStream())
    write_atomically(fs, path, [buffer.getvalue()])


def _commit_parts(fs: FileSystem, folder: str, staged_names: list[str]) -> None:
    """Rename staged files to final part names and truncate extra parts from an earlier write."""
    existing_names = {
        info.base_name
        for info in fs.get_file_info(FileSelector(folder, allow_not_found=True))
    }
    part_names = (
        f"part-{index:05d}.parquet" for index in range(len(existing_names) + 1)
    )
    for staged_name, part_name in zip(staged_names, part_names):
        if staged_name in existing_names:
            fs.move(f"{folder}/{staged_name}", f"{folder}/{part_name}")
        elif part_name not in existing_names:
            raise FileNotFoundError(f"A part of {folder} has been lost")
    for part_name in existing_names.intersection(part_names):
        _write_empty_part(
            fs, f"{folder}/{part_name}", like=f"{folder}/part-00000.parquet"
        )


def truncate_datasets(
    datasets_df: DataFrame, root: str, path_templates: Sequence[str]
) -> None:
    """Truncate each dataset in `datasets_df` that exists at one of the `path_templates`.

    This empties its Parquet part files and the text files named after its parent directory.
    """

    def truncate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(root)
        for batch in batches:
            for folder in (
                format_path(template, row)
                for row in batch.to_pylist()
                for template in path_templates
            ):
                text_file_pattern = re.escape(folder.split("/")[-2]) + r"-.*\.(csv|evl)"
                for file in fs.get_file_info(
                    FileSelector(f"{base_path}/{folder}", True)
                ):
                    if re.fullmatch(r"part-\d+\.parquet", file.base_name):
                        _write_empty_part(fs, file.path, like=file.path)
                    elif re.fullmatch(text_file_pattern, file.base_name):
                        write_atomically(fs, file.path, [])
            yield batch

    datasets_df.mapInArrow(truncate_files, datasets_df.schema).write.format(
        "noop"
    ).mode("append").save()


def write_datasets(
    df: DataFrame,
    layouts_df: DataFrame,
    root: str,
    path_template: str,
    group_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    sort_cols: Sequence[str],
    typed: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Write one dataset per `group_cols` key (non-null strings) and return each one's `n_rows`.

    `df` must come from `sort_range_partitions` and is not shuffled. `layouts_df` has one row per
    dataset to overwrite, including datasets that are now empty. It contains the columns used by the
    `str.format` template `path_template`, the description `about`, and `variables`: the `name`,
    `attrs` and source column `sensor` of each output column after `passthrough_cols`. If `typed`,
    each variable also has a `value_type` and flags for whether its readings are in a dedicated
    column (`in_column`), in the `LISTED` array (`listed`), or both.

    Set `ordered` if the partitions were stored sorted, so tasks stream rows without buffering them
    for a sort.
    """
    spark, group_cols, root = (
        df.sparkSession,
        list(group_cols),
        qualify_path(df.sparkSession, root),
    )
    key_schema = ", ".join(f"{name} STRING" for name in group_cols)
    packed_df, packed_cols = _pack_columns(
        df
        if ordered
        else df.sortWithinPartitions(*group_cols, RANGE_PARTITION_ID, *sort_cols)
    )

    def write_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_store(scratch_dir)
        for batch in batches:
            layouts = [
                {**row, "folder": format_path(path_template, row), "typed": typed}
                for row in batch.to_pylist()
            ]
            for layout in layouts:
                layout["names"] = {name: layout[name] for name in group_cols}
                layout_path = _layout_file(folder, map(layout.get, group_cols))
                write_atomically(fs, layout_path, [json.dumps(layout).encode()])
            folders = pa.array([layout["folder"] for layout in layouts], pa.string())
            yield batch.select(group_cols).append_column("folder", folders)

    def write_staged_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(root)
        unpacked = (_unpack_columns(batch, packed_cols) for batch in batches)
        slices = (
            batch[start : start + _BATCH_ROWS]
            for batch in unpacked
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        for (*key, partition_id), chunks in groupby(
            iter_group_slices(slices, [*group_cols, RANGE_PARTITION_ID]), itemgetter(0)
        ):
            with open_file(_layout_file(scratch_dir, key)) as file:
                layout = json.loads(file.read())
            (_, first_chunk), staged_name = next(chunks), f".draft-{uuid.uuid4().hex}"
            output_batches = (
                _apply_layout(chunk, passthrough_cols, layout)
                for _, chunk in chain([(key, first_chunk)], chunks)
            )
            fs.create_dir(folder := f"{base_path}/{layout['folder']}")
            n_rows = _write_part(fs, f"{folder}/{staged_name}", output_batches, layout)
            manifest_entry = first_chunk.select(
                [*group_cols, RANGE_PARTITION_ID, *sort_cols]
            )[:1]
            yield manifest_entry.append_column("draft", [staged_name]).append_column(
                "n", [n_rows]
            )

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(root)
        for batch in batches:
            for folder, staged_names in zip(
                batch["folder"].to_pylist(), batch["drafts"].to_pylist()
            ):
                _commit_parts(fs, f"{base_path}/{folder}", staged_names)
            yield batch.select([*group_cols, "n_rows"])

    with scratch_path(spark) as scratch_dir:
        targets_df = materialize(
            layouts_df.mapInArrow(write_layouts, f"{key_schema}, folder STRING")
        )
        manifest_schema = project(
            df,
            *group_cols,
            RANGE_PARTITION_ID,
            *sort_cols,
            draft="string(NULL)",
            n="bigint(NULL)",
        ).schema
        manifest_df = packed_df.mapInArrow(write_staged_parts, manifest_schema)
        combined_df = manifest_df.unionByName(targets_df, allowMissingColumns=True)
        ordered = f"if(draft IS NULL, NULL, struct({', '.join([RANGE_PARTITION_ID, *sort_cols])}, draft))"
        datasets_df = summarise(
            combined_df.repartition(task_count(df), *group_cols),
            group_cols,
            folder="max(folder)",
            n_rows="coalesce(sum(n), 0)",
            drafts=f"sort_array(collect_list({ordered})).draft",
        )
        return materialize(
            datasets_df.mapInArrow(commit, f"{key_schema}, n_rows BIGINT")
        )
