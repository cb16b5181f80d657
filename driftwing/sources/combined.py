"""Read Parquet files with differing columns, types and attributes as a single dataset.

Tasks read the file footers into a table, where Spark merges the schemas. Each variable gets the
narrowest type compatible with all files and keeps only its non-conflicting attributes. Only the
merged list of variables is collected to the driver.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from driftwing.functions.text import quote
from driftwing.functions.times import day_bounds, in_date_range
from driftwing.operators.columns import derive, project, summarise
from driftwing.session import task_count
from driftwing.sinks.stores import SPARK_SCHEMA, open_store
from driftwing.sources.folders import VISIBLE_FILE_FILTER, list_files
from driftwing.workspace import escape_glob, materialize, qualify_path, write_counted

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reject datasets with more variables than this, to limit what is collected to the driver.
MAX_VARIABLES = 50_000

_FOOTER_SCHEMA = """file_path STRING, metadata MAP<STRING, STRING>,
    variables ARRAY<STRUCT<name STRING, stored_as STRING, value_type STRING, type_json STRING,
                           attrs MAP<STRING, STRING>>>,
    row_groups ARRAY<STRUCT<n_rows BIGINT, n_bytes BIGINT,
                            earliest TIMESTAMP_NTZ, latest TIMESTAMP_NTZ>>"""
_BATCH_CELLS = 2**20
# Maps each target type to the types that can be widened to it, narrowest first.
_TYPE_WIDENING = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "float": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
}


def _extract_variables(schema: pa.Schema) -> Iterator[tuple]:
    """Yield field types and attributes from the embedded Spark schema, falling back to Arrow's."""
    spark_json = (schema.metadata or {}).get(SPARK_SCHEMA.encode())
    for field in StructType.fromJson(json.loads(spark_json)) if spark_json else schema:
        dtype = (
            field.dataType
            if spark_json
            else from_arrow_type(field.type, prefer_timestamp_ntz=True)
        )
        attrs = [
            (k, v if isinstance(v, str | bytes) else json.dumps(v))
            for k, v in _metadata_items(field)
        ]
        yield field.name, field.name, dtype.simpleString(), dtype.json(), attrs


def _metadata_items(field_or_schema: pa.Field | pa.Schema | StructField) -> list[tuple]:
    return list((field_or_schema.metadata or {}).items())


def _iter_row_group_stats(
    footer: pq.FileMetaData, time_col: str | None
) -> Iterator[tuple]:
    indices = [
        i for i in range(footer.num_columns) if footer.schema.column(i).path == time_col
    ]
    for group in map(footer.row_group, range(footer.num_row_groups)):
        stats = group.column(indices[0]).statistics if indices else None
        time_range = (
            (stats.min, stats.max) if stats and stats.has_min_max else (None, None)
        )
        yield group.num_rows, group.total_byte_size, *time_range


def read_footers(
    files_df: DataFrame, root: str, time_col: str | None = None
) -> DataFrame:
    """Materialize `metadata`, `variables` and `row_groups` for each `file_path` under `root`.

    Row groups include the `earliest` and `latest` value of `time_col` where statistics exist.
    """
    schema, root = StructType.fromDDL(_FOOTER_SCHEMA), qualify_path(
        files_df.sparkSession, root
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(root)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with pq.ParquetFile(f"{base_path}/{path}", filesystem=fs) as file:
                file_schema, groups = file.schema_arrow, list(
                    _iter_row_group_stats(file.metadata, time_col)
                )
            metadata = [
                (k.decode(), v.decode(errors="replace"))
                for k, v in _metadata_items(file_schema)
            ]
            user_metadata = [
                (key, value) for key, value in metadata if key != SPARK_SCHEMA
            ]
            yield pa.record_batch(
                [
                    [path],
                    [user_metadata],
                    [list(_extract_variables(file_schema))],
                    [groups],
                ],
                arrow_schema,
            )

    paths_df = files_df.select("file_path").repartition(task_count(files_df))
    return materialize(paths_df.mapInArrow(read_partition, schema))


def widest_type_sql(types: str) -> str:
    """Build SQL for the common supertype of an array of distinct types, or null if none exists."""
    numeric_cases = " ".join(
        f"WHEN forall({types}, x -> x IN ({', '.join(map(quote, (name, *narrower)))})) THEN '{name}'"
        for name, narrower in _TYPE_WIDENING.items()
    )
    string_case = f"WHEN array_contains({types}, 'string') THEN 'string'"
    return (
        f"CASE WHEN size({types}) = 1 THEN {types}[0] {string_case} {numeric_cases} END"
    )


def merge_attributes(
    df: DataFrame, keys: Sequence[str], attrs: str = "attrs"
) -> DataFrame:
    """Merge the `attrs` maps by `keys`, dropping conflicts and listing their names in `dropped`.

    Both outputs are sorted by name. Missing or null attributes do not count as conflicts.
    """
    entries_df = project(df, *keys, f"explode_outer({attrs}) AS (attr, text)")
    attrs_df = summarise(
        entries_df, [*keys, "attr"], text="min(text)", same="min(text) = max(text)"
    )
    return summarise(
        attrs_df,
        keys,
        attrs="map_from_entries(sort_array(collect_list(if(same, struct(attr, text), NULL))))",
        dropped="sort_array(collect_list(if(NOT same, attr, NULL)))",
    )


def reconcile_variables(
    variables: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate by `keys` into distinct `types`, a widened `value_type` and merged attributes."""
    types_df = summarise(variables, keys, types="collect_set(value_type)", **extra_aggs)
    widened_df = derive(types_df, value_type=widest_type_sql("types"))
    return widened_df.join(merge_attributes(variables, keys), list(keys))


def _conform_to_schema(
    batch: pa.RecordBatch, stored_names: dict[str, str], schema: pa.Schema
) -> pa.RecordBatch:
    def conform_column(field: pa.Field) -> pa.Array:
        if field.name.lower() not in stored_names:
            return pa.nulls(len(batch), field.type)
        return batch[stored_names[field.name.lower()]].cast(field.type, safe=False)

    return pa.record_batch([*map(conform_column, schema)], schema)


@dataclass(frozen=True)
class DataSet:
    """Parquet files described by `read_footers` output, exposing each variable under its `name`."""

    root: str
    footers: DataFrame

    @cached_property
    def variables(self) -> list:
        """The `reconcile_variables` rows in column order, with names matched case-insensitively."""
        variables_df = project(
            self.footers, "posexplode(variables) AS (place, variable)"
        )
        variables_df = project(
            variables_df, "place", "variable.*", key="lower(variable.name)"
        )
        min_aggs = {name: f"min({name})" for name in ("place", "name", "type_json")}
        merged = write_counted(reconcile_variables(variables_df, ["key"], **min_aggs))
        if merged.n_rows > MAX_VARIABLES:
            raise ValueError(
                f"The files below {self.root} have {merged.n_rows} different columns"
            )
        return sorted(
            merged.rows.collect(), key=lambda variable: (variable.place, variable.name)
        )

    @cached_property
    def schema(self) -> StructType:
        """The merged schema, with variable attributes as field metadata."""
        fields = []
        for variable in self.variables:
            if variable.value_type is None:
                raise ValueError(
                    f"No type holds {variable.name} as {' and '.join(variable.types)}"
                )
            field_json = {"name": variable.name, "type": json.loads(variable.type_json)}
            fields.append(
                StructField.fromJson(field_json | {"metadata": variable.attrs})
            )
            if len(variable.types) > 1:
                fields[-1].dataType = DataType.fromDDL(variable.value_type)
        return StructType(fields).toNullable()

    def row_groups(self, days: tuple[date, date] | None = None) -> DataFrame:
        """Return the non-empty row groups, pruned to those that may overlap `days` if given."""
        groups_df = project(
            self.footers, "*", "posexplode(row_groups) AS (number, row_group)"
        )
        groups_df = project(
            groups_df, "file_path", "variables", "number", "row_group.*"
        )
        if days:
            start, end = day_bounds(*days)
            groups_df = groups_df.where(
                f"coalesce(latest >= {start} AND earliest < {end}, true)"
            )
        return groups_df.where("n_rows > 0")

    def rows(
        self,
        columns: Sequence[str] | None = None,
        days: tuple[date, date] | None = None,
        time_col: str = "time",
    ) -> DataFrame:
        """Read all rows, or those in a range of whole `days`, filling missing variables with null.

        Only the requested `columns` are read, and only from row groups that may overlap `days`.
        """
        schema = (
            StructType([self.schema[name] for name in columns])
            if columns
            else self.schema
        )
        arrow_schema = to_arrow_schema(schema)
        root = qualify_path(self.footers.sparkSession, self.root)
        batch_size = max(_BATCH_CELLS // len(arrow_schema), 1)

        def read_row_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = open_store(root)
            for group in (group for batch in batches for group in batch.to_pylist()):
                stored_names = dict(
                    zip(map(str.lower, group["name"]), group["stored_as"])
                )
                read_cols = [
                    stored_names[name]
                    for name in map(str.lower, arrow_schema.names)
                    if name in stored_names
                ]
                with pq.ParquetFile(
                    f"{base_path}/{group['file_path']}", filesystem=fs
                ) as file:
                    for batch in file.iter_batches(
                        batch_size, [group["number"]], read_cols
                    ):
                        yield _conform_to_schema(batch, stored_names, arrow_schema)

        groups_df = self.row_groups(days)
        [n_bytes] = project(groups_df, "sum(n_bytes)").first()
        splits_df = project(
            groups_df, "file_path", "number", "variables.name", "variables.stored_as"
        )
        result_df = splits_df.repartition(
            task_count(splits_df, n_bytes or 0)
        ).mapInArrow(read_row_groups, schema)
        return result_df.where(in_date_range(time_col, *days)) if days else result_df


def read_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet files under `folder` into one DataFrame, merging schemas with `DataSet`.

    Uses Spark's native reader when no type needs widening, which preserves predicate pushdown.
    """
    dataset = DataSet(
        folder,
        read_footers(list_files(spark, folder).where(VISIBLE_FILE_FILTER), folder),
    )
    if not dataset.variables:
        raise FileNotFoundError(f"There are no Parquet files below {folder}")
    if any(len(variable.types) > 1 for variable in dataset.variables):
        return dataset.rows()
    reader = spark.read.schema(dataset.schema).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(folder))
