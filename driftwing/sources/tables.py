"""Read Parquet tables. Tables in a data folder are stored at `{data_dir}/{name}.parquet`."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from driftwing.functions.text import identifier
from driftwing.operators.columns import project
from driftwing.session import configure_session
from driftwing.workspace import escape_glob, exists, read_text


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def schema_marker_path(path: str, name: str) -> str:
    """Return the path of the schema marker that `write_partitions` writes on completion."""
    return f"{path}/_{name}.json"


def is_complete(spark: SparkSession, path: str, name: str = "table") -> bool:
    """Return whether `write_partitions` has finished writing the table at `path`."""
    return exists(spark, schema_marker_path(path, name))


def read_stored_schema(
    spark: SparkSession, path: str, name: str = "table"
) -> StructType:
    """Read a table's schema from its schema marker."""
    return StructType.fromJson(
        json.loads(read_text(spark, schema_marker_path(path, name)))["schema"]
    )


def _scan(reader: DataFrameReader, path: str, files: Sequence[str]) -> DataFrame:
    if not files:
        return reader.parquet(path)
    return reader.option("basePath", path).parquet(
        *(escape_glob(f"{path}/{x}") for x in files)
    )


def read_partitions(
    spark: SparkSession, path: str, name: str = "table", files: Sequence[str] = ()
) -> DataFrame:
    """Read a table with the exact schema that `write_partitions` recorded, even if it is empty."""
    metadata = json.loads(read_text(spark, schema_marker_path(path, name)))
    schema = StructType.fromJson(metadata["schema"])
    # Spark reads empty-string partition values back as null.
    columns = (
        (
            f"coalesce({column}, '') AS {column}"
            if column in metadata["folders"]
            else identifier(column)
        )
        for column in schema.names
    )
    return project(
        _scan(configure_session(spark).read.schema(schema), path, files), *columns
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read the named table, whether it was written by this library or by another tool.

    If `files` is given, only those file or folder paths within the table are listed and read.
    """
    path = table_path(data_dir, name)
    if is_complete(spark, path):
        return read_partitions(spark, path, files=files)
    return _scan(configure_session(spark).read, path, files)
