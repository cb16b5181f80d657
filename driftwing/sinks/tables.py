"""Parquet table and report writers. Results are read back from storage to avoid recomputation."""

import json
import logging
from collections.abc import Sequence
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import parent_directory, identifier
from driftwing.operators.columns import derive, project
from driftwing.session import run_concurrently, task_count
from driftwing.sources.tables import is_complete, schema_marker_path, read_partitions
from driftwing.workspace import (
    exists,
    materialize,
    empty_dataframe,
    read_back,
    read_text,
    write_counted,
    write_text,
)

log = logging.getLogger(__name__)

_PENDING = "_pending.json"
_WRITES_AT_ONCE = 32


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored table."""
    rows.write.mode("overwrite").parquet(path)
    return read_back(rows, path)


def write_report(
    rows: DataFrame,
    root: str,
    name: str,
    warn: bool = False,
    covered: DataFrame | None = None,
) -> int:
    """Write `rows` to `{root}/reports/{name}` and return the row count.

    If `warn` is set, a non-empty report logs a warning.

    If `covered` is given, the report is partitioned by its columns and only the partitions it
    lists are replaced. These are so small that Spark would write them all in a single task, so
    the rows are repartitioned first.
    """
    path = f"{root}/reports/{name}"
    if covered is None:
        count = write_counted(rows, path=path).n_rows
    else:
        staged = write_counted(rows)
        count = staged.n_rows
        if count or exists(rows.sparkSession, path):
            indexed_df = derive(staged.rows, _row="_metadata.row_index")
            output_df = repartition_for_write(
                indexed_df, *covered.columns, "_row"
            ).drop("_row")
            write_partitions(output_df, path, covered.columns, covered=covered)
        else:
            write_schema_sidecar(rows, path, covered.columns)
    level = logging.WARNING if warn and count else logging.INFO
    log.log(
        level, "%s: %d, listed in %s", name.replace("_", " ").capitalize(), count, path
    )
    return count


def repartition_for_write(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition by range so that small table partitions get one file and large ones get many.

    `order` must start with the partition columns. Sampling the range bounds costs an extra scan.
    """
    return rows.repartitionByRange(task_count(rows), *order)


def write_schema_sidecar(
    rows: DataFrame, path: str, folders: Sequence[str] = (), name: str = "table"
) -> None:
    """Write the schema to a sidecar file so the table is readable even without data files."""
    sidecar = {"schema": rows.schema.jsonValue(), "folders": list(folders)}
    write_text(rows.sparkSession, schema_marker_path(path, name), json.dumps(sidecar))


def _list_partition_files(rows: DataFrame, path: str, covered: DataFrame) -> DataFrame:
    """List the non-empty files in the `covered` partitions of the target table for `rows`."""
    # Spark reads an empty-string partition value back as null.
    keys = {name: f"coalesce({name}, '')" for name in covered.columns}
    files_df = project(
        read_back(rows, path), **keys, file="_metadata.file_path"
    ).distinct()
    return files_df.join(covered, covered.columns, "left_semi").select("file")


def write_partitions(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[str] = (),
    covered: DataFrame | None = None,
) -> None:
    """Overwrite the partitions at `path` that appear in `rows`, leaving the others unchanged.

    `folders` names the partition columns. `covered` holds values of the leading ones, such as the
    deployments in a job's input. All matching partitions are replaced, even if they get no rows.

    Each file is sorted by `order`. Rows are not shuffled; if they are already range-partitioned,
    as by `repartition_for_write`, the files within a partition are ordered too. The schema
    sidecar is written last and doubles as the completion marker.

    Dynamic overwrite replaces partitions serially on the driver, so new tables use append mode.
    """
    table_exists = exists(rows.sparkSession, path)
    clear_stale = table_exists and covered is not None
    old_files_df = (
        materialize(_list_partition_files(rows, path, covered)) if clear_stale else None
    )
    (
        rows.sortWithinPartitions(*folders, *order)
        .write.mode("overwrite" if table_exists else "append")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )
    if clear_stale:
        stale_df = project(
            old_files_df.intersect(_list_partition_files(rows, path, covered)),
            parent_directory("file"),
        )
        empty_df = empty_dataframe(rows.sparkSession, rows.drop(*folders).schema)
        stale_dirs = materialize(stale_df.distinct()).toLocalIterator()
        writes = (
            partial(write_table, empty_df, unquote(directory))
            for [directory] in stale_dirs
        )
        for write_batch in batched(writes, _WRITES_AT_ONCE):
            run_concurrently(rows.sparkSession, *write_batch)
    write_schema_sidecar(rows, path, folders)


def replace_partitions(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[str] = (),
    covered: DataFrame | None = None,
) -> DataFrame:
    """Run `write_partitions` and read back the `covered` partitions, or all if none are given."""
    needs_filter = covered is not None and exists(rows.sparkSession, path)
    write_partitions(rows, path, folders, order, covered)
    stored_df = read_partitions(rows.sparkSession, path)
    return within(stored_df, covered) if needs_filter else stored_df


def within(rows: DataFrame, covered: DataFrame) -> DataFrame:
    """Semi-join `rows` with `covered`, preserving the column order."""
    return rows.join(covered, covered.columns, "left_semi").select(
        *map(identifier, rows.columns)
    )


def union_retained_rows(
    rows: DataFrame, path: str, covered: DataFrame, retained_keys: DataFrame
) -> DataFrame:
    """Union `rows` with the stored rows in the `covered` partitions that match `retained_keys`.

    The retained rows are materialized so they survive the overwrite of those partitions.
    """
    if not is_complete(rows.sparkSession, path):
        return rows
    stored_df = within(read_partitions(rows.sparkSession, path), covered)
    return rows.unionByName(materialize(within(stored_df, retained_keys)))


def update_partitions(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[str] = (),
    remarks: Sequence[str] = (),
) -> DataFrame:
    """Overwrite partitions with rows derived from the same table.

    An interrupted overwrite would destroy the source data, so the rows are first written in full
    to a journal next to the table, which `recover_pending_update` can always replay.

    Returns the journal, which has far fewer files than the table. The columns listed in `remarks`
    are stored only in the journal.
    """
    journal_df = write_table(rows, f"{path}-journal")
    write_text(
        rows.sparkSession, f"{path}/{_PENDING}", json.dumps([folders, order, *remarks])
    )
    _apply_journal(rows.sparkSession, path)
    return journal_df


def _apply_journal(spark: SparkSession, path: str) -> None:
    marker_path = f"{path}/{_PENDING}"
    if exists(spark, marker_path) and (pending := read_text(spark, marker_path)):
        folders, order, *remarks = json.loads(pending)
        write_partitions(
            spark.read.parquet(f"{path}-journal").drop(*remarks), path, folders, order
        )
        write_text(spark, marker_path, "")


def recover_pending_update(spark: SparkSession, path: str) -> DataFrame:
    """Complete a pending `update_partitions`, if there is one, and return the table."""
    _apply_journal(spark, path)
    return read_partitions(spark, path)
