"""Ingest merged sensor files as they arrive, and reload them when they change.

Parsed rows are append-only. The `files` table records the batch that loaded each file's current
version. Readers filter on that batch, so a newer version or a deletion supersedes all rows from
earlier versions.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftwing.functions.times import from_epoch_micros
from driftwing.operators.columns import project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.plans.ingest.loading import parse_files, staged_rows
from driftwing.sensors import SERIES_KEYS
from driftwing.session import run_concurrently
from driftwing.sinks.upserts import UpsertTable
from driftwing.sources.folders import MERGED_FILES
from driftwing.sources.sensor_text import rejects
from driftwing.sources.tables import table_path
from driftwing.streaming.runner import (
    DEFAULT_MIN_BATCHES,
    RowIdentity,
    Source,
    replay_incremental,
    start,
    drain_and_stop,
)
from driftwing.workspace import exists, materialize, empty_dataframe, output_root

_DBA_FILES_SCHEMA = """file_path STRING, deployment STRING, data_mode STRING,
    arrived_at TIMESTAMP_NTZ, file_text STRING"""
_FILE_VERSION_IDENTITY = RowIdentity(["file_path", "version"])
_FILE_KEYS = ["file_path", *SERIES_KEYS]
# The column that identifies the source file in each line-level table.
_FILE_COLUMN_BY_TABLE = {"staged": "source_file", "rejects": "file_path"}


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Aggregate `parse_files` output per file: its `readable` flag, line counts and time range."""
    return summarise(
        parsed,
        [*_FILE_KEYS, "readable"],
        n_rows="count_if(good)",
        n_bad="count_if(NOT good)",
        first_time=from_epoch_micros("min(clock)"),
        last_time=from_epoch_micros("max(clock)"),
    )


def _table(spark: SparkSession, root: str, name: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{root}/{name}", ("file_path",) if name == "files" else ()
    )


def _build_ingest_tables(files: DataFrame) -> dict[str, DataFrame]:
    parsed = materialize(parse_files(files))
    builders = {"staged": staged_rows, "rejects": rejects, "files": summarise_files}
    return {name: build(parsed) for name, build in builders.items()}


def _commit(tables: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Commit a batch, writing `files` last because it makes the other tables' new rows visible."""
    spark = tables["files"].sparkSession
    commits = {
        name: partial(_table(spark, root, name).commit, tables[name], batch_id)
        for name in tables
    }
    run_concurrently(spark, *map(commits.get, _FILE_COLUMN_BY_TABLE))
    commits["files"]()


def start_ingest(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Parse a stream with the `dba_files` schema into the `staged`, `rejects` and `files` tables."""
    return start(
        files,
        lambda batch_df, batch_id: _commit(
            _build_ingest_tables(batch_df), root, batch_id
        ),
        root,
        every,
    )


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    root: str,
    every: str = "1 minute",
    once: bool = False,
) -> StreamingQuery:
    """Ingest the files under `folder` like `start_ingest`, scanning `once` or at the interval `every`.

    Large files are read in byte ranges. Files with unmatched paths are recorded in `rejects`.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        upserts_df = changes_df.where("change != 'withdrawn'")
        tables = _build_ingest_tables(MERGED_FILES.open(upserts_df, folder))
        unmatched_df = project(
            upserts_df.where("deployment IS NULL"),
            "file_path",
            reason="'misplaced_file'",
        )
        tables["rejects"] = tables["rejects"].unionByName(
            unmatched_df, allowMissingColumns=True
        )
        tables["files"] = changes_df.select(_FILE_KEYS).join(
            tables["files"], _FILE_KEYS, "left"
        )
        _commit(tables, root, batch_id)

    change_stream = MERGED_FILES.watch(spark, folder, f"{root}/ledger", once)
    return start(change_stream.drop("file_text"), ingest_batch, root, every)


def ingest_folder(spark: SparkSession, folder: str, root: str) -> None:
    """Resume the folder ingest stream, process one scan of the folder, and stop."""
    drain_and_stop(start_folder_ingest(spark, folder, root, "0 seconds", once=True))


def read_ingested(spark: SparkSession, root: str, table: str = "files") -> DataFrame:
    """Read an ingest output table, keeping only rows from each file's current version."""
    files_table = _table(spark, root, "files")
    if not files_table.next_batch():
        return _build_ingest_tables(
            empty_dataframe(spark, StructType.fromDDL(_DBA_FILES_SCHEMA))
        )[table]
    if table == "files":
        return files_table.current().where("readable IS NOT NULL")
    lines = _table(spark, root, table).versions()
    join_keys = [_FILE_COLUMN_BY_TABLE[table], "batch"]
    latest_batches_df = summarise(
        files_table.versions(), ["file_path"], batch="max(batch)"
    ).toDF(*join_keys)
    return (
        lines.join(materialize_lookup(latest_batches_df), join_keys, "left_semi")
        .select(lines.columns)
        .drop("batch")
    )


def stream_dba_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Ingest new or changed merged sensor files and return the current summary of each file.

    Loose files are read in place, once per version, into tables in `out_dir`. A packed table
    is processed by a separate stream that writes to `{out_dir}/packed`.
    """
    root = output_root(spark, out_dir)
    folder = f"{data_dir}/dba_files"
    output_dirs = []
    if exists(spark, folder):
        ingest_folder(spark, folder, root)
        output_dirs.append(root)
    if exists(spark, table_path(data_dir, "dba_files")) or not output_dirs:
        columns = ("*", "xxhash64(file_text, arrived_at) AS version")
        source = Source(
            spark,
            data_dir,
            "dba_files",
            _FILE_VERSION_IDENTITY,
            columns,
            loose=not output_dirs,
        )
        replay_incremental(source, f"{root}/packed", start_ingest, deliveries)
        output_dirs.append(f"{root}/packed")
    return reduce(DataFrame.union, (read_ingested(spark, path) for path in output_dirs))
