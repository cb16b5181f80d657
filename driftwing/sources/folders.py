"""Read individual input files into rows with the same schema as their packed tables.

Spark's built-in file sources keep the full listing in one process, and skip empty files and names
starting with a dot or an underscore. An empty file indicates a failed transfer that jobs must see,
so this module lists folders on the executors and writes the listing to a table.
"""

import logging
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwing.functions.text import matches, quote
from driftwing.functions.times import from_epoch_micros
from driftwing.operators.columns import derive, project
from driftwing.sensors import SERIES_KEYS
from driftwing.session import configure_session, get_setting, task_count
from driftwing.sinks.stores import open_store
from driftwing.sources.changes import record_listing, watch_files
from driftwing.sources.ranges import file_bytes_column, read_splits
from driftwing.sources.sensor_text import ROW_OFFSET_COLUMN
from driftwing.workspace import materialize, qualify_path, write_counted

log = logging.getLogger(__name__)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOTTLE_SCHEMA = """bottle_id BIGINT, deployment STRING, cast_time STRING,
    depth DOUBLE, density DOUBLE, sal DOUBLE"""
# Matches the files that Spark's readers treat as part of a table.
VISIBLE_FILE_FILTER = "size_bytes > 0 AND NOT file_path RLIKE '(^|/)[._]'"
# Overwrites a merged file whose raw files were deleted. Readers then treat the file as absent.
TOMBSTONE_TEXT = "withdrawn: its raw files are gone\n"

# A null size marks a folder that has not been listed yet.
_ENTRY_SCHEMA = "file_path STRING, size_bytes BIGINT, modified BIGINT"
_LISTING_BATCH_SIZE = 10_000
_TOMBSTONE_SIZE_FILTER = f"size_bytes = {len(TOMBSTONE_TEXT)}"


def _iter_entry_batches(store: FileSystem, folder: str) -> Iterator[list[FileInfo]]:
    """Yield a folder's entries in batches. Local listings are lazy; Arrow loads others in full."""
    if not isinstance(store, LocalFileSystem):
        yield from batched(
            store.get_file_info(FileSelector(folder)), _LISTING_BATCH_SIZE
        )
        return
    with os.scandir(folder) as entries:
        for batch in batched(entries, _LISTING_BATCH_SIZE):
            yield store.get_file_info([entry.path for entry in batch])


def _walk_folders(
    root: str, folders: list[str], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield files recursively, then any folders still unvisited after `budget` extra listings."""

    def to_record_batch(paths: list[str], sizes: list, mtimes: list) -> pa.RecordBatch:
        columns = [
            pa.array(paths, pa.string()),
            *(pa.array(x, pa.int64()) for x in (sizes, mtimes)),
        ]
        return pa.record_batch(columns, ["file_path", "size_bytes", "modified"])

    store, base_path = open_store(root)
    for _ in range(len(folders) + budget):
        if not folders:
            break
        folder, entries = folders.pop(), ()
        for entries in _iter_entry_batches(store, f"{base_path}/{folder}"):
            folders += [
                f"{folder}{x.base_name}/"
                for x in entries
                if x.type == FileType.Directory
            ]
            files = [
                (folder + x.base_name, x.size, x.mtime_ns // 1000)
                for x in entries
                if x.is_file
            ]
            if files:
                yield to_record_batch(*zip(*files))
        if folder and not entries:
            mtime_ns = store.get_file_info(f"{base_path}/{folder}").mtime_ns or 0
            yield to_record_batch([folder], [0], [mtime_ns // 1000])
    yield to_record_batch(folders, [None] * len(folders), [None] * len(folders))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List all files and empty folders (with a trailing slash) under `root` as `store_objects`.

    Each task lists up to `spark.driftwing.foldersPerTask` folders beyond those assigned to it. The
    rest are redistributed in the next round, so a small tree needs one job and a large one scales out.
    """
    root, budget = qualify_path(configure_session(spark), root), get_setting(
        spark, "foldersPerTask"
    )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _walk_folders(root, batch["file_path"].to_pylist(), budget)

    pending_df = spark.sql("SELECT '' AS file_path")
    rounds = []
    while not rounds or rounds[-1].n_flagged:
        rounds.append(
            write_counted(
                pending_df.mapInArrow(list_partition, _ENTRY_SCHEMA),
                "size_bytes IS NULL",
            )
        )
        n_partitions = min(
            rounds[-1].n_flagged, 4 * spark.sparkContext.defaultParallelism
        )
        pending_df = (
            rounds[-1]
            .rows.where("size_bytes IS NULL")
            .repartition(max(n_partitions, 1))
        )
    files = spark.read.schema(_ENTRY_SCHEMA).parquet(
        *(result.path for result in rounds)
    )
    files = files.where("size_bytes IS NOT NULL")
    return project(
        files,
        "file_path object_name",
        "size_bytes",
        updated_at=from_epoch_micros("modified"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root` with relative `file_path`, `size_bytes` and `arrived_at`."""
    files = list_objects(spark, root).where("NOT endswith(object_name, '/')")
    return files.toDF("file_path", "size_bytes", "arrived_at")


def _file_text_column(spark: SparkSession, root: str) -> Column:
    content = file_bytes_column(
        qualify_path(spark, root), lambda file, size: file.read(size), "size_bytes"
    )
    return F.make_valid_utf8(content.cast("string"))


def with_text(files: DataFrame, root: str, total_bytes: int = 0) -> DataFrame:
    """Add `file_text` to `list_files` output. `total_bytes` is the combined size of the files.

    Files are opened only if their text is used. A file that has grown since it was listed is read
    up to its listed size, and a deleted file has null text.
    """
    repartitioned_df = files.repartition(task_count(files, total_bytes), "file_path")
    return derive(
        repartitioned_df, file_text=_file_text_column(files.sparkSession, root)
    )


def _exclude_tombstones(files: DataFrame, root: str) -> DataFrame:
    tombstones_df = with_text(files.where(_TOMBSTONE_SIZE_FILTER), root).where(
        F.col("file_text") == TOMBSTONE_TEXT
    )
    return materialize(files.join(tombstones_df, "file_path", "left_anti"))


@dataclass(frozen=True)
class FileLayout:
    """The path patterns and output columns for one file type.

    A path consists of any folder prefix followed by one of the `patterns`, whose capture groups map
    to `fields`. The first matching pattern is used. Large files are read in splits if `splittable`
    is set or the caller passes an explicit split size.
    """

    patterns: tuple[str, ...]
    fields: tuple[str, ...]
    columns: tuple[str, ...]
    splittable: bool = False

    def _placed(self, files: DataFrame) -> DataFrame:
        """Extract `fields` from each file path. They are null if no pattern matches."""
        patterns = [f"(?:[^/]+/)*?{pattern}" for pattern in self.patterns]

        def extract_group_sql(group: int) -> str:
            cases = (
                f"WHEN {matches('file_path', pattern)}"
                f" THEN regexp_extract(file_path, {quote(rf'(?s)\A{pattern}\z')}, {group})"
                for pattern in patterns
            )
            return f"nullif(CASE {' '.join(cases)} END, '')"

        return derive(
            files,
            **{
                name: extract_group_sql(group)
                for group, name in enumerate(self.fields, 1)
            },
        )

    def open(
        self, listing_df: DataFrame, root: str, piece_bytes: int | None = None
    ) -> DataFrame:
        """Read this layout's columns for listed or watched files, warning about unmatched paths.

        The split size is `piece_bytes`, defaulting to `spark.driftwing.pieceBytes`. If any file is
        split, the result also has a `rows_before` column, which is null for unsplit files.
        """
        spark = listing_df.sparkSession
        is_unmatched = f"{self.fields[0]} IS NULL"
        splittable = self.splittable or piece_bytes is not None
        piece_bytes = piece_bytes or get_setting(spark, "pieceBytes")
        needs_split = f"{splittable} AND size_bytes > {piece_bytes}"
        stats = project(
            listing_df,
            n_stray=f"count_if({is_unmatched})",
            stray=f"min(if({is_unmatched}, file_path, NULL))",
            whole_bytes=f"coalesce(sum(if({needs_split}, 0, size_bytes)), 0)",
            cut_bytes=f"sum(if({needs_split}, size_bytes, 0))",
            notes=f"any({_TOMBSTONE_SIZE_FILTER})",
        ).first()
        if stats.n_stray:
            message = "%d files below %s are misplaced, such as %s"
            log.warning(message, stats.n_stray, root, stats.stray)
        files = listing_df.where(f"NOT {is_unmatched}")
        if "file_text" not in self.columns:
            return files.select(*self.columns)
        files = _exclude_tombstones(files, root) if stats.notes else files
        unsplit_df = with_text(
            files.where(f"NOT ({needs_split})"), root, stats.whole_bytes
        )
        if not stats.cut_bytes:
            return unsplit_df.select(*self.columns)
        splits_df = read_splits(
            files.where(needs_split),
            qualify_path(spark, root),
            piece_bytes,
            stats.cut_bytes,
        )
        return unsplit_df.unionByName(splits_df, allowMissingColumns=True).select(
            *self.columns, ROW_OFFSET_COLUMN
        )

    def read(
        self, spark: SparkSession, root: str, piece_bytes: int | None = None
    ) -> DataFrame:
        """List all files under `root` and read them with `open`."""
        return self.open(self._placed(list_files(spark, root)), root, piece_bytes)

    def watch(
        self, spark: SparkSession, root: str, ledger_path: str, once: bool = False
    ) -> DataFrame:
        """Return a `watch_files` stream with this layout's columns. Unmatched paths have null fields.

        With `once`, one distributed scan runs now, for a tree of any size, and the stream never polls.
        """
        if once:
            record_listing(list_files(spark, root), ledger_path)
        files = self._placed(watch_files(spark, root, ledger_path, scanning=not once))
        if "file_text" not in self.columns:
            return files
        return derive(
            files,
            file_text=F.when(
                F.expr("change != 'withdrawn'"), _file_text_column(spark, root)
            ),
        )


_SENSOR_FILE_COLUMNS = ("file_path", *SERIES_KEYS, "arrived_at", "file_text")
_DEPLOYMENT_PATTERN = "([^/]+-[0-9]{8})"
SEGMENT_FILES = FileLayout(
    ("([^/]+)/data/binary/([^/]+)/.+",), SERIES_KEYS, _SENSOR_FILE_COLUMNS
)
MERGED_FILES = FileLayout(
    ("([^/]+)/data/ascii/([^/]+)/.+",),
    SERIES_KEYS,
    _SENSOR_FILE_COLUMNS,
    splittable=True,
)
CONFIG_FILES = FileLayout(
    ("(([^/]+)/data/data-config/.+)",),
    ("own_path", "deployment"),
    ("own_path", "deployment", "file_text"),
)
SETTINGS_FILES = FileLayout(
    (f"{_DEPLOYMENT_PATTERN}/(?:[^/]+/)*([^/]+)", "([^/]+)/([^/]+)"),
    ("deployment", "file_name"),
    ("deployment", "file_name", "file_text"),
)
IMAGE_FILES = FileLayout(
    (
        "([^/]+)/([^/]+)(?<!-[0-9]{8})/images/.+",
        f"{_DEPLOYMENT_PATTERN}/(?:([^/]+)/)?.+",
    ),
    ("deployment", "cam_type"),
    ("file_path", "deployment", "cam_type", "size_bytes"),
)


def read_bottle_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read bottle samples from CSV files with a header. Cast times stay strings until validated."""
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}
    return (
        configure_session(spark).read.schema(BOTTLE_SCHEMA).options(**options).csv(path)
    )
