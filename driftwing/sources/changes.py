"""A streaming source that reports files created, modified and deleted in a directory tree.

Spark's built-in file source tracks files by path alone, so a file picked up mid-copy is never read
again. It also skips empty and hidden files and does not detect deletions. This source identifies a
file *version* by path, size and modification time, and emits every version once.

    {ledger}/pages/7.parquet    one micro-batch of the changes detected by a scan
    {ledger}/listing-*          each file's version as of the last scan, sorted by path
    {ledger}/state.json         the active listing and the counts of committed and offered pages

An offset is a page count. Pages are immutable once committed to the state, so a replayed batch
gets exactly the same versions, and an interrupted scan has no effect.

Scans never open the source files. For a run over the existing backlog, tasks list the tree and a
join detects the changes. A continuous stream cannot launch such jobs between batches, so its reader
does the scan: it merge-joins the tree and the listing as two sorted streams, keeping only a few
directories and one page in memory.
"""

import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from heapq import merge
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from driftwing.functions.times import from_epoch_micros, to_epoch_micros
from driftwing.operators.columns import derive, project
from driftwing.operators.series import Series, running_total
from driftwing.session import configure_session, get_setting
from driftwing.sinks.stores import open_store, write_atomically
from driftwing.workspace import materialize, qualify_path, read_back

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (path, size, modification time in microseconds). Page rows also end with the change type.
FileVersion = tuple

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)
_PAGE_SCHEMA = _LISTING_SCHEMA.append(pa.field("change", pa.string()))
_LISTING_CONCURRENCY = 32
_BATCH_ROWS = 2**16


def _walk(fs: FileSystem, root: str, pool: Executor) -> Iterator[FileVersion]:
    """Recursively list files under `root` in path order, treating missing directories as empty."""

    def list_dir(directory: str) -> list[tuple[str, FileInfo]]:
        infos = fs.get_file_info(
            FileSelector(f"{root}/{directory}", allow_not_found=True)
        )
        suffixes = {FileType.File: "", FileType.Directory: "/"}
        entries = (
            (directory + x.base_name + suffixes[x.type], x)
            for x in infos
            if x.type in suffixes
        )
        return sorted(entries, key=itemgetter(0))

    def walk_entries(entries: list[tuple[str, FileInfo]]) -> Iterator[FileVersion]:
        for batch in batched(entries, _LISTING_CONCURRENCY):
            futures = {
                path: pool.submit(list_dir, path) for path, x in batch if not x.is_file
            }
            for path, entry in batch:
                if entry.is_file:
                    yield path, entry.size, entry.mtime_ns // 1000
                else:
                    yield from walk_entries(futures.pop(path).result())

    return walk_entries(list_dir(""))


def _outer_join_listings(
    older: Iterable[FileVersion], newer: Iterable[FileVersion]
) -> Iterator[list]:
    """Full outer join two sorted listings on path, yielding `[old, new]` with None if absent."""
    merged = merge(((x[0], 0, x) for x in older), ((x[0], 1, x) for x in newer))
    for _, entries in groupby(merged, itemgetter(0)):
        pair = [None, None]
        for _, side, version in entries:
            pair[side] = version
        yield pair


def _diff_listings(
    previous: Iterable[FileVersion], current: Iterable[FileVersion]
) -> Iterator[FileVersion]:
    for old, new in _outer_join_listings(previous, current):
        if new is None:
            yield old[0], None, None, "withdrawn"
        elif new != old:
            yield *new, "changed" if old else "new"


def _paginate(
    changes: Iterable[FileVersion], max_files: int, max_bytes: int
) -> Iterator[list]:
    page, n_bytes = [], 0
    for change in changes:
        page.append(change)
        n_bytes += change[1] or 0
        if len(page) >= max_files or n_bytes >= max_bytes:
            yield page
            page, n_bytes = [], 0
    if page:
        yield page


class ChangeLog:
    """Persistent file listing, change pages and scan state for one stream."""

    def __init__(self, uri: str) -> None:
        self.store, self.top = open_store(uri)
        self.state = {"scans": 0, "listing": None, "pages": 0, "offered": 0}
        if self.store.get_file_info(f"{self.top}/state.json").is_file:
            with self.store.open_input_file(f"{self.top}/state.json") as state_file:
                self.state = json.loads(state_file.read())

    def update(self, **updates) -> None:
        """Apply `updates` to the state and persist it atomically."""
        self.state |= updates
        write_atomically(
            self.store, f"{self.top}/state.json", [json.dumps(self.state).encode()]
        )

    def next_listing(self) -> str:
        """Return the next listing name, alternating so the active one is never overwritten."""
        return f"listing-{self.state['scans'] % 2}"

    def finish_scan(self, listing: str, n_pages: int) -> None:
        """Commit a scan's listing and new pages."""
        scans = self.state["scans"] + 1
        pages = self.state["pages"] + n_pages
        self.update(scans=scans, listing=listing, pages=pages)

    def _rows(self, *names: str | None) -> Iterator[FileVersion]:
        """Yield rows from the named Parquet files or directories of part files, in order."""
        for path in (f"{self.top}/{name}" for name in names if name):
            parts = [path]
            if not path.endswith(".parquet"):
                paths = (
                    entry.path for entry in self.store.get_file_info(FileSelector(path))
                )
                parts = sorted(
                    sorted(part for part in paths if part.endswith(".parquet")), key=len
                )
            for part in parts:
                with pq.ParquetFile(part, filesystem=self.store) as file:
                    for batch in file.iter_batches(_BATCH_ROWS):
                        yield from zip(*batch.to_pydict().values())

    def _write(self, name: str, rows: Iterable[FileVersion], schema: pa.Schema) -> None:
        self.store.create_dir(f"{self.top}/pages")
        temp_path = f"{self.top}/.draft-{uuid.uuid4().hex}"
        with pq.ParquetWriter(temp_path, schema, self.store) as writer:
            for batch in batched(rows, _BATCH_ROWS):
                writer.write_table(pa.table([*map(list, zip(*batch))], schema=schema))
        self.store.move(temp_path, f"{self.top}/{name}")

    def write_page(self, page_index: int, changes: Iterable[FileVersion]) -> str:
        """Write a page and return its name. `page_index` is relative to the current scan."""
        name = f"pages/{self.state['pages'] + page_index}.parquet"
        self._write(name, changes, _PAGE_SCHEMA)
        return name

    def page(self, page_id: int) -> pa.Table:
        """Read one page of changes."""
        with pq.ParquetFile(
            f"{self.top}/pages/{page_id}.parquet", filesystem=self.store
        ) as file:
            return file.read()

    def record(
        self, current: Iterable[FileVersion], max_files: int, max_bytes: int
    ) -> None:
        """Diff `current`, sorted by path, against the last listing and commit any changes."""
        previous = self.state["listing"]
        diff_pages = _paginate(
            _diff_listings(self._rows(previous), current), max_files, max_bytes
        )
        if page_names := [
            self.write_page(index, page) for index, page in enumerate(diff_pages)
        ]:
            merged = _outer_join_listings(self._rows(previous), self._rows(*page_names))
            latest = (new or old for old, new in merged)
            listing = f"{self.next_listing()}.parquet"
            self._write(
                listing, (x[:3] for x in latest if x[1] is not None), _LISTING_SCHEMA
            )
            self.finish_scan(listing, len(page_names))


def _assign_pages(changes_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign each change a `page` by modification time; return the result and the page count."""
    spark = changes_df.sparkSession
    max_bytes = get_setting(spark, "batchBytes")
    max_files = get_setting(spark, "batchFiles")
    weight = f"least(greatest(size_bytes, {-(-max_bytes // max_files)}), {max_bytes})"
    [total] = project(changes_df, f"coalesce(sum({weight}), 0)").first()
    if total <= max_bytes:
        return derive(changes_df, page="0L"), min(total, 1)
    by_time = Series(("tree",), "coalesce(modified, 0)", 3600 * 10**6, ("file_path",))
    cumulative_df = running_total(derive(changes_df, tree="0"), by_time, weight, "page")
    return derive(cumulative_df, page=f"(page - 1) DIV {max_bytes}"), -(
        -total // max_bytes
    )


def record_listing(files_df: DataFrame, log_path: str) -> None:
    """Run the equivalent of `ChangeLog.record` as a Spark job on the output of `list_files`."""
    spark, log_path = files_df.sparkSession, qualify_path(
        files_df.sparkSession, log_path
    )
    change_log = ChangeLog(log_path)
    current_df = project(
        files_df, "file_path", "size_bytes", modified=to_epoch_micros("arrived_at")
    )
    listing_df = current_df.limit(0)
    if change_log.state["listing"]:
        listing_df = read_back(current_df, f"{log_path}/{change_log.state['listing']}")
    previous_df = project(listing_df, "file_path", was="struct(size_bytes, modified)")
    change = """CASE WHEN was IS NULL THEN 'new' WHEN size_bytes IS NULL THEN 'withdrawn'
                     WHEN was != struct(size_bytes, modified) THEN 'changed' END"""
    diff_df = derive(current_df.join(previous_df, "file_path", "full"), change=change)
    changes_df, n_pages = _assign_pages(
        materialize(diff_df.dropna(subset="change").drop("was"))
    )

    def write_page(page: pa.Table) -> pa.Table:
        rows = zip(*page.select(_PAGE_SCHEMA.names).to_pydict().values())
        ChangeLog(log_path).write_page(page["page"][0].as_py(), rows)
        return page.select(["page"])[:1]

    if n_pages:
        listing = change_log.next_listing()
        written_df = changes_df.groupBy("page").applyInArrow(write_page, "page BIGINT")
        written_df.write.format("noop").mode("append").save()
        current_df.orderBy("file_path").write.mode("overwrite").parquet(
            f"{log_path}/{listing}"
        )
        change_log.finish_scan(listing, n_pages)


@dataclass
class _PageSlice(InputPartition):
    """A row range within a page, plus the IDs of the later pages in the same micro-batch."""

    page: int
    rows: slice
    later: range


class ChangeReader(DataSourceStreamReader):
    """Stream reader that emits one page per batch and, if `scanning`, rescans when none remain."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.root = options["path"]
        self.ledger = options["ledger"]
        self.page_limits = int(options["batchFiles"]), int(options["batchBytes"])
        self.cores = int(options["cores"])
        self.task_bytes = int(options["inputBytesPerPartition"])
        self.scanning = options["scanning"] == "true"

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        change_log = ChangeLog(self.ledger)
        if self.scanning and change_log.state["offered"] == change_log.state["pages"]:
            with ThreadPoolExecutor(_LISTING_CONCURRENCY) as pool:
                change_log.record(
                    _walk(*open_store(self.root), pool), *self.page_limits
                )
        if change_log.state["offered"] < change_log.state["pages"]:
            change_log.update(offered=change_log.state["offered"] + 1)
        return {"pages": change_log.state["offered"]}

    def partitions(self, start: dict, end: dict) -> list[_PageSlice]:
        """Split pages into slices of similar total file size to balance downstream reads."""
        change_log = ChangeLog(self.ledger)
        page_slices = []
        for page in range(start["pages"], end["pages"]):
            end_offsets = np.cumsum(
                change_log.page(page)["size_bytes"].fill_null(0).to_numpy() + 1
            )
            task_ids = (end_offsets - 1) // min(
                self.task_bytes, -(-end_offsets[-1] // self.cores)
            )
            bounds = [
                0,
                *(np.flatnonzero(np.diff(task_ids)) + 1).tolist(),
                len(end_offsets),
            ]
            later_pages = range(page + 1, end["pages"])
            page_slices += [
                _PageSlice(page, slice(*rows), later_pages) for rows in pairwise(bounds)
            ]
        return page_slices

    def read(self, partition: _PageSlice) -> Iterator[pa.RecordBatch]:
        """Read a page slice, keeping only each file's latest version within the batch.

        Deduplication is needed because a batch may span two scans after a restart.
        """
        change_log = ChangeLog(self.ledger)
        changes = change_log.page(partition.page)[partition.rows]
        for page in partition.later:
            changes = changes.filter(
                ~pc.field("file_path").isin(change_log.page(page)["file_path"])
            )
        yield from changes.to_batches()


class FolderChanges(DataSource):
    """The `folder_changes` data source. Its options are set by `watch_files`."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return "file_path STRING, size_bytes BIGINT, modified BIGINT, change STRING"

    def streamReader(self, schema) -> ChangeReader:
        return ChangeReader(self.options)


def watch_files(
    spark: SparkSession, root: str, log_path: str, scanning: bool = True
) -> DataFrame:
    """Stream `file_path`, `size_bytes`, `arrived_at` and `change` for the files under `root`.

    `change` is `new`, `changed` or `withdrawn` (deleted, with null size and time). Each query needs
    its own `log_path` directory, which should be kept with its checkpoint. If `scanning` is false,
    the stream emits only the changes found by `record_listing`. Each batch is limited to roughly
    `spark.driftwing.batchFiles` files or `batchBytes` bytes.
    """
    # Spark resolves Python data sources in the thread's active session, whichever session reads.
    for session in {configure_session(spark), SparkSession.active()}:
        session.dataSource.register(FolderChanges)
    limits = {
        x: get_setting(spark, x)
        for x in ("batchFiles", "batchBytes", "inputBytesPerPartition")
    }
    reader = spark.readStream.format(FolderChanges.name()).options(
        **limits,
        ledger=qualify_path(spark, log_path),
        cores=spark.sparkContext.defaultParallelism,
        scanning=scanning,
    )
    changes_df = reader.load(qualify_path(spark, root))
    return derive(changes_df, arrived_at=from_epoch_micros("modified")).drop("modified")
