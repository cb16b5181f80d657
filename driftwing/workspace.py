"""Intermediate tables in the folder that the cluster shares, `spark.checkpoint.dir`.

A result that several later steps read is written there as Parquet. Unlike a cached or locally
checkpointed one it outlives any executor, and its readers get column pruning and true sizes.
Each application works in a folder of its own making, which it removes when Python exits.
"""

import atexit
import logging
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves identically on every node."""
    file_system, location = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(location)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching the literal prefix `folder` followed by the glob `pattern`."""
    file_system, location = _resolve_hadoop_path(spark, escape_glob(folder) + pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(location) or ()
    ]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether `glob_paths` would find a match, without fetching each path from the JVM."""
    file_system, location = _resolve_hadoop_path(spark, escape_glob(folder) + pattern)
    return bool(file_system.globStatus(location))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a completed file or directory to `target` on the same file system."""
    file_system, location = _resolve_hadoop_path(spark, path)
    if not file_system.rename(location, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {path} to {target}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory `path` and its parents if they do not exist."""
    file_system, location = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(location)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as table metadata, without starting a Spark job."""
    file_system, location = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(location, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text`."""
    file_system, location = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(location).getLength()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`. Only a session that runs in a single JVM may do without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return os.environ.get("DRIFTWING_WORK_DIR") or f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _delete_quietly(file_system, location) -> None:
    with suppress(Py4JError, ConnectionError):
        file_system.delete(location, True)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = qualify_path(
                spark, f"{_get_checkpoint_dir(spark)}/driftwing-{uuid.uuid4().hex}"
            )
            _application_folders[app_id] = make_folder(spark, folder)
            atexit.register(_delete_quietly, *_resolve_hadoop_path(spark, folder))
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active `scratch_scope`, or else the application directory."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Return the qualified `out_dir`, or a temporary output path for a trial run if it is unset."""
    if out_dir:
        return qualify_path(spark, out_dir)
    log.info(
        "No output folder was given, so this run's files go when the application ends"
    )
    return new_scratch_path(spark, "output")


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read `rows` back from `path`, reusing the known schema to avoid a schema inference job."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, truncating their lineage."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return read_back(rows, path)


def materialize_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so that joins on that key need not shuffle them.

    Spark only supports bucketing through the catalog. The entry is needed just to build the reader.
    """
    spark = rows.sparkSession
    table_name = f"driftwing_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(
        path=new_scratch_path(spark, "table"), compression="zstd"
    )
    writer.bucketBy(n_buckets, key).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class CountedTable(NamedTuple):
    """A materialized table and the metrics observed while writing it."""

    rows: DataFrame
    path: str
    n_rows: int
    n_flagged: int
    total: int = 0


def write_counted(
    rows: DataFrame,
    flag: str = "false",
    path: str | None = None,
    amount: str | None = None,
) -> CountedTable:
    """Write `rows` to `path` or a scratch path, counting all rows and those matching `flag`.

    If given, the integer expression `amount` is summed into `total`.
    """
    path = path or new_scratch_path(rows.sparkSession, "table")
    observation = Observation()
    metrics = ["count(1) n_rows", f"count_if({flag}) n_flagged"]
    metrics += [f"coalesce(sum({amount}), 0) total"] if amount else []
    observed_rows = rows.observe(observation, *map(F.expr, metrics))
    observed_rows.write.mode("overwrite").parquet(path)
    return CountedTable(read_back(rows, path), path, **observation.get)


@contextmanager
def scratch_path(spark: SparkSession, beside: str | None = None) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively on exit.

    Pass an output directory as `beside` to stage files under it, so they can be renamed into place.
    """
    path = (
        f"{beside}/scratch-{uuid.uuid4().hex}"
        if beside
        else new_scratch_path(spark, "scratch")
    )
    try:
        yield path
    finally:
        _delete_quietly(*_resolve_hadoop_path(spark, path))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, to free a large table's space early."""
    with scratch_path(rows.sparkSession) as path:
        rows.write.parquet(path)
        yield read_back(rows, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the `with` block on exit; write results elsewhere."""
    with scratch_path(spark) as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)
