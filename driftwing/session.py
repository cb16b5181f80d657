"""Spark session setup, library configuration and concurrent execution of independent actions."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Default values for the `spark.driftwing.*` settings.
DEFAULTS = {
    # Duration of the blocks that series are split into for window operations.
    "blockSeconds": 6 * 3600,
    # Maximum rows per block, or values per percentile group, that one task may hold.
    "blockRows": 250_000,
    # Target number of rows for each task to sort when distributing the blocks of a series.
    "taskRows": 250_000,
    # A lookup table is broadcast only if its measured size is within both thresholds.
    "broadcastRows": 500_000,
    "broadcastBytes": 16 * 2**20,
    # Input bytes per shuffle partition, unless the user has set the partition count.
    "inputBytesPerPartition": 32 * 2**20,
    # Maximum task count, because Spark tracks an entry for each map/reduce task pair in a shuffle.
    "mostTasks": 200_000,
    # Maximum stored input bytes and standalone files per streaming micro-batch.
    "batchBytes": 64 * 2**30,
    "batchFiles": 500_000,
    # Standalone merged files larger than this are read in byte-range splits of this size.
    "pieceBytes": 16 * 2**20,
    # Number of directories that a listing task traverses before returning the unvisited ones.
    "foldersPerTask": 2000,
    # Maximum distinct points that one task holds during robust linear regression.
    "fitPointsPerTask": 200_000,
}

# Settings that must be applied at session creation. Long pipelines and streams repeatedly
# generate the same code; the last two settings let Spark compile it once.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark settings that the jobs are tuned for. Values set by the user take precedence.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and the seawater formulas can reach this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Records the shuffle partition count last set by this library, to detect user overrides.
_AUTO_PARTITIONS = "spark.driftwing.chosenPartitions"
# Spark assumes 2^63 bytes for a source without statistics, or a fraction after column pruning.
_UNKNOWN_BYTES = 2**54

_config_lock = threading.Lock()


def _set_shuffle_partitions(spark: SparkSession, n_partitions: int) -> None:
    for name in (_AUTO_PARTITIONS, _SHUFFLE_PARTITIONS):
        spark.conf.set(name, n_partitions)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("driftwing").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs need to an existing session. Called by every reader.

    Glider clocks use UTC. In another session time zone, Spark would shift timestamps that fall
    in a daylight-saving gap when formatting them or converting them to epoch microseconds.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        _set_shuffle_partitions(spark, spark.sparkContext.defaultParallelism)
    # By default, partition discovery launches one task per directory, up to 10,000.
    listing_conf = {_LISTING_TASKS: 2 * spark.sparkContext.defaultParallelism}
    for name, value in (TUNING_CONF | listing_conf).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df`, ignoring those without statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def scale_shuffle_partitions(source_df: DataFrame) -> DataFrame:
    """Increase the shuffle partition count to match the input size, unless the user has set it.

    Spark's default of 200 would put half a terabyte into each partition of a large archive.
    The count is only an upper bound: adaptive execution coalesces partitions of smaller shuffles.
    """
    spark = source_df.sparkSession
    current_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    if spark.conf.get(_AUTO_PARTITIONS, None) == current_partitions:
        _set_shuffle_partitions(
            spark, max(task_count(source_df), int(current_partitions))
        )
    return source_df


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value of `spark.driftwing.<name>`, or its default if unset."""
    return int(spark.conf.get(f"spark.driftwing.{name}", str(DEFAULTS[name])))


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting, e.g. for a stream, which captures its config at startup."""
    with _config_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def _usable_cores(spark: SparkSession) -> int:
    return min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


def task_count(df: DataFrame, n_bytes: int | None = None) -> int:
    """Return an explicit partition count for expensive stages that shuffle little data.

    Adaptive execution does not coalesce partitions when their count is explicit, so the count
    scales with this step's input size, with a minimum of one partition per usable core.
    If the rows only reference files, pass the total size of those files as `n_bytes`.
    """
    spark = df.sparkSession
    cores = _usable_cores(spark)
    n_bytes = input_bytes(df) if n_bytes is None else n_bytes
    target_partitions = n_bytes // get_setting(spark, "inputBytesPerPartition")
    return max(cores, min(target_partitions, get_setting(spark, "mostTasks")))


def sort_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """A partition count that keeps to `spark.driftwing.taskRows`, unless one per core does that.

    Spark sizes partitions by their compressed bytes, and rows that are mostly null take over ten
    times as much room in a sort.
    """
    cores = _usable_cores(spark)
    tasks_per_core = math.ceil(n_rows / (cores * get_setting(spark, "taskRows")))
    return (
        min(tasks_per_core * cores, get_setting(spark, "mostTasks"))
        if tasks_per_core > 1
        else None
    )


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Cache the result of `func` across threads. The first caller computes it while others block."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
