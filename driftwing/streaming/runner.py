"""Start streaming queries and incrementally replay tables or directories into them."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.sensors import SERIES_KEYS
from driftwing.session import (
    input_bytes,
    scale_shuffle_partitions,
    configure_session,
    get_setting,
)
from driftwing.sinks.tables import write_table
from driftwing.sources.folders import VISIBLE_FILE_FILTER, list_files
from driftwing.sources.inputs import read_input
from driftwing.sources.tables import read_table, table_path
from driftwing.workspace import (
    exists,
    is_folder,
    materialize,
    empty_dataframe,
    read_back,
    read_text,
    rename,
    scratch_path,
    scratch_scope,
    write_text,
)

DEFAULT_MIN_BATCHES = 2

StreamStarter = Callable[[DataFrame, str], StreamingQuery]


class RowIdentity(NamedTuple):
    """Key columns that identify a row's source file and the row within that file."""

    file: Sequence[str]
    row: Sequence[str] = ()


FILE_IDENTITY = RowIdentity(["file_path"])
STAGED_ROW_IDENTITY = RowIdentity([*SERIES_KEYS, "source_file"], ["row_no"])


class Source(NamedTuple):
    """An input in a data directory, with its row identity and the `columns` to select.

    Its `loose` files are included by default; disable this if they have their own stream.
    """

    spark: SparkSession
    data_dir: str
    name: str
    identity: RowIdentity
    columns: Sequence[str] = ("*",)
    loose: bool = True


def start(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_handler` and checkpoints under `root`.

    `every` is the trigger interval, such as `"10 minutes"`. Without one, the query processes the
    available data and stops, which suits scheduled jobs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            batch_handler(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{root}/progress").start()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def with_timer_watermark(df: DataFrame, time_column: str) -> DataFrame:
    """Advance the watermark from `time_column` for state timeouts, without dropping late rows.

    Spark drops rows whose event time is behind the watermark. The event time is therefore set on a
    copy that is then filtered out, while the row continues with null in a new `watermarked` column.
    """
    duplicated = derive(
        df, watermarked=f"explode(array(cast({time_column} AS TIMESTAMP_LTZ), NULL))"
    )
    return duplicated.withWatermark("watermarked", "0 seconds").where(
        "watermarked IS NULL"
    )


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under `landing_dir`, in batches of `spark.driftwing.batchBytes`."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": get_setting(spark, "batchBytes"),
    }
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**options)
        .parquet(landing_dir)
    )


def compute_arrival_boundaries(df: DataFrame, n_buckets: int) -> list[int]:
    """Return `arrived_at` quantiles (epoch micros) that split `df` into at most `n_buckets`."""
    if n_buckets < 2:
        return []
    fractions = ", ".join(str(index / n_buckets) for index in range(1, n_buckets))
    [boundaries] = project(
        df, f"percentile_approx({to_epoch_micros('arrived_at')}, array({fractions}))"
    ).first()
    return sorted(set(boundaries or ()))


def _arrival_bucket_sql(boundaries: Sequence[int], offset: int = 0) -> str:
    """Build a binary search in SQL that counts the `boundaries` before a row's arrival time."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left = _arrival_bucket_sql(boundaries[:mid], offset)
    right = _arrival_bucket_sql(boundaries[mid + 1 :], offset + mid + 1)
    return f"if({to_epoch_micros('arrived_at')} <= {boundaries[mid]}, {left}, {right})"


def find_new_rows(df: DataFrame, landed: DataFrame, identity: RowIdentity) -> DataFrame:
    """Return rows missing from `landed`, including extra duplicates, regardless of arrival time.

    Row counts per file are compared first, so only files that are new or have grown are shuffled.
    """
    file_key = list(identity.file)
    row_key = [*identity.file, *identity.row]
    count_deltas = project(df, *file_key, n="1").union(
        project(landed, *file_key, n="-1")
    )
    changed_files = materialize_lookup(
        summarise(count_deltas, file_key, n="sum(n)").where("n > 0")
    )
    landed_counts = summarise(
        landed.join(changed_files, file_key, "left_semi"), row_key, _had="count(1)"
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(row_key)} ORDER BY arrived_at)"
    )
    candidates = derive(
        df.join(changed_files, file_key, "left_semi"), _copy=row_number_sql
    )
    return (
        candidates.join(landed_counts, row_key, "left")
        .where("_copy > coalesce(_had, 0)")
        .select(df.columns)
    )


def replay(
    df: DataFrame,
    identity: RowIdentity | None,
    root: str,
    starter: StreamStarter,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> None:
    """Replay the unprocessed rows of `df` into a stream, in arrival order.

    Rows are split in one pass into at least `deliveries` partitions, or more if a partition would
    exceed the batch size. Each is moved to `{root}/landing` and processed before the next. A replay
    can be interrupted, and rerun whenever the input has grown. If `identity` is None, all rows are
    assumed to be new.
    """
    spark = df.sparkSession
    landing_dir = f"{root}/landing"
    replay_id = uuid.uuid4().hex
    with scratch_scope(spark), scratch_path(spark, beside=root) as staging_dir:
        if identity and exists(spark, landing_dir):
            # Finish any interrupted replay first, so that no batch contains the same file twice.
            starter(
                read_landing(spark, landing_dir, df.schema), root
            ).awaitTermination()
            reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
            df = materialize(find_new_rows(df, reader.parquet(landing_dir), identity))
        required_batches = math.ceil(
            2 * input_bytes(df) / get_setting(spark, "batchBytes")
        )
        boundaries = compute_arrival_boundaries(df, max(deliveries, required_batches))
        derive(df, part=_arrival_bucket_sql(boundaries)).write.partitionBy(
            "part"
        ).parquet(staging_dir)
        if not exists(spark, landing_dir):
            # Ensure a first batch runs and initializes the output, even if the input is empty.
            empty_dataframe(spark, df.schema).write.parquet(landing_dir)
        for part in range(len(boundaries) + 1):
            if exists(spark, f"{staging_dir}/part={part}"):
                rename(
                    spark,
                    f"{staging_dir}/part={part}",
                    f"{landing_dir}/{replay_id}-{part}",
                )
            starter(
                read_landing(spark, landing_dir, df.schema), root
            ).awaitTermination()


def _find_appended_files(files: DataFrame, root: str, path: str) -> list[str] | None:
    """Return files added since the last completed replay, or None if a full diff is needed."""
    spark = files.sparkSession
    marker_path = f"{root}/fed-from"
    if not exists(spark, marker_path) or read_text(spark, marker_path) != path:
        return None
    processed_files = read_back(files, f"{root}/fed")
    if not processed_files.subtract(files).isEmpty():
        return None
    return [file.file_path for file in files.subtract(processed_files).collect()]


def replay_incremental(
    source: Source,
    root: str,
    starter: StreamStarter,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> None:
    """Replay the new rows of `source` into a stream.

    For an append-only Parquet table, only the new files are read. Any other input, or a table with
    a rewritten file, is compared against the rows already in the landing directory.
    """
    spark, data_dir, name, identity, columns, include_loose = source
    path = table_path(data_dir, name)
    if not is_folder(spark, path) or (
        include_loose and exists(spark, f"{data_dir}/{name}")
    ):
        df = scale_shuffle_partitions(
            (read_input if include_loose else read_table)(spark, data_dir, name)
        )
        replay(project(df, *columns), identity, root, starter, deliveries)
        return
    files = list_files(spark, path).where(VISIBLE_FILE_FILTER)
    appended = _find_appended_files(files, root, path)
    if appended != []:
        df = scale_shuffle_partitions(
            project(read_table(spark, data_dir, name, appended or ()), *columns)
        )
        write_text(spark, f"{root}/fed-from", "")
        replay(df, None if appended else identity, root, starter, deliveries)
        write_table(files, f"{root}/fed")
        write_text(spark, f"{root}/fed-from", path)


def replay_staged_rows(
    spark: SparkSession,
    data_dir: str,
    root: str,
    starter: StreamStarter,
    deliveries: int = DEFAULT_MIN_BATCHES,
    sensors: Iterable[str] | None = None,
) -> None:
    """Run `replay_incremental` on the staged rows, selecting `sensors` (all by default)."""
    columns = (
        *STAGED_ROW_IDENTITY.file,
        *STAGED_ROW_IDENTITY.row,
        "arrived_at",
        "sample_time",
        *(sensors or ()),
    )
    source = Source(
        spark,
        data_dir,
        "sensor_rows",
        STAGED_ROW_IDENTITY,
        columns if sensors else ("*",),
    )
    replay_incremental(source, root, starter, deliveries)
