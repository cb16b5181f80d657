"""Pair flight files with science files from two live streams.

A time-bounded stream-stream left outer join emits a pair as soon as both files have arrived. Once
the watermark passes the wait window, it emits unmatched flight files and evicts the state.

The join alone would drop files reported out of order. Every file therefore also bypasses the join
into a history table, which is used to look up matches for late files (flagged `behind`).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwing.functions.times import to_epoch_micros, seconds_between
from driftwing.operators.columns import derive, project
from driftwing.plans.ingest.segments import with_roles
from driftwing.session import configured, run_concurrently
from driftwing.sinks.upserts import Handover, UpsertTable
from driftwing.streaming.runner import (
    DEFAULT_MIN_BATCHES,
    FILE_IDENTITY,
    Source,
    replay_incremental,
    start,
)
from driftwing.workspace import materialize, output_root

# Maximum time to wait for a matching file.
WAIT_HOURS = 6

_ANNOUNCED = ("file_path", "deployment", "arrived_at")
_RESULT = ("file_path", "deployment", "state", "science_path", "wait_seconds")


def join_feeds(flight_files: DataFrame, science_files: DataFrame) -> DataFrame:
    """Join the streams, marking each flight file `paired` or, after a timeout, `flight_only`."""
    event_time = "cast(arrived_at AS TIMESTAMP_LTZ)"
    max_wait = f"INTERVAL {WAIT_HOURS} HOURS"
    left = project(flight_files, "file_path", "deployment", came=event_time)
    right = project(
        science_files, "flight_path", science_path="file_path", followed=event_time
    )
    within_window = f"followed >= came - {max_wait} AND followed <= came + {max_wait}"
    joined = left.withWatermark("came", "0 seconds").join(
        right.withWatermark("followed", "0 seconds"),
        F.expr(f"file_path = flight_path AND {within_window}"),
        "left_outer",
    )
    return derive(
        joined,
        state="if(science_path IS NULL, 'flight_only', 'paired')",
        wait_seconds=seconds_between("came", "followed"),
    ).select(*_RESULT)


def _missed_pairs(known: DataFrame, batch_id: int) -> DataFrame:
    """Return the pairs completed by this batch that include a late file."""
    candidates = known.join(known.where("behind"), "flight_path", "left_semi")
    science_files = project(
        candidates.where("file_role = 'science'"),
        "flight_path AS file_path",
        science="struct(file_path, arrived_at, batch)",
    )
    joined = candidates.where("file_role = 'flight'").join(science_files, "file_path")
    return project(
        joined.where(f"greatest(batch, science.batch) = {batch_id}"),
        "file_path",
        "deployment",
        state="'paired'",
        science_path="science.file_path",
        wait_seconds=seconds_between("arrived_at", "science.arrived_at"),
    ).where(f"abs(wait_seconds) <= {WAIT_HOURS * 3600}")


def _as_flight_only(flight_files: DataFrame) -> DataFrame:
    null_columns = {"science_path": "string(NULL)", "wait_seconds": "double(NULL)"}
    return project(
        flight_files, "file_path", "deployment", state="'flight_only'", **null_columns
    )


def _pairs_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/pairs", ("file_path",))


def _write_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    events = materialize(batch)
    seen_table = UpsertTable(spark, f"{root}/seen", time="arrived_at")
    pending_state = Handover(spark, f"{root}/waiting")
    watermark = int(pending_state.note_of(batch_id - 1)) if batch_id else 0
    arrivals = with_roles(events.where("state IS NULL").select(*_ANNOUNCED))
    arrivals = derive(
        arrivals, behind=f"{to_epoch_micros('arrived_at')} <= {watermark}"
    )
    [watermark] = project(
        arrivals, f"greatest(max({to_epoch_micros('arrived_at')}), {watermark})"
    ).first()

    known = derive(arrivals, batch=f"{batch_id}L")
    flight_files = arrivals.where("file_role = 'flight'")
    if batch_id:
        known = known.unionByName(
            seen_table.versions_near(arrivals, batch_id, WAIT_HOURS)
        )
        flight_files = flight_files.unionByName(pending_state.left_by(batch_id - 1))
    joined = events.where("state = 'paired'").select(*_RESULT)
    paired = materialize(joined.union(_missed_pairs(known, batch_id)).distinct())

    released = project(
        events.where("state = 'flight_only'"), "file_path", released="true"
    )
    unpaired = flight_files.join(paired, "file_path", "left_anti").join(
        released, "file_path", "left"
    )
    overdue = (
        f"{to_epoch_micros('arrived_at')} < {watermark - WAIT_HOURS * 3600 * 10**6}"
    )
    timed_out = f"(released IS NOT NULL OR behind AND {overdue})"
    pending = unpaired.where(f"NOT {timed_out}").drop("released")
    run_concurrently(
        spark,
        lambda: seen_table.commit(arrivals, batch_id),
        lambda: pending_state.leave(pending, batch_id, note=str(watermark)),
    )
    _pairs_table(spark, root).commit(
        paired.union(_as_flight_only(unpaired.where(timed_out))), batch_id
    )


def start_pairing(
    flight_files: DataFrame,
    science_files: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each flight file into `pairs` with its science file, or unmatched after a timeout.

    Each stream must have `file_path`, `deployment` and `arrived_at`, and list each file once; files
    with another role are ignored. A file times out when either stream delivers a file that arrived
    after its wait window. A match that arrived in time but is reported late corrects the row.
    """
    flight_files, science_files = (
        with_roles(files.select(*_ANNOUNCED)).where(f"file_role = '{role}'")
        for files, role in ((flight_files, "flight"), (science_files, "science"))
    )
    arrivals = flight_files.union(science_files).select(*_ANNOUNCED)
    events = join_feeds(flight_files, science_files).unionByName(
        arrivals, allowMissingColumns=True
    )
    # Under the "min" watermark policy, an idle science stream would block all flight files.
    with configured(
        events.sparkSession, "spark.sql.streaming.multipleWatermarkPolicy", "max"
    ):
        return start(events, partial(_write_batch, root), root, every)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Return the flight files that `start_pairing` has emitted so far."""
    return _pairs_table(spark, root).current()


def read_pending(spark: SparkSession, root: str) -> DataFrame:
    """Return the flight files still waiting for a match, as `flight_only` rows."""
    last_batch_id = _pairs_table(spark, root).next_batch() - 1
    return _as_flight_only(Handover(spark, f"{root}/waiting").left_by(last_batch_id))


def stream_segment_pairing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Pair raw files in arrival order, waiting up to six hours for a match.

    Flight files that have not yet timed out are returned as `flight_only`. They remain pending,
    so the next run can still pair them with a file that arrives within the wait window.
    """

    def start_query(files: DataFrame, root: str) -> StreamingQuery:
        return start_pairing(files, files, root)

    root = output_root(spark, out_dir)
    source = Source(spark, data_dir, "segment_files", FILE_IDENTITY, _ANNOUNCED)
    replay_incremental(source, root, start_query, deliveries)
    return read_pairs(spark, root).unionByName(read_pending(spark, root))
