"""Sessionize a stream of staged rows, appending each session when a logging gap closes it.

Each batch is pre-aggregated into time slots as long as the session gap, so a slot's rows always
belong to one session. Spark's session window then merges these few slots with each series' open
session, which is the only state. It is stored in a table rather than managed by a watermark,
because event time advances independently for each glider and mode, and no row may be dropped.

Closed sessions are only read when a late row precedes its series' open session. Sessions that it
extends or bridges are marked `merged`, and the combined session is appended to replace them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import broadcast_if_small
from driftwing.plans.products.cleaning import normalize_staged_rows
from driftwing.sensors import SERIES_KEYS
from driftwing.sinks.upserts import Handover, UpsertTable
from driftwing.streaming.runner import DEFAULT_MIN_BATCHES, replay_staged_rows, start
from driftwing.workspace import materialize, output_root, write_counted

# A logging gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60

_KEYS = list(SERIES_KEYS)
_PAUSE = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
_SESSION_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "n_rows": "sum(n_rows)",
    "max_depth": "max(max_depth)",
}


def _closed_sessions_table(spark: SparkSession, root: str) -> UpsertTable:
    keys = (*SERIES_KEYS, "session_start", "session_end")
    return UpsertTable(spark, f"{root}/closed", keys, "session_end")


def merge_spans(spans: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Merge each series' spans (slots or sessions) that are at most the session gap apart."""
    duration_seconds = f"cast({to_epoch_micros('session_end')} - {to_epoch_micros('session_start')} AS DECIMAL(18)) / 1000000"
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, {duration_seconds} + {SESSION_GAP_SECONDS})"
    )
    window = F.session_window("session_start", gap_duration)
    return summarise(
        spans, [*SERIES_KEYS, window], **_SESSION_AGGREGATES, **extra_aggregates
    ).drop("session_window")


def _find_nearby_closed_sessions(
    slots: DataFrame, open_sessions: DataFrame, closed_table: UpsertTable, batch_id: int
) -> DataFrame:
    """Return the closed sessions near slots that start before their series' open session."""
    open_starts = project(open_sessions, *SERIES_KEYS, opened="session_start")
    late_ranges = summarise(
        slots.join(open_starts, _KEYS).where("session_start < opened"),
        [*SERIES_KEYS, "opened"],
        since=f"min(session_start) - {_PAUSE}",
        until=f"max(session_end) + {_PAUSE}",
    )
    late_ranges = write_counted(late_ranges)
    weeks_sql = "array_append(sequence(since, opened, INTERVAL 7 DAYS), opened)"
    stored = closed_table.versions_near(
        project(late_ranges.rows, session_end=f"explode({weeks_sql})"), batch_id
    )
    candidates = stored.join(broadcast_if_small(late_ranges), _KEYS)
    overlapping = candidates.where("session_end >= since AND session_start <= until")
    return closed_table.latest(overlapping).where("NOT merged").select(slots.columns)


def _write_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    closed_table = _closed_sessions_table(spark, root)
    state = Handover(spark, f"{root}/open")
    slots = materialize(
        summarise(batch, [*SERIES_KEYS, "slot"], **_SESSION_AGGREGATES).drop("slot")
    )
    spans = derive(slots, was_closed="false")
    if batch_id:
        open_sessions = state.left_by(batch_id - 1)
        nearby_closed = derive(
            _find_nearby_closed_sessions(slots, open_sessions, closed_table, batch_id),
            was_closed="true",
        )
        spans = spans.union(derive(open_sessions, was_closed="false")).union(
            nearby_closed
        )
    closed_spans_sql = (
        "collect_list(if(was_closed, struct(session_start, session_end), NULL))"
    )
    changed = merge_spans(
        spans, parts=closed_spans_sql, untouched="every(was_closed)"
    ).where("NOT untouched")
    latest_start_sql = (
        f"max(session_start) OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    )
    sessions = materialize(
        derive(changed, is_open=f"session_start = {latest_start_sql}")
    )

    superseded_sql = "inline(array_remove(parts, struct(session_start, session_end)))"
    superseded = project(sessions, *SERIES_KEYS, superseded_sql, merged="true")
    closed_sessions = project(
        sessions.where("NOT is_open"), *slots.columns, merged="false"
    )
    state.leave(sessions.where("is_open").select(slots.columns), batch_id)
    closed_table.commit(
        closed_sessions.unionByName(superseded, allowMissingColumns=True), batch_id
    )


def start_sessions(
    rows: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each session to the table `closed` as soon as a later row shows that it has ended."""
    sample_micros = to_epoch_micros("sample_time")
    gap_micros = SESSION_GAP_SECONDS * 10**6
    row_spans = project(
        normalize_staged_rows(rows),
        *SERIES_KEYS,
        slot=f"{sample_micros} - pmod({sample_micros}, {gap_micros})",
        session_start="sample_time",
        session_end="sample_time",
        n_rows="1L",
        max_depth="double(m_depth)",
    )
    return start(row_spans, partial(_write_batch, root), root, every)


def read_closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return the closed sessions, excluding those superseded by a merge."""
    return (
        _closed_sessions_table(spark, root).current().where("NOT merged").drop("merged")
    )


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return all sessions so far, including each series' open session."""
    last_batch_id = _closed_sessions_table(spark, root).next_batch() - 1
    return read_closed_sessions(spark, root).unionByName(
        Handover(spark, f"{root}/open").left_by(last_batch_id)
    )


def stream_surfacing_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Split incoming rows into sessions at logging gaps over 30 minutes, such as surfacings."""
    root = output_root(spark, out_dir)
    replay_staged_rows(spark, data_dir, root, start_sessions, deliveries, ["m_depth"])
    return read_sessions(spark, root)
