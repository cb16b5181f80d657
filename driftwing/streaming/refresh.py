"""Scheduled real-time pipeline: merge new raw files, load them, and refresh the trajectories."""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import broadcast_if_small
from driftwing.plans.fleet.configuration import find_configuration
from driftwing.plans.ingest.loading import parse_files, staged_rows
from driftwing.plans.ingest.segments import merge_segments, with_kept, with_roles
from driftwing.plans.products.cleaning import clean_series
from driftwing.plans.products.trajectory import staged_to_trajectory
from driftwing.sinks.products import ProductStore
from driftwing.sinks.upserts import UpsertTable
from driftwing.sources.config import Configuration
from driftwing.sources.inputs import RawFiles
from driftwing.streaming.runner import DEFAULT_MIN_BATCHES, compute_arrival_boundaries
from driftwing.workspace import materialize, output_root, scratch_scope, write_counted


@dataclass(frozen=True)
class RealtimePipeline:
    """Maintains the tables under `root`: `merged` files, their `staged` rows and the `runs` log.

    A run takes its number from the log and writes its log entry last. An interrupted run is
    therefore retried under the same number and overwrites its partial output. If `configuration`
    is set, the trajectories include its metadata.
    """

    spark: SparkSession
    root: str
    configuration: Configuration | None = None

    def _table(self, name: str, *keys: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.root}/{name}", keys)

    def due(self, files: RawFiles) -> DataFrame:
        """Return the files of every pair that has a new file or a file with changed content."""
        run_no = self._table("runs").next_batch()
        files_with_roles = with_roles(files.versions())
        candidates = project(
            files_with_roles.dropna(subset="file_role"), "flight_path", digest="version"
        )
        if run_no:
            merged_table = self._table("merged", "file_path")
            latest = merged_table.latest(
                merged_table.versions(before=run_no).select(
                    "file_path", "digests", "batch"
                )
            )
            processed = project(
                latest, "file_path AS flight_path", "explode(digests) AS digest"
            )
            candidates = candidates.join(
                processed, ["flight_path", "digest"], "left_anti"
            )
        return files_with_roles.join(candidates, "flight_path", "left_semi")

    def _live_segments(self) -> DataFrame:
        """Return each segment flagged `kept`, with the `batch` in which it was last merged."""
        merged_table = self._table("merged", "file_path")
        latest = merged_table.latest(
            derive(merged_table.versions(), run="batch").drop("file_text")
        )
        live_segments = with_kept(latest).where("kept")
        return project(
            live_segments,
            "deployment",
            "output_name",
            source_file="file_path",
            batch="run",
        )

    def _rows_of(self, segments: DataFrame) -> DataFrame:
        """Read the staged rows of `segments`, skipping runs before their earliest `batch`."""
        segments = write_counted(segments)
        [min_batch] = project(segments.rows, "min(batch)").first()
        staged = self._table("staged").versions(
            since=sys.maxsize if min_batch is None else min_batch
        )
        segment_rows = staged.join(
            broadcast_if_small(segments), ["deployment", "source_file", "batch"]
        )
        return derive(segment_rows, source_file="output_name").drop(
            "batch", "output_name"
        )

    def refresh(self, files: RawFiles | DataFrame) -> None:
        """Run one incremental refresh over the raw files received so far.

        Only the segments returned by `due` are read, merged and parsed, and only their deployments'
        trajectories are rewritten.
        """
        files = RawFiles(files) if isinstance(files, DataFrame) else files
        run_no = self._table("runs").next_batch()
        merged_table = self._table("merged", "file_path")
        with scratch_scope(self.spark):
            pending_files = materialize(self.due(files))
            digests = summarise(
                pending_files, ["flight_path"], digests="collect_list(version)"
            )
            digests = digests.withColumnRenamed("flight_path", "file_path")
            merged_table.commit(
                merge_segments(files.open(pending_files)).join(digests, "file_path"),
                run_no,
            )
            merged = merged_table.batch(run_no)
            converted = merged.where("status != 'skipped'")
            self._table("staged").commit(staged_rows(parse_files(converted)), run_no)
            live_segments = self._live_segments().join(
                merged, "deployment", "left_semi"
            )
            store = ProductStore.covering(merged, self.root)
            staged_to_trajectory(
                self._rows_of(live_segments), store, self.configuration
            )
        log_entry = project(
            merged,
            run_no=str(run_no),
            finished_at="localtimestamp()",
            n_segments="count(1)",
            n_skipped="count_if(status = 'skipped')",
            n_rows="coalesce(sum(flight_rows + science_rows), 0)",
        )
        self._table("runs").commit(log_entry, run_no)

    def runs(self) -> DataFrame:
        """Return the run log, with one row per completed run."""
        return self._table("runs").current()

    def staged(self) -> DataFrame:
        """Return all live segments' staged rows, with the merged file name as `source_file`."""
        return self._rows_of(self._live_segments())


def realtime_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    runs: int = DEFAULT_MIN_BATCHES,
    config_dir: str | None = None,
) -> DataFrame:
    """Refresh the real-time trajectories and return their depth and attitude.

    Files are processed in arrival order in up to `runs` runs. One is enough for a scheduler that
    calls this frequently with the same `out_dir`. `config_dir` is a data directory whose
    configuration supplies the trajectories' units and attributes.
    """
    files = RawFiles.listed(spark, data_dir).where("data_mode = 'rt'")
    pipeline = RealtimePipeline(
        spark, output_root(spark, out_dir), find_configuration(spark, config_dir)
    )
    for boundary in compute_arrival_boundaries(pipeline.due(files), runs):
        pipeline.refresh(files.where(f"{to_epoch_micros('arrived_at')} <= {boundary}"))
    pipeline.refresh(files)
    attitude_columns = ("imdepth", "impitch", "imroll")
    series = clean_series(pipeline.staged(), attitude_columns)
    id_columns = ("deployment", "sample_time", "source_file AS output_name")
    return project(
        series, *id_columns, "sci_water_temp AS temperature", *attitude_columns
    )
