"""End-to-end pipelines: validate deployments, clean their rows once, and write all products."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import is_in, quote
from driftwing.operators.columns import derive, project, summarise
from driftwing.plans.admission import admit_series, retire_others, store_for
from driftwing.plans.fleet.configuration import read_configuration, store_configuration
from driftwing.plans.imagery.metadata import parse_image_times, write_image_metadata
from driftwing.plans.imagery.names import list_images
from driftwing.plans.ingest import segments
from driftwing.plans.ingest.loading import stage_files
from driftwing.plans.products.acoustics import DEPTH_HEADER_LINES, write_acoustics
from driftwing.plans.products.cleaning import (
    distinct_series_keys,
    materialize_clean_series,
)
from driftwing.plans.products.description import (
    describe_series,
    measure_series,
    needs_gaps,
)
from driftwing.plans.products.full_trajectory import (
    column_ranges,
    list_variables,
    write_full_trajectory,
)
from driftwing.plans.products.profiles import (
    split_into_profiles,
    index_profiles,
    write_profile_index,
    write_profiles,
)
from driftwing.plans.products.trajectory import write_trajectory
from driftwing.sensors import DATA_MODES, SERIES_KEYS
from driftwing.session import memoize, run_concurrently
from driftwing.sinks.products import ProductStore
from driftwing.sinks.tables import write_report, write_table
from driftwing.sources.config import Configuration, parse_configs
from driftwing.sources.inputs import read_input
from driftwing.workspace import held, materialize, output_root, scratch_scope

COUNTS = ("trajectory_rows", "n_profiles", "profile_rows", "depth_lines", "image_rows")


def _filter_series(
    rows: DataFrame, deployments: Sequence[str] | None, data_mode: str | None
) -> DataFrame:
    if data_mode not in (None, *DATA_MODES):
        raise ValueError(
            f"The mode must be one of {', '.join(DATA_MODES)}, not {data_mode!r}"
        )
    if deployments is not None:
        rows = rows.where(is_in("deployment", deployments))
    return rows if data_mode is None else rows.where(f"data_mode = {quote(data_mode)}")


@dataclass
class _ProductSteps:
    """Steps that write products from one materialized clean series and return their output counts."""

    store: ProductStore
    configuration: Configuration
    series: DataFrame
    spans_dir: str
    images_dir: str
    image_mode: str
    switches: Mapping[str, bool]

    def __post_init__(self) -> None:
        extra_aggregations = (
            {"ranges": column_ranges(self.series)}
            if self.switches["full_trajectory"]
            else {}
        )
        self.measured = memoize(
            lambda: measure_series(self.series, **extra_aggregations)
        )
        self.descriptions = memoize(
            lambda: describe_series(
                self.series, self.configuration, self.measured().drop("ranges")
            )
        )

    def trajectory(self) -> list[DataFrame]:
        written = write_trajectory(self.series, self.descriptions(), self.store)
        return [written.withColumnRenamed("n_rows", "trajectory_rows")]

    def full_trajectory(self) -> list[DataFrame]:
        definitions = self.configuration.sensor_defs
        variables = materialize(
            list_variables(self.series, definitions, self.measured())
        )
        write_full_trajectory(self.series, variables, self.descriptions(), self.store)
        return []

    def profiles(self) -> list[DataFrame]:
        spans = self.store.own(
            read_input(self.store.spark, self.spans_dir, "profile_spans")
        )
        profile_rows = split_into_profiles(self.series, spans)

        def write_rows() -> DataFrame:
            written = write_profiles(
                profile_rows, spans, self.descriptions(), self.store
            )
            return written.withColumnRenamed("n_rows", "profile_rows")

        def write_index() -> DataFrame:
            profile_index = index_profiles(self.series, spans, profile_rows)
            written = write_profile_index(
                profile_index, self.descriptions(), self.store
            )
            return written.withColumnRenamed("n_rows", "n_profiles")

        return run_concurrently(self.store.spark, write_rows, write_index)

    def acoustics(self) -> list[DataFrame]:
        written = write_acoustics(self.series, self.store)
        return [
            project(
                written, *SERIES_KEYS, depth_lines=f"n_lines + {DEPTH_HEADER_LINES}"
            )
        ]

    def imagery(self) -> list[DataFrame]:
        images = list_images(
            read_input(self.store.spark, self.images_dir, "image_files")
        )
        mode = quote(self.image_mode)
        timestamped_images = parse_image_times(
            self.store.own(derive(images, data_mode=mode))
        )
        written = write_image_metadata(
            timestamped_images, self.series, self.store, self.image_mode
        )
        return [
            summarise(
                derive(written, data_mode=mode), SERIES_KEYS, image_rows="count(1)"
            )
        ]

    def write(self) -> list[DataFrame]:
        """Run the enabled steps concurrently."""
        steps = (
            getattr(self, name) for name, enabled in self.switches.items() if enabled
        )
        return [
            count_df
            for count_dfs in run_concurrently(self.store.spark, *steps)
            for count_df in count_dfs
        ]


def _build_summary(
    statuses: DataFrame, count_dfs: Sequence[DataFrame], counts: Sequence[str]
) -> DataFrame:
    """Return each series' status and output counts: zero if nothing was written, null if rejected."""
    rows = project(
        statuses, *SERIES_KEYS, "status", "folder", **dict.fromkeys(counts, "0L")
    )
    for count_df in count_dfs:
        rows = rows.unionByName(count_df, allowMissingColumns=True)
    totals = {"folder": "max(folder)", **{name: f"sum({name})" for name in counts}}
    totals_if_done = {
        name: f"if(max(status) = 'done', {total}, NULL)"
        for name, total in totals.items()
    }
    return summarise(rows, SERIES_KEYS, status="max(status)", **totals_if_done)


def deployment_products_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deployments: Sequence[str] | None = None,
    data_mode: str | None = None,
    trajectory: bool = True,
    full_trajectory: bool = True,
    profiles: bool = True,
    acoustics: bool = True,
    imagery: bool = True,
) -> DataFrame:
    """Write the selected products for the selected deployments and mode (all by default).

    Products are written to the returned `folder` under `out_dir`. A rejected deployment is reported
    in `status` without blocking the others, and its existing products are truncated. Every product
    overwrites its previous version, so an interrupted run can safely be rerun. The returned summary
    is written last, as `run_summary`. Images are matched to delayed-mode data unless `data_mode`
    selects real-time data.
    """
    product_flags = dict(
        trajectory=trajectory, full_trajectory=full_trajectory, profiles=profiles
    )
    product_flags |= dict(acoustics=acoustics, imagery=imagery)
    staged = _filter_series(
        read_input(spark, data_dir, "sensor_rows"), deployments, data_mode
    )
    configuration = read_configuration(spark, data_dir)
    root = output_root(spark, out_dir)
    with scratch_scope(spark):
        validation = admit_series(staged, configuration.deployments, "no_config")
        store = store_for(validation, root)
        retire_others(store, distinct_series_keys(validation.rows))
        series = materialize_clean_series(
            store.own(staged), with_gaps=needs_gaps(configuration)
        )
        products = _ProductSteps(
            store,
            configuration,
            series,
            data_dir,
            data_dir,
            data_mode or "delayed",
            product_flags,
        )
        summary = _build_summary(validation.rows, products.write(), COUNTS)
        return write_table(summary, f"{root}/run_summary")


def _stage_raw_files(
    raw: DataFrame, store: ProductStore, covered: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge, write and stage raw files. Return the staged rows and merged file counts per series."""
    files = materialize(
        segments.merged_files(materialize(segments.merge_segments(raw)))
    )
    rejected = segments.raw_rejects(raw)
    staged, *_ = run_concurrently(
        store.spark,
        lambda: stage_files(files, store.root, overwrite=True, covered=covered),
        lambda: segments.write_merged_files(files, store.root, covered),
        lambda: write_report(rejected, store.root, "rejected_raw_input", True, covered),
    )
    return store.own(staged.rows), summarise(
        files, SERIES_KEYS, merged_files="count(1)"
    )


def raw_to_products_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    deployments: Sequence[str] | None = None,
    data_mode: str | None = None,
    trajectory: bool = True,
    full_trajectory: bool = True,
    profiles: bool = True,
    acoustics: bool = True,
    imagery: bool = True,
) -> DataFrame:
    """Build all products from YAML configuration, raw files and images in a single run.

    Combines `config_load`, `segment_convert_merge`, `dba_stage_load` and `deployment_products_run`,
    and writes all their output to `out_dir` for use by downstream jobs. A deployment with a missing
    or invalid configuration file is rejected without affecting the others.
    """
    product_flags = dict(
        trajectory=trajectory, full_trajectory=full_trajectory, profiles=profiles
    )
    product_flags |= dict(acoustics=acoustics, imagery=imagery)
    raw = _filter_series(
        read_input(spark, data_dir, "segment_files"), deployments, data_mode
    )
    yaml_files = _filter_series(
        read_input(spark, data_dir, "config_files"), deployments, None
    )
    root = output_root(spark, out_dir)
    with scratch_scope(spark):
        configuration = store_configuration(parse_configs(yaml_files), root)
        validation = admit_series(raw, configuration.deployments, "bad_config")
        rejected = validation.rows.where("status != 'done'").select(
            *SERIES_KEYS, "status"
        )
        store = store_for(validation, root)
        series_in_scope = validation.rows.select(*SERIES_KEYS)
        write_report(
            rejected, root, "refused_series", warn=True, covered=series_in_scope
        )
        retire_others(store, series_in_scope)
        staged, merged_file_counts = _stage_raw_files(
            store.own(raw), store, series_in_scope
        )
        with held(staged) as compacted:
            series = materialize_clean_series(
                compacted, with_gaps=needs_gaps(configuration)
            )
        products = _ProductSteps(
            store,
            configuration,
            series,
            root,
            data_dir,
            data_mode or "delayed",
            product_flags,
        )
        count_dfs = [merged_file_counts, *products.write()]
        summary = _build_summary(validation.rows, count_dfs, ("merged_files", *COUNTS))
        return write_table(summary, f"{root}/run_summary")
