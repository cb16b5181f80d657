"""Split the clean series into profiles (individual dives and climbs)."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import finite_or_null
from driftwing.functions.text import quote
from driftwing.functions.times import (
    clock_micros,
    from_epoch_micros,
    to_epoch_micros,
    seconds_between,
)
from driftwing.operators.columns import derive, get_existing_columns, project, summarise
from driftwing.operators.interpolate import interpolate_at_probes
from driftwing.operators.intervals import (
    join_hours,
    join_hours_by_partition,
    join_spans,
    bin_spans_by_hour,
)
from driftwing.operators.lookup import broadcast_if_small, is_broadcastable
from driftwing.operators.ranking import keep_last
from driftwing.plans.ingest.per_file import SHORTEST_PROFILE_SECONDS
from driftwing.plans.products.cleaning import ROW_KEY, time_series, clean_rows
from driftwing.plans.products.description import (
    EXTENT,
    about,
    fill_attributes,
    list_series,
    measure_coverage,
)
from driftwing.plans.products.trajectory import common_series, common_variables
from driftwing.sensors import SERIES_KEYS
from driftwing.session import run_concurrently, get_setting
from driftwing.sinks.datasets import RANGE_PARTITION_ID, sort_range_partitions
from driftwing.sinks.products import ProductStore
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root, scratch_scope, write_counted

SPAN_TIME_COLUMNS = ("profile_time", "start_time", "end_time")
NAME_TIME_FORMAT = "yyyyMMdd'T'HHmmss"
# Average the offsets, because summing full epoch timestamps would lose precision.
_MEAN_SECONDS = f"{to_epoch_micros('end_time')} / 1e6 + avg({seconds_between('end_time', 'sample_time')})"


def _with_profile_names(spans: DataFrame) -> DataFrame:
    formatted_time = f"date_format(profile_time, {quote(NAME_TIME_FORMAT)})"
    return derive(
        spans, profile_name=f"concat_ws('_', deployment, {formatted_time}, data_mode)"
    )


def deduplicate_spans_by_name(spans: DataFrame) -> DataFrame:
    """Keep the latest span per `profile_name`. Names have one-second resolution and can collide."""
    key = ["profile_name", *SERIES_KEYS]
    latest_spans = keep_last(
        _with_profile_names(spans), key, [*SPAN_TIME_COLUMNS, "direction"]
    )
    return project(
        latest_spans, *key, *SPAN_TIME_COLUMNS, "direction AS profile_direction"
    )


def split_into_profiles(series: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each row of a materialized series to every deduplicated span that contains it.

    The result is range-partitioned as described in `sort_range_partitions`.
    """
    hourly_bins = bin_spans_by_hour(
        deduplicate_spans_by_name(spans), series, SERIES_KEYS, "sample_time"
    )
    if is_broadcastable(hourly_bins):
        return join_hours(series, hourly_bins, SERIES_KEYS, "sample_time")
    return join_hours_by_partition(
        series, hourly_bins, SERIES_KEYS, "sample_time", RANGE_PARTITION_ID
    )


def write_profiles(
    profile_rows: DataFrame,
    spans: DataFrame,
    descriptions: DataFrame,
    store: ProductStore,
) -> DataFrame:
    """Write `{deployment}-{data_mode}-profiles`, and report duplicate profile names.

    Rows are sorted by name, so Parquet statistics can locate a profile without one file per profile.
    A sample at a turning point belongs to both adjacent profiles. The files store the global
    attributes as configured; `write_profile_index` populates them for each profile.
    """
    variables = common_variables(profile_rows)
    base_columns = ["profile_name", "profile_direction", "time"]
    rows = derive(profile_rows, time="sample_time").select(
        *SERIES_KEYS, RANGE_PARTITION_ID, *base_columns, *variables.values()
    )
    if "given_attributes" in descriptions.columns:
        descriptions = derive(descriptions, about=about("given_attributes"))
    name_counts = summarise(
        _with_profile_names(spans), [*SERIES_KEYS, "profile_name"], n_spans="count(1)"
    )
    sort_columns = ["profile_name", "time"]
    written, _ = run_concurrently(
        store.spark,
        lambda: store.write(
            rows, "profiles", descriptions, base_columns, sort_columns, variables
        ),
        lambda: store.report(name_counts.where("n_spans > 1"), "shared_profile_names"),
    )
    return written


def _profile_centres(clean_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Interpolate `profile_lat` and `profile_lon` at each distinct `profile_time` in `spans`."""
    fixes = project(clean_df, *ROW_KEY, profile_lat="latitude", profile_lon="longitude")
    fixes = fixes.where("profile_lat IS NOT NULL OR profile_lon IS NOT NULL")
    midpoints = project(spans, *SERIES_KEYS, sample_time="profile_time").distinct()
    positions = interpolate_at_probes(
        midpoints, fixes, time_series(fixes), ["profile_lat", "profile_lon"]
    )
    return positions.withColumnRenamed("sample_time", "profile_time")


def _measure_profiles(profile_rows: DataFrame) -> DataFrame:
    """Compute each profile's coverage (see `measure_coverage`), direction and mean time.

    The median gap takes several passes, so the few required columns are materialized. Profiles too
    large for one task are aggregated separately, so that only they use the expensive median path.
    """
    keys = [*SERIES_KEYS, "profile_name", "profile_time", "end_time"]

    def aggregate_profiles(rows: DataFrame) -> DataFrame:
        aggregations = {
            "profile_direction": "max(profile_direction)",
            "mean_seconds": _MEAN_SECONDS,
        }
        return measure_coverage(rows, keys, n_rows="count(1)", **aggregations)

    if "gap" not in profile_rows.columns:
        return aggregate_profiles(profile_rows)
    gap_within_profile = f"gap <= {seconds_between('start_time', 'sample_time')}"
    required_columns = (
        *keys,
        "profile_direction",
        "sample_time",
        *get_existing_columns(profile_rows, EXTENT.values()),
    )
    rows = materialize(
        project(
            profile_rows, *required_columns, gap=f"if({gap_within_profile}, gap, NULL)"
        )
    )
    gap_counts = summarise(rows, keys, n="count(gap)")
    oversized = write_counted(
        gap_counts.where(f"n > {get_setting(profile_rows.sparkSession, 'blockRows')}")
    )
    if not oversized.n_rows:
        return aggregate_profiles(rows)
    regular_rows, oversized_rows = (
        rows.join(broadcast_if_small(oversized), keys, how) for how in ("anti", "semi")
    )
    return aggregate_profiles(regular_rows).unionByName(
        aggregate_profiles(oversized_rows)
    )


def index_profiles(
    series: DataFrame, spans: DataFrame, profile_rows: DataFrame
) -> DataFrame:
    """Materialize one row per profile with its direction, coverage, mean time and centre.

    `profile_rows` is the output of `split_into_profiles`.
    """
    coverage = _measure_profiles(profile_rows)
    with_mean_time = derive(
        coverage, mean_time=from_epoch_micros(clock_micros("mean_seconds"))
    )
    return materialize(
        with_mean_time.join(
            _profile_centres(series, spans), [*SERIES_KEYS, "profile_time"], "left"
        )
    )


def write_profile_index(
    index: DataFrame, descriptions: DataFrame, store: ProductStore
) -> DataFrame:
    """Write `{deployment}-{data_mode}-profile-index`: what each single profile says of itself."""
    configured_attributes = project(
        descriptions, *SERIES_KEYS, global_attributes="given_attributes"
    )
    columns = ["profile_name", "profile_direction", "mean_time", "profile_time"]
    columns += ["profile_lat", "profile_lon", "n_rows", "global_attributes"]
    rows = fill_attributes(index.join(configured_attributes, list(SERIES_KEYS))).select(
        *SERIES_KEYS, *columns
    )
    rows = sort_range_partitions(rows.hint("rebalance", *SERIES_KEYS), *SERIES_KEYS)
    index_descriptions = derive(
        descriptions,
        variables="slice(variables, 1, 0)",
        about=about("given_attributes"),
    )
    return store.write(
        rows, "profile-index", index_descriptions, columns, ["profile_name"], {}
    )


def read_profile(store: ProductStore, profile_name: str) -> DataFrame:
    """Read a single profile by its name, `{deployment}_{yyyyMMddTHHmmss}_{data_mode}`."""
    deployment, _, data_mode = profile_name.rsplit("_", 2)
    profiles = store.read(deployment, data_mode, "profiles")
    return profiles.where(f"profile_name = {quote(profile_name)}")


def locate_profiles(clean_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the mean sample time and midpoint position of each distinct non-empty span."""
    key = [*SERIES_KEYS, *SPAN_TIME_COLUMNS]
    track = materialize(clean_df.select(*ROW_KEY, "latitude", "longitude"))
    span_stats = summarise(
        join_spans(track, spans.select(*key).distinct(), SERIES_KEYS, "sample_time"),
        key,
        n_samples="count(1)",
        mean_seconds=_MEAN_SECONDS,
    )
    return span_stats.join(
        _profile_centres(track, spans), [*SERIES_KEYS, "profile_time"], "left"
    )


def staged_to_profiles(
    spark: SparkSession, data_dir: str, root: str, data_mode: str | None = None
) -> ProductStore:
    """Clean the staged rows in `data_dir`, optionally filtered by mode, and write their profiles."""
    staged, spans = (
        read_input(spark, data_dir, name) for name in ("sensor_rows", "profile_spans")
    )
    staged = staged.where(f"data_mode = {quote(data_mode)}") if data_mode else staged
    store = ProductStore.covering(staged, root)
    with scratch_scope(spark):
        series = common_series(staged)
        write_profiles(
            split_into_profiles(series, spans), spans, list_series(series), store
        )
    return store


def profile_product(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every dive and climb as a named profile, the format that data archives expect."""
    store = staged_to_profiles(spark, data_dir, output_root(spark, out_dir))
    profiles = store.own(store.table("profiles"))
    id_columns = (
        *SERIES_KEYS,
        "profile_name",
        "time AS sample_time",
        "profile_direction",
    )
    return project(
        profiles, *id_columns, "idepth", "lat", "lon", "temperature", "salinity"
    )


def profile_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest_seconds: float = SHORTEST_PROFILE_SECONDS,
) -> DataFrame:
    """Compute the time and position that archives use to index each full-length profile."""
    staged, spans = (
        read_input(spark, data_dir, name) for name in ("sensor_rows", "profile_spans")
    )
    full_length_spans = spans.where(
        f"{finite_or_null('total_seconds')} >= {shortest_seconds}"
    )
    return locate_profiles(clean_rows(staged), full_length_spans)
