"""Enrich images with the glider's position, depth and attitude at capture time."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import floor_to_multiple
from driftwing.functions.text import csv_field, join_fields, quote
from driftwing.functions.times import from_epoch_micros, seconds_between
from driftwing.operators.asof import match_positions, nearest
from driftwing.operators.columns import derive, project, require_columns, summarise
from driftwing.operators.interpolate import interpolate_at_nearest_row
from driftwing.operators.intervals import join_hours, bin_spans_by_hour
from driftwing.operators.lookup import broadcast_if_small, materialize_lookup
from driftwing.operators.series import by_time
from driftwing.plans.imagery.names import (
    list_images,
    infer_naming_schemes,
    with_image_time,
)
from driftwing.plans.products.cleaning import (
    ROW_KEY,
    normalize_staged_rows,
    deduplicated_time_series,
)
from driftwing.plans.products.profiles import deduplicate_spans_by_name
from driftwing.sensors import INTERPOLATED
from driftwing.session import run_concurrently
from driftwing.sinks.products import ProductStore
from driftwing.sinks.tables import write_report
from driftwing.sinks.text_files import TextFile
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root, write_counted

log = logging.getLogger(__name__)

# Maps each glider state column added to an image to its interpolated source variable.
GLIDER_STATE_COLUMNS = {
    "latitude": "ilatitude",
    "longitude": "ilongitude",
    "depth": "idepth",
    "pitch": "impitch",
    "roll": "imroll",
}
MATCH_TIME_COLUMNS = ("img_dt", "glider_dt", "diff_dt_seconds")
METADATA_FILE = TextFile(
    "{deployment}-imagery-metadata.csv",
    join_fields([csv_field("img_file"), *MATCH_TIME_COLUMNS, *GLIDER_STATE_COLUMNS]),
    ",".join(["img_file", *MATCH_TIME_COLUMNS, *GLIDER_STATE_COLUMNS]),
)


def read_staged_rows(
    spark: SparkSession, data_dir: str, data_mode: str = "delayed"
) -> DataFrame:
    """Read the staged sensor rows for one data mode."""
    return read_input(spark, data_dir, "sensor_rows").where(
        f"data_mode = {quote(data_mode)}"
    )


def _filter_deployments_with_images(df: DataFrame, images: DataFrame) -> DataFrame:
    deployments = materialize_lookup(images.select("deployment").distinct())
    return df.join(deployments, "deployment", "left_semi")


def match_glider_state(
    img_times: DataFrame, staged: DataFrame, state: Iterable[str]
) -> DataFrame:
    """Add `glider_dt` and the `state` columns to materialized, distinct (`deployment`, `img_dt`).

    The `staged` rows of one data mode are cleaned, interpolated and matched in the same blocks, so
    the cleaned series is never materialized.
    """
    df, variables = normalize_staged_rows(staged), {
        name: GLIDER_STATE_COLUMNS[name] for name in state
    }
    sources = {
        name: x if x in df.columns else INTERPOLATED[x] for name, x in variables.items()
    }
    require_columns(df, sources.values(), "image metadata")
    df = _filter_deployments_with_images(df, img_times)
    series_spec = replace(deduplicated_time_series(df), keys=("deployment",))
    probes = derive(img_times, sample_time="img_dt")
    matched = interpolate_at_nearest_row(probes, df, series_spec, sources, "glider_dt")
    return derive(matched, glider_dt=from_epoch_micros("glider_dt")).drop("sample_time")


def _with_time_diff(matched: DataFrame) -> DataFrame:
    whole_seconds = f"floor({seconds_between('glider_dt', 'img_dt')})"
    return derive(matched, diff_dt_seconds=f"double({whole_seconds})")


def match_to_staged(
    images: DataFrame,
    staged: DataFrame,
    state: Iterable[str] = tuple(GLIDER_STATE_COLUMNS),
) -> DataFrame:
    """Add the time and state of the nearest cleaned row of one data mode, with no maximum gap."""
    keys = ["deployment", "img_dt"]
    img_times = materialize(images.select(keys).where("img_dt IS NOT NULL").distinct())
    return _with_time_diff(
        images.join(match_glider_state(img_times, staged, state), keys, "left")
    )


def match_to_series(images: DataFrame, series: DataFrame) -> DataFrame:
    """Like `match_to_staged`, but for a series already cleaned, interpolated and materialized.

    Images are sorted together with the sensor rows to avoid joining the matches back. Skewed
    timestamps, such as those from a stuck clock, are salted across blocks by file path hash.
    """
    require_columns(
        series, (*ROW_KEY, *GLIDER_STATE_COLUMNS.values()), "image metadata"
    )
    times = {"img_dt": "sample_time", "glider_dt": "sample_time"}
    samples = project(
        _filter_deployments_with_images(series, images),
        "deployment",
        **times,
        **GLIDER_STATE_COLUMNS,
    )
    probes = derive(images.where("img_dt IS NOT NULL"), _spread="hash(file_path)")
    series_spec = by_time(images, ["deployment"], "img_dt", "_spread")
    matched = match_positions(probes, samples, series_spec, "img_dt", nearest()).drop(
        "_spread"
    )
    unparsed = images.where("img_dt IS NULL")
    return _with_time_diff(matched.unionByName(unparsed, allowMissingColumns=True))


def _validate_deployments(images: DataFrame, sensor_rows: DataFrame) -> DataFrame:
    name_stats = summarise(
        images,
        ["deployment", "time_position"],
        n_unparsed="count_if(img_dt IS NULL)",
        uneven_names="min(length(img_file)) != max(length(img_file))",
    )
    row_counts = summarise(
        normalize_staged_rows(sensor_rows), ["deployment"], n_rows="count(1)"
    )
    return derive(
        name_stats.join(row_counts, "deployment", "left"),
        reason="""CASE WHEN time_position IS NULL THEN 'no_space'
                       WHEN n_unparsed > 0 THEN 'bad_name'
                       WHEN n_rows IS NULL THEN 'no_data' END""",
    )


def parse_image_times(images: DataFrame) -> DataFrame:
    """Materialize images with `img_dt` parsed at the offset from their deployment's first name."""
    parsed = with_image_time(
        images.join(infer_naming_schemes(images), "deployment"), "time_position"
    )
    return materialize(parsed.drop("first_name"))


def write_image_metadata(
    images: DataFrame,
    sensor_rows: DataFrame,
    store: ProductStore,
    data_mode: str = "delayed",
    match_fn: Callable[[DataFrame, DataFrame], DataFrame] = match_to_series,
) -> DataFrame:
    """Match images from `parse_image_times` to `sensor_rows` with `match_fn` and write metadata.

    An unparseable name suggests that files were mixed up, so its whole deployment is rejected and
    reported.
    """
    if data_mode == "rt":
        log.warning("Image metadata will rest on thinned rt data")
    sensor_rows = sensor_rows.where(f"data_mode = {quote(data_mode)}")
    checks = write_counted(_validate_deployments(images, sensor_rows))
    accepted = images.join(
        broadcast_if_small(checks).where("reason IS NULL"), "deployment", "left_semi"
    )
    rejected, uneven_lengths = map(
        checks.rows.where, ("reason IS NOT NULL", "uneven_names")
    )
    columns = (
        "file_path",
        "deployment",
        "img_file",
        *MATCH_TIME_COLUMNS,
        *GLIDER_STATE_COLUMNS,
    )
    metadata, *_ = run_concurrently(
        store.spark,
        lambda: materialize(project(match_fn(accepted, sensor_rows), *columns)),
        lambda: store.report(rejected, "refused_imagery", ["deployment"]),
        lambda: store.report(uneven_lengths, "uneven_name_lengths", ["deployment"]),
    )
    csv_rows = derive(metadata, data_mode=quote(data_mode))
    store.write_text(csv_rows, "imagery", ["img_dt", "img_file"], METADATA_FILE)
    return metadata


def image_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    extension: str = "jpg",
    data_mode: str = "delayed",
) -> DataFrame:
    """Write each image's position, depth and attitude, for deployments whose image names all parse."""
    images = list_images(read_input(spark, data_dir, "image_files"), extension)
    staged = read_staged_rows(spark, data_dir, data_mode)
    store = ProductStore.covering(staged, output_root(spark, out_dir))
    parsed = parse_image_times(images)
    return write_image_metadata(parsed, staged, store, data_mode, match_to_staged)


def image_metadata_lenient(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    extension: str = "jpg",
) -> DataFrame:
    """Geolocate images by parsing each name independently, and report only the unmatched ones."""
    images = list_images(read_input(spark, data_dir, "image_files"), extension)
    state_cols = ("latitude", "longitude", "depth")
    status = """CASE WHEN img_dt IS NULL THEN 'bad_name' WHEN glider_dt IS NULL THEN 'no_data'
                     ELSE 'ok' END AS status"""
    columns = ("file_path", "deployment", status, *MATCH_TIME_COLUMNS, *state_cols)
    matched = match_to_staged(
        with_image_time(images), read_staged_rows(spark, data_dir), state_cols
    )
    metadata = materialize(project(matched, *columns))
    failed = project(
        metadata.where("status != 'ok'"), "file_path", "deployment", reason="status"
    )
    write_report(failed, output_root(spark, out_dir), "unmatched_images", warn=True)
    return metadata


def image_profile_coverage(
    spark: SparkSession, data_dir: str, *, band_metres: float = 50
) -> DataFrame:
    """Count images by depth band for each dive and climb, to show water column coverage."""
    images = list_images(read_input(spark, data_dir, "image_files"))
    parsed = with_image_time(images).where("img_dt IS NOT NULL")
    counts_per_second = materialize(
        summarise(parsed, ["deployment", "img_dt"], n="count(1)")
    )
    matched = match_glider_state(
        counts_per_second, read_staged_rows(spark, data_dir), ["depth"]
    )
    band_top = floor_to_multiple("greatest(round(depth, 6), 0)", band_metres)
    binned = derive(matched.where("depth IS NOT NULL"), band_top=band_top)
    spans = deduplicate_spans_by_name(
        read_input(spark, data_dir, "profile_spans").where("data_mode = 'delayed'")
    )
    hourly_spans = bin_spans_by_hour(spans, counts_per_second, ["deployment"], "img_dt")
    return summarise(
        join_hours(binned, hourly_spans, ["deployment"], "img_dt"),
        ["deployment", "profile_name", "band_top"],
        n_images="sum(n)",
        first_image="min(img_dt)",
        last_image="max(img_dt)",
    )
