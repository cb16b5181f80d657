"""Export the attitude, position and depth files echo-sounder software uses to geolocate pings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import join_fields, quote
from driftwing.operators.columns import get_existing_columns, project, require_columns
from driftwing.operators.series import running_total
from driftwing.plans.products.cleaning import ROW_KEY, time_series, clean_series
from driftwing.sensors import SERIES_KEYS
from driftwing.sinks.datasets import RANGE_PARTITION_ID, sort_range_partitions
from driftwing.sinks.products import ProductStore
from driftwing.sinks.text_files import TextFile
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root

log = logging.getLogger(__name__)

SUPPORT_INPUTS = ("impitch", "imroll", "ilatitude", "ilongitude")

# Field expressions for the pitch, roll and position files, formatted for the echo-sounder software.
SUPPORT_FIELDS = {
    "angle_date": "date_format(sample_time, 'MM/dd/yyyy')",
    "gps_date": "date_format(sample_time, 'yyyy-MM-dd')",
    "time_text": "date_format(sample_time, 'HH:mm:ss')",
    "pitch_angle": "degrees(impitch)",
    "roll_angle": "degrees(imroll)",
    "latitude": "ilatitude",
    "longitude": "ilongitude",
}
# Header and field names for each support file.
SUPPORT_LAYOUTS = {
    "pitch": ("Pitch_date,Pitch_time,Pitch_angle", "angle_date time_text pitch_angle"),
    "roll": ("Roll_date,Roll_time,Roll_angle", "angle_date time_text roll_angle"),
    "gps": (
        "GPS_date,GPS_time,Latitude,Longitude",
        "gps_date time_text latitude longitude",
    ),
}

# Version header and field expressions for the depth line file. Status 3 marks a point as good.
DEPTH_FILE_VERSION = "EVBD 3 8.0.73.30735"
DEPTH_FIELDS = {
    "date_text": "date_format(sample_time, 'yyyyMMdd')",
    "time_text": "concat(date_format(sample_time, 'HHmmss'), '0000')",
    "depth": "idepth",
    "status_code": "3",
}
DEPTH_HEADER_LINES = 2

SUPPORT_FILES = tuple(
    TextFile(
        f"{{deployment}}-{{data_mode}}-{name}.csv",
        join_fields(SUPPORT_FIELDS[field] for field in fields.split()),
        header,
    )
    for name, (header, fields) in SUPPORT_LAYOUTS.items()
)
DEPTH_FILE = TextFile(
    "{deployment}-{data_mode}-depth.evl",
    join_fields(DEPTH_FIELDS.values(), "\t"),
    DEPTH_FILE_VERSION + "\n{n_lines}",
)


def write_acoustics(
    series_df: DataFrame, store: ProductStore, support: bool = True, depth: bool = True
) -> DataFrame:
    """Write the support files, the depth file or both from a materialized, interpolated series.

    No shuffle is needed if the series was stored using `sort_range_partitions`. Returns the number
    of data lines, `n_lines`, per deployment and mode.
    """
    required_cols = (
        *(SUPPORT_INPUTS if support else ()),
        *(["idepth"] if depth else ()),
    )
    require_columns(series_df, (*ROW_KEY, *required_cols), "acoustics files")
    files = (*(SUPPORT_FILES if support else ()), *([DEPTH_FILE] if depth else ()))
    sort_cols = get_existing_columns(series_df, [RANGE_PARTITION_ID, "sample_time"])
    written_df = store.write_text(series_df, "acoustics", sort_cols, *files).where(
        "kind = 0"
    )
    if realtime_count := written_df.where("data_mode = 'rt'").count():
        log.warning(
            "Acoustics files of %d deployments rest on thinned rt data", realtime_count
        )
    return written_df.select(*SERIES_KEYS, "n_lines")


def _materialize_series(staged_df: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    series_df = clean_series(staged_df, variables, in_order=True)
    require_columns(series_df, variables, "acoustics files")
    return materialize(
        sort_range_partitions(project(series_df, *ROW_KEY, *variables), *ROW_KEY)
    )


def acoustics_support_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each deployment's pitch, roll and position files, and return their fields."""
    staged_df = read_input(spark, data_dir, "sensor_rows")
    df = _materialize_series(staged_df, SUPPORT_INPUTS)
    write_acoustics(
        df, ProductStore.covering(staged_df, output_root(spark, out_dir)), depth=False
    )
    return project(df, *ROW_KEY, **SUPPORT_FIELDS)


def acoustics_depth_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each deployment's depth line file, and return its numbered lines."""
    staged_df = read_input(spark, data_dir, "sensor_rows")
    df = _materialize_series(staged_df, ("idepth",))
    store = ProductStore.covering(staged_df, output_root(spark, out_dir))
    headers_df = project(
        write_acoustics(df, store, support=False),
        *SERIES_KEYS,
        f"stack(2, 1L, {quote(DEPTH_FILE_VERSION)}, 2L, string(n_lines)) AS (line_no, header_text)",
    )
    body_df = project(
        running_total(df, time_series(df), "1", "position"),
        *SERIES_KEYS,
        line_no=f"position + {DEPTH_HEADER_LINES}",
        **DEPTH_FIELDS,
    )
    return headers_df.unionByName(body_df, allowMissingColumns=True)
