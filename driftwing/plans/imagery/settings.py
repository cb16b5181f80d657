"""Timelines of the settings that pilots sent to each glider's camera."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import csv_field, join_fields, matches, quote, split_lines
from driftwing.operators.asof import join_asof, latest
from driftwing.operators.columns import derive, project
from driftwing.operators.ranking import keep_last
from driftwing.operators.series import by_value, number_rows
from driftwing.plans.imagery.names import list_images, with_image_time
from driftwing.session import run_concurrently
from driftwing.sinks.tables import write_report
from driftwing.sinks.text_files import TextFile, write_text_files
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root

# Settings file kinds in timeline order, each with its suffix and a predicate for effective lines.
FILE_KINDS = {
    "ma": ("_sample87.ma", "startswith(file_line, 'b_arg')"),
    "cfg": ("_solocam.cfg", "startswith(file_line, '$,')"),
    "ini": ("_solocam.ini", "contains(file_line, ':') AND contains(file_line, '_')"),
    "dat": (
        "_proglets.dat",
        "contains(file_line, 'proglet') AND NOT contains(file_line, '#')",
    ),
}

CONFIG_SOURCE = "solocam.cfg"
CONFIG_NAME_PATTERN = r"[0-9]{8}(?:T[0-9]{6})?_solocam\.cfg"

# The names of the thirty values in a camera configuration file, in order.
CONFIG_SETTINGS = """
    settings resolution awb_redgain awb_bluegain monochrome
    exposure auto_exp iso frame_rate shutter_duration
    file_manager file_type file_name time_stamp storage_shutdown
    uv_lamp_manager uv_lamp_on uv_lamp_pwm uv_lamp_duration uv_lamp_schedule
    sys_param warmup flash_duration none1 none2
    timelapse timelapse_interval timelapse_images lamp lamp_pwm
""".split()
EXPOSURE_SETTINGS = ("exposure", "iso", "shutter_duration", "timelapse_interval")


def extract_effective_lines(files: DataFrame) -> DataFrame:
    """Extract the lines that take effect, numbered per deployment by kind, file name and position.

    Comments and extra whitespace are stripped from mission arguments (`ma`), and program entries
    (`dat`) are deduplicated within each file.
    """
    kind_cases = " ".join(
        f"WHEN endswith(file_name, '{suffix}') THEN struct({rank} AS _kind, '{kind}' AS file_kind)"
        for rank, (kind, (suffix, _)) in enumerate(FILE_KINDS.items())
    )
    classified = derive(files, _found=f"CASE {kind_cases} END").where(
        "_found IS NOT NULL"
    )
    raw_lines = split_lines("file_text")
    lines_expr = (
        f"if(_found.file_kind = 'dat', array_distinct({raw_lines}), {raw_lines})"
    )
    lines = project(
        classified, "*", "_found.*", f"posexplode({lines_expr}) AS (_spot, file_line)"
    )
    argument = r"substring_index(trim(regexp_replace(file_line, '\\s+', ' ')), '#', 1)"
    cleaned = derive(lines, file_line=f"if(file_kind = 'ma', {argument}, file_line)")
    rules = " ".join(
        f"WHEN '{kind}' THEN {rule}" for kind, (_, rule) in FILE_KINDS.items()
    )
    effective = cleaned.where(f"CASE file_kind {rules} END").drop("file_text", "_found")
    numbered = number_rows(
        effective, ["deployment"], ["_kind", "file_name", "_spot"], "row_no"
    )
    return project(
        numbered, "deployment", "row_no", "file_kind", "file_name", "file_line"
    )


def parse_configs(files: DataFrame) -> DataFrame:
    """Parse each configuration file's values into `pieces`, with a rejection `reason` if invalid."""
    config_lines = f"filter({split_lines('file_text')}, line -> startswith(line, '$,'))"
    joined = f"array_join(transform({config_lines}, line -> substr(line, 3)), ',')"
    configs = project(
        files.where(f"endswith(file_name, '{CONFIG_SOURCE}')"),
        "deployment",
        config_file="file_name",
        pieces=f"""array_remove(split(translate({joined}, ' "', ''), ','), '')""",
    )
    is_complete = f"array_size(pieces) <=> {len(CONFIG_SETTINGS)}"
    return derive(
        configs,
        reason=f"""CASE WHEN NOT {matches("config_file", CONFIG_NAME_PATTERN)} THEN 'bad_name'
                        WHEN NOT {is_complete} THEN 'value_count' END""",
    )


def config_timeline(configs: DataFrame) -> DataFrame:
    """Return a row of named settings per valid `parse_configs` file, numbered chronologically."""
    valid_configs = derive(
        configs.where("reason IS NULL"),
        cfg_date="left(config_file, 8)",
        cfg_time="if(substr(config_file, 9, 1) = 'T', substr(config_file, 10, 6), '000000')",
    )
    time_cols = ("cfg_date", "cfg_time")
    return project(
        number_rows(
            valid_configs, ["deployment"], [*time_cols, "config_file"], "cfg_id"
        ),
        "deployment",
        "cfg_id",
        *time_cols,
        cfg_source=quote(CONFIG_SOURCE),
        **{name: f"pieces[{index}]" for index, name in enumerate(CONFIG_SETTINGS)},
    )


def with_active_settings(images: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join timestamped images to the latest `config_timeline` row at or before `img_dt`.

    Times are compared as yyyyMMddHHmmss integers because a file's date may not be a valid date.
    """
    configs = derive(timeline, stamp="bigint(cfg_date || cfg_time)")
    configs = project(configs, "deployment", "stamp", "cfg_id", *EXPOSURE_SETTINGS)
    changes = materialize(keep_last(configs, ["stamp", "deployment"], ["cfg_id"]))
    probes = derive(images, stamp="bigint(date_format(img_dt, 'yyyyMMddHHmmss'))")
    by_day = by_value(["deployment"], "stamp", 10**6)
    return join_asof(probes, changes, by_day, "stamp", latest()).drop("stamp")


def _write_timeline(
    timeline: DataFrame, root: str, name: str, order_col: str
) -> DataFrame:
    materialized = materialize(timeline)
    columns = [column for column in materialized.columns if column != "deployment"]
    path = f"timelines/{{deployment}}-{name}-timeline.csv"
    csv_file = TextFile(path, join_fields(map(csv_field, columns)), ",".join(columns))
    write_text_files(materialized, root, ["deployment"], [order_col], csv_file)
    return materialized


def camera_settings_timeline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a timeline of the effective lines in each deployment's camera and mission files."""
    timeline = extract_effective_lines(read_input(spark, data_dir, "camera_configs"))
    return _write_timeline(timeline, output_root(spark, out_dir), "settings", "row_no")


def camera_config_timeline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each deployment's camera configurations as named settings, and report invalid files."""
    root = output_root(spark, out_dir)
    configs = parse_configs(read_input(spark, data_dir, "camera_configs"))
    rejected = configs.where("reason IS NOT NULL")
    timeline, _ = run_concurrently(
        spark,
        lambda: _write_timeline(config_timeline(configs), root, "config", "cfg_id"),
        lambda: write_report(rejected, root, "refused_configs", warn=True),
    )
    return timeline


def image_camera_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's exposure settings from the latest configuration as of capture time."""
    timeline = config_timeline(
        parse_configs(read_input(spark, data_dir, "camera_configs"))
    )
    images = with_image_time(list_images(read_input(spark, data_dir, "image_files")))
    matched = with_active_settings(images.where("img_dt IS NOT NULL"), timeline)
    return project(
        matched, "file_path", "deployment", "img_dt", "cfg_id", *EXPOSURE_SETTINGS
    )
