"""Image names, `{prefix} yyyyMMdd-HHmmss-nnn.jpg`: their times, lists, samples and renames."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import (
    base_name,
    csv_field,
    parent_directory,
    is_in,
    matches,
    quote,
)
from driftwing.functions.times import parse_timestamp_strict
from driftwing.operators.columns import derive, derive_once, project, summarise
from driftwing.operators.lookup import broadcast_if_small, materialize_lookup
from driftwing.operators.ranking import top_n_per_group
from driftwing.plans.fleet.deployments import valid_deployments
from driftwing.plans.fleet.filing import validate_moves, write_moves
from driftwing.session import run_concurrently
from driftwing.sinks.tables import write_report
from driftwing.sinks.text_files import TextFile, write_text_files
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize, output_root, write_counted

CAMERA_TYPES = ("glidercam", "shadowgraph")
TIME_FORMAT = "yyyyMMdd-HHmmss"
# Default image name pattern, used until the camera is configured with the glider's name.
FACTORY_NAME_PATTERN = "GC[0-9]{2} .*"

IMAGE_LIST_FILE = TextFile(
    "{project}/{season}/{deployment}/sensors/{cam_type}/images.csv",
    csv_field("img_file"),
    header="img_file",
)


def list_images(listing: DataFrame, extension: str = "jpg") -> DataFrame:
    """Return files with exactly this extension, adding their base name as `img_file`."""
    images = listing.where(f"endswith(file_path, {quote('.' + extension)})")
    return project(images, "file_path", "deployment", img_file=base_name("file_path"))


def _after_first_space(column: str) -> str:
    return f"nullif(instr({column}, ' '), 0) + 1"


def with_image_time(images: DataFrame, position: str | None = None) -> DataFrame:
    """Add `img_dt`, parsed from each file name at `position` (default: after the first space)."""
    position = position or _after_first_space("img_file")
    df = derive(images, _stamp=f"substr(img_file, {position}, {len(TIME_FORMAT)})")
    return derive_once(df, img_dt=parse_timestamp_strict("_stamp", TIME_FORMAT)).drop(
        "_stamp"
    )


def infer_naming_schemes(images: DataFrame) -> DataFrame:
    """Return each deployment's `first_name` and the shared `time_position` inferred from it."""
    first_names = summarise(images, ["deployment"], first_name="min(img_file)")
    return materialize_lookup(
        derive(first_names, time_position=_after_first_space("first_name"))
    )


def sample_into_folders(
    listing: DataFrame, seed: int, folder_size: int, folder_count: int, label: str
) -> DataFrame:
    """Sample each deployment's images into equal-sized folders, skipping deployments with too few.

    Paths are ordered by a seeded hash, so the random sample does not depend on input order.
    """
    if min(folder_size, folder_count) < 1:
        raise ValueError("Folder size and folder count must be positive")
    sample_size = folder_size * folder_count
    hashed = project(
        listing, "deployment", "file_path", _lot=f"xxhash64({seed}L, file_path)"
    )
    folder_no = f"(_draw - 1) DIV {folder_size} + 1"
    assigned = derive(
        top_n_per_group(
            hashed, ["deployment"], ["_lot", "file_path"], sample_size, "_draw"
        ),
        folder_name=f"format_string('%s-%02d-%s', {quote(label)}, {folder_no}, deployment)",
        _drawn="count(1) OVER (PARTITION BY deployment)",
    )
    position = (
        "row_number() OVER (PARTITION BY deployment, folder_name ORDER BY file_path)"
    )
    sample = assigned.where(f"_drawn = {sample_size}")
    return project(
        sample, "deployment", "folder_name", f"bigint({position}) position", "file_path"
    )


def image_name_audit(
    spark: SparkSession, data_dir: str, *, extension: str = "jpg"
) -> DataFrame:
    """Audit each deployment's image names for anomalies before the metadata job rejects it."""
    images = list_images(read_input(spark, data_dir, "image_files"), extension)
    names = summarise(images, ["deployment", "img_file"], n="count(1)")
    audit = summarise(
        with_image_time(
            names.join(infer_naming_schemes(images), "deployment"), "time_position"
        ),
        ["deployment", "first_name", "time_position"],
        n_images="sum(n)",
        n_lengths="count(DISTINCT length(img_file))",
        n_repeated_names="count_if(n > 1)",
        n_unparsed="sum(if(img_dt IS NULL, n, 0))",
    )
    count_cols = ("n_images", "n_lengths", "n_repeated_names")
    scheme_cols = ("first_name", "bigint(time_position) AS time_position")
    return project(audit, "deployment", *count_cols, *scheme_cols, "n_unparsed")


def image_name_lists(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an `images.csv` of all file names for each deployment and camera.

    Files from unknown cameras or invalid deployments are rejected. Duplicate names are reported.
    """
    root = output_root(spark, out_dir)
    deployments = valid_deployments(read_input(spark, data_dir, "deployments"))
    files = derive(
        read_input(spark, data_dir, "image_files").join(
            deployments, "deployment", "left"
        ),
        img_file=base_name("file_path"),
        list_path="concat(folder, '/sensors/', cam_type, '/images.csv')",
        reason=f"""CASE WHEN folder IS NULL THEN 'invalid_deployment'
                        WHEN NOT {is_in("cam_type", CAMERA_TYPES)} THEN 'unknown_camera' END""",
    )
    camera_keys = ["deployment", "cam_type"]
    valid_files = files.where("reason IS NULL")
    name_keys = [*camera_keys, "img_file"]
    rejected = summarise(
        files.where("reason IS NOT NULL"), [*camera_keys, "reason"], n_files="count(1)"
    )
    counts = summarise(valid_files, name_keys, name_count="count(1)")
    folder_keys = ["project", "season", *camera_keys]
    duplicates, *_ = run_concurrently(
        spark,
        lambda: write_counted(counts.where("name_count > 1")),
        lambda: write_text_files(
            valid_files, root, folder_keys, ["img_file"], IMAGE_LIST_FILE
        ),
        lambda: write_report(rejected, root, "refused_lists", warn=True),
    )
    write_report(duplicates.rows, root, "repeated_names", warn=True)
    df = valid_files.join(broadcast_if_small(duplicates), name_keys, "left").fillna(
        1, "name_count"
    )
    return df.select("file_path", "list_path", "img_file", "name_count")


def image_random_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seed: int = 0,
    folder_size: int = 200,
    folder_count: int = 3,
    label: str = "train",
) -> DataFrame:
    """Sample images from each deployment for annotation, and write a copy list for every folder."""
    root = output_root(spark, out_dir)
    candidates = read_input(spark, data_dir, "image_files").where(
        "contains(file_path, '.jpg')"
    )
    image_counts = summarise(candidates, ["deployment"], n_images="count(1)")
    too_small = image_counts.where(f"n_images < {folder_size * folder_count}")
    sample, _ = run_concurrently(
        spark,
        lambda: materialize(
            sample_into_folders(candidates, seed, folder_size, folder_count, label)
        ),
        lambda: write_report(too_small, root, "too_few_images", warn=True),
    )
    copy_list = TextFile("copy_lists/{folder_name}.txt", "file_path")
    write_text_files(sample, root, ["folder_name"], ["position"], copy_list)
    return sample


def image_prefix_rename_plan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Plan image renames that replace the camera's factory prefix with the glider's name."""
    listing = read_input(spark, data_dir, "image_files")
    name = base_name("file_path")
    glider = "substring_index(deployment, '-', 1)"
    moves = project(
        listing.where(matches(name, FACTORY_NAME_PATTERN)),
        "file_path",
        "deployment",
        new_path=f"concat({parent_directory('file_path')}, {glider}, substr({name}, 5))",
    )
    plan = validate_moves(
        moves, listing.select("file_path"), "file_path", "new_path", "rename"
    )
    write_moves(plan, output_root(spark, out_dir), "rename")
    return plan
