"""Queries over the flat object store listing."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import (
    base_name,
    extension,
    parent_directory,
    is_in,
    quote,
)
from driftwing.operators.columns import derive, project, summarise
from driftwing.plans.fleet.deployments import PROJECTS, valid_deployments
from driftwing.sources.inputs import read_input

DOCK = "dock/"
ARCHIVE = "deployments/"
CACHE = f"{ARCHIVE}cache/"

# Subfolders that processing requires in every deployment folder.
DEPLOYMENT_FOLDERS = ("data/data-config/", "data/binary/rt/", "data/binary/delayed/")
# Extensions of the files that a glider is expected to send while at sea.
DOWNLOAD_EXTENSIONS = (".cac", ".CAC", ".sbd", ".tbd", ".ad2")

_IS_FILE = "NOT endswith(object_name, '/')"


def objects_under(
    objects: DataFrame,
    prefix: str,
    *,
    children_only: bool = False,
    containing: str = "",
) -> DataFrame:
    """Filter objects by prefix, and optionally to direct children or names with a substring."""
    df = objects.where(f"startswith(object_name, {quote(prefix)})")
    if children_only:
        df = df.where(f"NOT contains(substr(object_name, {len(prefix) + 1}), '/')")
    return df.where(f"contains(object_name, {quote(containing)})") if containing else df


def downloads(objects: DataFrame) -> DataFrame:
    """List files recursively in each deployment's dock folder, with `deployment` and `file_name`."""
    dock_objects = objects_under(objects, DOCK).where(
        "size(split(object_name, '/')) > 2"
    )
    return derive(
        dock_objects.where(_IS_FILE),
        deployment="split_part(object_name, '/', 2)",
        file_name=base_name("object_name"),
    )


def count_extensions(objects: DataFrame) -> DataFrame:
    """Count downloads by deployment and extension, and flag the expected extensions."""
    files = derive(downloads(objects), extension=extension("file_name"))
    counts = summarise(files, ["deployment", "extension"], n_files="count(1)")
    return derive(counts, expected=is_in("extension", DOWNLOAD_EXTENSIONS))


def count_files_by_folder(objects: DataFrame) -> DataFrame:
    """Return the direct and recursive file counts for every folder.

    Files are pre-aggregated by parent folder, so only those counts are rolled up to ancestors.
    """
    with_parent = derive(objects, home=parent_directory("object_name"))
    counts = summarise(with_parent, ["home"], n_files=f"count_if({_IS_FILE})").where(
        "home != ''"
    )
    levels = derive(counts, level="explode(sequence(1, size(split(home, '/')) - 1))")
    return summarise(
        derive(levels, folder_path="concat(substring_index(home, '/', level), '/')"),
        ["folder_path"],
        n_direct="sum(if(folder_path = home, n_files, 0))",
        n_below="sum(n_files)",
    )


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every folder with its subfolder count and its direct and recursive file counts."""
    folders = count_files_by_folder(read_input(spark, data_dir, "store_objects"))
    parent = parent_directory("left(folder_path, length(folder_path) - 1)")
    folder_row = "struct(folder_path, n_direct, 0L AS n_subfolders, n_below)"
    parent_row = f"struct({parent} AS folder_path, 0L AS n_direct, 1L AS n_subfolders, 0L AS n_below)"
    counts = project(folders, f"inline(array({folder_row}, {parent_row}))").where(
        "folder_path != ''"
    )
    totals = {name: f"sum({name})" for name in ("n_direct", "n_subfolders", "n_below")}
    return summarise(counts, ["folder_path"], **totals)


def folder_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which required folders exist, to catch missing ones before a processing run fails."""
    shared_paths = ", ".join(
        map(quote, [*(f"{ARCHIVE}{name}/" for name in PROJECTS), CACHE])
    )
    paths = ", ".join(
        f"concat('{ARCHIVE}', folder, '/{path}')" for path in DEPLOYMENT_FOLDERS
    )
    deployments = valid_deployments(read_input(spark, data_dir, "deployments"))
    expected = project(
        deployments, f"explode(array({paths})) AS folder_path", "deployment"
    ).union(spark.sql(f"SELECT explode(array({shared_paths})), string(NULL)"))
    archive = objects_under(read_input(spark, data_dir, "store_objects"), ARCHIVE)
    return project(
        expected.join(count_files_by_folder(archive), "folder_path", "left"),
        "folder_path",
        "deployment",
        present="n_below IS NOT NULL",
        n_files="coalesce(n_below, 0)",
    )


def extension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deployment's downloads by extension to identify files that will not be synced."""
    return count_extensions(read_input(spark, data_dir, "store_objects"))
