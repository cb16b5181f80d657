"""Build plans for copying and renaming objects, without modifying the objects themselves."""

import logging
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import matches, quote
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.ranking import keep_last
from driftwing.plans.fleet.deployments import valid_deployments
from driftwing.plans.fleet.listings import (
    ARCHIVE,
    CACHE,
    count_extensions,
    downloads,
    objects_under,
)
from driftwing.session import run_concurrently
from driftwing.sinks.tables import write_report, write_table
from driftwing.sources.inputs import read_input
from driftwing.workspace import exists, held, output_root

log = logging.getLogger(__name__)

# Maps each group of real-time downloads to its file name pattern and target folder.
ROUTES = {
    "cac": (r".*\.[cC][aA][cC]", CACHE),
    "stbd": (r".*\.[st]bd", ARCHIVE + "{folder}/data/binary/rt/"),
    "ad2": (r".*\.ad2", ARCHIVE + "{folder}/sensors/nortek/data/in/rt/"),
}

# Ordered path replacements that migrate processed images to the new folder layout.
NEW_IMAGE_LAYOUT = MappingProxyType({"/images/": "/images-ffPCG/", "/output/": "/"})


def _with_target_metadata(sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the size and update time of the object at each `target_name`, or null if it is absent."""
    targets = project(
        objects,
        target_name="object_name",
        target_size="size_bytes",
        target_time="updated_at",
    )
    return sources.join(targets, "target_name", "left")


def plan_sync(objects: DataFrame, deployments: DataFrame) -> DataFrame:
    """Map valid deployments' downloads to target paths, marking each `new`, `changed` or `same`."""
    top_level = "size(split(object_name, '/')) = 3 AND NOT startswith(file_name, '.')"
    sources = (
        downloads(objects)
        .where(top_level)
        .join(valid_deployments(deployments), "deployment")
    )
    route_cases = " ".join(
        f"WHEN {matches('file_name', pattern)} THEN struct('{group}' AS name, '{folder}' AS home)"
        for group, (pattern, folder) in ROUTES.items()
    )
    routed = project(
        derive(sources, _route=f"CASE {route_cases} END").where("_route IS NOT NULL"),
        "object_name AS source_name",
        "deployment",
        "_route.name AS file_group",
        "concat(replace(_route.home, '{folder}', folder), file_name) AS target_name",
        "size_bytes",
        "updated_at",
    )
    return project(
        _with_target_metadata(routed, objects_under(objects, ARCHIVE)),
        *routed.columns,
        action="""CASE WHEN target_size IS NULL THEN 'new'
                       WHEN target_size != size_bytes OR target_time < updated_at THEN 'changed'
                       ELSE 'same' END""",
    )


def apply_sync(plan: DataFrame, objects: DataFrame, path: str) -> DataFrame:
    """Upsert the post-sync object listing into the table at `path`, without deleting any entries.

    When several sources share a target, the latest is used so that repeated runs converge.
    """
    spark = plan.sparkSession
    latest_sources = keep_last(plan, ["target_name"], ["updated_at", "source_name"])
    copies = derive(latest_sources.where("action != 'same'"), object_name="target_name")
    columns = ("object_name", "size_bytes", "updated_at")
    versions = project(objects, *columns, _layer="1").union(
        project(copies, *columns, _layer="2")
    )
    if not exists(spark, f"{path}/_SUCCESS"):
        return write_table(
            keep_last(versions, ["object_name"], ["_layer"]).drop("_layer"), path
        )
    versions = versions.union(project(spark.read.parquet(path), *columns, _layer="0"))
    with held(
        keep_last(versions, ["object_name"], ["_layer"]).drop("_layer")
    ) as merged:
        return write_table(merged, path)


def plan_cache_lowercase(objects: DataFrame) -> DataFrame:
    """Plan copying sensor-list cache files to the lowercase names that decoders require.

    Uppercase files are marked for removal only if all of them will have a lowercase counterpart.
    """
    is_upper = "endswith(object_name, '.CAC')"
    cache = objects_under(objects, CACHE, children_only=True)
    files = derive(
        cache.where(f"{is_upper} OR endswith(object_name, '.cac')"),
        target_name=f"translate(object_name, '{ascii_uppercase}', '{ascii_lowercase}')",
    )
    plan = project(
        _with_target_metadata(files.where("object_name != target_name"), cache),
        "object_name",
        "target_name",
        action="""CASE WHEN target_size IS NULL THEN 'copy'
                       WHEN target_size != size_bytes THEN 'overwrite' ELSE 'skip' END""",
    )
    copies = plan.where("action = 'copy'").select("target_name").distinct()
    names_after_copy = derive(copies.union(cache.select("object_name")), _partner="1")
    joined = files.where(is_upper).join(names_after_copy, "target_name", "left")
    n_upper, n_matched = project(joined, "count(1)", "count(_partner)").first()
    safe = n_matched == n_upper
    if not safe:
        log.warning(
            "%d cache files would lack a partner; none is removed", n_upper - n_matched
        )
    return derive(
        plan if n_upper else plan.where("false"), remove_source=f"{is_upper} AND {safe}"
    )


def validate_moves(
    moves: DataFrame, existing: DataFrame, src: str, dst: str, action: str
) -> DataFrame:
    """Add a `status` column that flags moves that would overwrite another object.

    The status is `exists` if the destination is in the single-column DataFrame `existing`, `clash`
    if a move whose source sorts earlier has the same destination, and `action` otherwise.
    """
    names = project(moves, dst, _claim=src).union(
        project(existing, "*", _claim="string(NULL)")
    )
    name_stats = summarise(
        names, [dst], _first="min(_claim)", _n="count(1)", _taken="any(_claim IS NULL)"
    )
    conflicts = materialize_lookup(name_stats.where("_n > 1 AND _first IS NOT NULL"))
    status = f"CASE WHEN _taken THEN 'exists' WHEN {src} != _first THEN 'clash' ELSE '{action}' END"
    return project(moves.join(conflicts, dst, "left"), *moves.columns, status=status)


def write_moves(plan: DataFrame, root: str, action: str) -> None:
    """Write valid moves to the `plan` table and rejected moves to a report."""
    run_concurrently(
        plan.sparkSession,
        lambda: write_table(plan.where(f"status = '{action}'"), f"{root}/plan"),
        lambda: write_report(
            plan.where(f"status != '{action}'"), root, "refused_moves", warn=True
        ),
    )


def realtime_file_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Plan an incremental sync of real-time downloads to their folders in the object store.

    Also writes the resulting `listing` and a report of downloads with unexpected extensions.
    """
    root = output_root(spark, out_dir)
    objects = read_input(spark, data_dir, "store_objects")
    plan = plan_sync(objects, read_input(spark, data_dir, "deployments"))
    unexpected_extensions = count_extensions(objects).where("NOT expected")
    saved_plan, _ = run_concurrently(
        spark,
        lambda: write_table(plan, f"{root}/plan"),
        lambda: write_report(
            unexpected_extensions, root, "unexpected_extensions", warn=True
        ),
    )
    apply_sync(saved_plan, objects, f"{root}/listing")
    return saved_plan.drop("updated_at")


def cache_lowercase_plan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the plan to lowercase sensor-list cache file names, a prerequisite for conversion."""
    plan = plan_cache_lowercase(read_input(spark, data_dir, "store_objects"))
    return write_table(plan, f"{output_root(spark, out_dir)}/plan")


def object_move_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prefix: str = "imagery-proc/",
    containing: str = "/shadowgraph/images/Dir",
    excluding: str = "Dir016",
    replacements: Mapping[str, str] = NEW_IMAGE_LAYOUT,
) -> DataFrame:
    """Plan a bulk move that overwrites no objects. Defaults to moving processed images.

    Objects are filtered by `prefix`, `containing` and `excluding`, then `replacements` are applied
    to their names in order.
    """
    root = output_root(spark, out_dir)
    objects = read_input(spark, data_dir, "store_objects")
    matching = objects_under(objects, prefix, containing=containing)
    is_included = (
        f"NOT contains(object_name, {quote(excluding)})" if excluding else "true"
    )
    new_name = "object_name"
    for old, new in replacements.items():
        new_name = f"replace({new_name}, {quote(old)}, {quote(new)})"
    moves = project(
        matching.where(is_included), old_name="object_name", new_name=new_name
    )
    counts = project(
        matching, n_matching="count(1)", n_after_exclusion=f"count_if({is_included})"
    )
    plan, _ = run_concurrently(
        spark,
        lambda: validate_moves(
            moves, objects.select("object_name"), "old_name", "new_name", "move"
        ),
        lambda: write_report(counts, root, "move_counts"),
    )
    write_moves(plan, root, "move")
    return plan
