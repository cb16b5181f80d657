"""Grid each deployment into a section by averaging samples per profile and depth bin."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import floor_to_multiple, number, numbers
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.percentiles import exact_percentiles
from driftwing.operators.series import by_time, with_previous
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    RAW_SAMPLES,
    SAMPLE_KEY,
    read_samples,
)
from driftwing.sinks.text_files import TextFile, write_text_files
from driftwing.workspace import materialize, output_root

GRIDDED_VARIABLES = ("temperature", "salinity", "flr_raw", "cdom")
BAND_METRES = 50
FINEST_BIN_METRES = 0.5

# Fixed bin edges in metres. Bins are finest near the surface, where gradients are steepest.
VARIABLE_BIN_EDGES = tuple(
    float(edge)
    for top, bottom, step in ((0, 100, 0.5), (100, 400, 1), (400, 1000, 2))
    for edge in np.arange(top, bottom, step)
)


def bin_sizes(samples: DataFrame) -> DataFrame:
    """Compute the median depth step and a matching bin size per deployment and 50 m band."""
    depths = project(
        samples.where("idepth IS NOT NULL"), *SAMPLE_KEY, z="double(idepth)"
    )
    lagged = with_previous(
        depths, by_time(depths, PROFILE_KEY, "sample_time"), "z", "previous"
    )
    band_key = ["deployment", "band_top"]
    banded = derive(
        lagged.where("z >= 0"), band_top=floor_to_multiple("z", BAND_METRES)
    )
    steps = materialize(project(banded, *band_key, step="abs(z - previous)"))
    medians = exact_percentiles(
        steps, band_key, "step", {"median_step": 0.5}, count="n_steps"
    )
    min_size = number(FINEST_BIN_METRES)
    return derive(
        medians, bin_size=f"{min_size} * greatest(ceil(median_step / {min_size}), 1)"
    )


def _cell_means(binned: DataFrame, variables: Sequence[str]) -> DataFrame:
    means = {name: f"avg({name})" for name in variables}
    return summarise(
        binned, [*PROFILE_KEY, "bin_top", "bin_bottom"], n_samples="count(1)", **means
    )


def grid_by_sampling(
    samples: DataFrame,
    variables: Sequence[str] = GRIDDED_VARIABLES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Average per profile and depth bin using per-band `sizes`, by default from `bin_sizes`."""
    sizes = materialize_lookup(bin_sizes(samples)) if sizes is None else sizes
    banded = derive(
        samples.where("idepth >= 0"), band_top=floor_to_multiple("idepth", BAND_METRES)
    )
    with_bin_top = derive(
        banded.join(sizes, ["deployment", "band_top"]),
        bin_top="band_top + bin_size * floor((idepth - band_top) / bin_size)",
    )
    binned = derive(
        with_bin_top, bin_bottom=f"least(bin_top + bin_size, band_top + {BAND_METRES})"
    )
    return _cell_means(binned, variables)


def _with_bin(df: DataFrame, depth_col: str, edges: Sequence[float]) -> DataFrame:
    """Add `bin`, the zero-based index of the last edge less than or equal to `depth_col`."""
    bucketizer = Bucketizer(splits=[*edges, np.inf], inputCol="_depth", outputCol="bin")
    # Add zero to normalize -0.0, which Bucketizer would treat as less than the edge at 0.0.
    binned = bucketizer.transform(derive(df, _depth=f"{depth_col} + 0D"))
    return derive(binned, bin="int(bin)").drop("_depth")


def grid_by_edges(
    samples: DataFrame,
    edges: Sequence[float],
    variables: Sequence[str] = GRIDDED_VARIABLES,
) -> DataFrame:
    """Average per profile and depth bin [top, bottom), given strictly increasing `edges`."""
    if len(edges) < 2 or any(top >= bottom for top, bottom in pairwise(edges)):
        raise ValueError("Bin edges must be two or more rising depths")
    in_range = samples.where(
        f"idepth >= {number(edges[0])} AND idepth < {number(edges[-1])}"
    )
    bounds = {
        "bin_top": f"{numbers(edges)}[bin]",
        "bin_bottom": f"{numbers(edges)}[bin + 1]",
    }
    return _cell_means(
        derive(_with_bin(in_range, "idepth", edges), **bounds), variables
    )


def export_section(
    grid: DataFrame, edges: Sequence[float], variable: str, root: str
) -> None:
    """Write one CSV per deployment with a row per profile and a column per depth bin."""
    cell = f"struct(bin + 1 AS spot, coalesce(string({variable}), '') AS text)"
    binned = _with_bin(grid, "bin_top", edges)
    profiles = summarise(binned, PROFILE_KEY, cells=f"sort_array(collect_list({cell}))")
    # The grid is sparse, so prefix each cell with enough delimiters to skip the empty bins.
    delimiters = "repeat(',', cell.spot - coalesce(get(cells, i - 1).spot, 0))"
    fields = f"array_join(transform(cells, (cell, i) -> {delimiters} || cell.text), '')"
    trailing_delimiters = f"repeat(',', {len(edges) - 1} - element_at(cells, -1).spot)"
    section_file = TextFile(
        f"sections/{{deployment}}-{variable}.csv",
        f"concat(profile_id, {fields}, {trailing_delimiters})",
        ",".join(["profile_id", *(f"{top:g}" for top in edges[:-1])]),
    )
    write_text_files(profiles, root, ["deployment"], ["profile_id"], section_file)


def auto_bin_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest depth bin sizes no finer than the glider's vertical sampling resolution."""
    return bin_sizes(read_samples(spark, data_dir))


def section_grid_auto(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = RAW_SAMPLES,
    variables: Sequence[str] = GRIDDED_VARIABLES,
) -> DataFrame:
    """Grid each deployment using bin sizes derived from its sampling resolution."""
    return grid_by_sampling(read_samples(spark, data_dir, table), variables)


def section_grid_custom(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    edges: Sequence[float] = VARIABLE_BIN_EDGES,
    table: str = RAW_SAMPLES,
    variables: Sequence[str] = GRIDDED_VARIABLES,
    export: str = "flr_raw",
) -> DataFrame:
    """Grid all deployments on the same bins and export one variable as a CSV per deployment."""
    if export not in variables:
        raise ValueError(f"Only a gridded variable can be exported, not {export!r}")
    grid = materialize(
        grid_by_edges(read_samples(spark, data_dir, table), edges, variables)
    )
    export_section(grid, edges, export, output_root(spark, out_dir))
    return grid
