"""Moving windows for sizes or statistics that make a per-row array impractical.

The non-null values of a series are numbered using prefix sums, then split into equal-sized *tiles*
that overlap by half a window. Each tile can be processed independently, regardless of how the
values are distributed in time. As in `rolling`, nulls are excluded from windows and stay null, and
windows shrink at the ends of a series.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwing.operators.columns import derive
from driftwing.operators.series import Series, running_total
from driftwing.operators.sliding import OrderStatistics, mean_and_deviation
from driftwing.session import get_setting, task_count

# A fraction from 0 (the minimum) to 1 (the maximum) selects that percentile.
Statistic = float | str
MEAN, DEVIATION = "mean", "deviation"

_PLACE, _TILE, _OWN = "_place", "_tile", "_own"
_TILE_ROWS = 2**13


def _half_window(size: int) -> int:
    if size < 1 or size % 2 == 0:
        raise ValueError(f"A centred window needs a positive, odd size, not {size}")
    return size // 2


def _assign_tiles(
    rows: DataFrame, series: Series, column: str, radius: int
) -> DataFrame:
    """Partition non-null rows by tile, copying to tiles within `radius`. `_OWN` flags originals."""
    tile_size = max(
        8 * radius, min(_TILE_ROWS, get_setting(rows.sparkSession, "blockRows"))
    )
    numbered = running_total(rows.where(f"{column} IS NOT NULL"), series, "1", _PLACE)
    tile_bounds = (
        f"greatest({_PLACE} {sign} {radius}, 0) DIV {tile_size}" for sign in "-+"
    )
    replicated = derive(
        numbered, **{_TILE: f"explode(sequence({', '.join(tile_bounds)}))"}
    )
    flagged = derive(replicated, **{_OWN: f"{_PLACE} DIV {tile_size} = {_TILE}"})
    return flagged.repartition(task_count(rows), *series.keys, _TILE)


def _with_null_rows(tiles: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    deduplicated = tiles.where(_OWN).drop(_PLACE, _TILE, _OWN)
    return deduplicated.unionByName(
        rows.where(f"{column} IS NULL"), allowMissingColumns=True
    )


def moving_statistics(
    rows: DataFrame,
    series: Series,
    column: str,
    size: int,
    statistics: Mapping[str, Statistic],
) -> DataFrame:
    """Add a DOUBLE column for each named statistic of `column`, over centred windows of `size`.

    Each value takes O(log `size`) time, and a task holds only a few windows' worth of data.
    """
    radius, statistics = _half_window(size), dict(statistics)
    if not all(x in (MEAN, DEVIATION) or 0 <= x <= 1 for x in statistics.values()):
        raise ValueError(f"A percentile lies between 0 and 1: {statistics}")

    def compute_tile_statistics(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(_PLACE)
        values = tile[column].to_numpy().astype(np.float64)
        order_stats, moments = OrderStatistics(values), {}
        for name, statistic in statistics.items():
            if isinstance(statistic, str):
                moments = moments or dict(
                    zip((MEAN, DEVIATION), mean_and_deviation(values, radius))
                )
                tile = tile.append_column(name, [moments[statistic]])
            else:
                tile = tile.append_column(
                    name, [order_stats.percentile(radius, statistic)]
                )
        return tile.filter(tile[_OWN])

    tiles = _assign_tiles(rows, series, column, radius)
    schema = derive(tiles, **dict.fromkeys(statistics, "double(NULL)")).schema
    with_statistics = tiles.groupBy(*series.keys, _TILE).applyInArrow(
        compute_tile_statistics, schema
    )
    return _with_null_rows(with_statistics, rows, column)


def moving_aggregates(
    rows: DataFrame,
    series: Series,
    column: str,
    size: int,
    aggregates: Mapping[str, Callable[[np.ndarray], float | None]],
) -> DataFrame:
    """Add a DOUBLE column for each user-defined aggregate over centred windows of `size`.

    Each function receives a read-only view of the window's values in series order. An Arrow
    aggregate over a bounded frame transfers each tile to Python once, avoiding per-row arrays.
    """
    radius = _half_window(size)
    window_spec = (
        Window.partitionBy(*series.keys, _TILE)
        .orderBy(_PLACE)
        .rowsBetween(-radius, radius)
    )

    def build_window_column(aggregate: Callable[[np.ndarray], float | None]):
        def aggregate_window(window: pa.Array) -> float:
            return aggregate(window.to_numpy())

        return F.arrow_udf(aggregate_window, "DOUBLE")(
            F.col(column).cast("double")
        ).over(window_spec)

    columns = {
        name: build_window_column(aggregate) for name, aggregate in aggregates.items()
    }
    return _with_null_rows(
        derive(_assign_tiles(rows, series, column, radius), **columns), rows, column
    )
