"""Moving-window filters over the non-null values of a series."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwing.functions.numeric import number, numbers
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.series import (
    AT,
    Blocks,
    Series,
    split_into_blocks,
    pad_values,
    unpad,
)

MAX_UNROLLED_TERMS = 25


@dataclass(frozen=True)
class Filter:
    """A window statistic over each value and up to `before` preceding and `after` following values.

    `statistic` takes the names of two columns, the array of window values in series order and
    the current row's value, and returns a SQL expression or a Column.
    """

    before: int
    after: int
    statistic: Callable[[str, str], str | Column]


def _centred_filter(size: int, statistic: Callable[[str, str], str | Column]) -> Filter:
    if size < 1 or size % 2 == 0:
        raise ValueError(f"A centred window needs a positive, odd size, not {size}")
    return Filter(size // 2, size // 2, statistic)


def _sum_over(size: int, term: Callable[[int | str], str]) -> str:
    """Build SQL that sums `term(i)` over a window, unrolling short windows to allow codegen."""
    if size <= MAX_UNROLLED_TERMS:
        return f"({' + '.join(term(i) for i in range(size))})"
    return f"aggregate(sequence(0, {size - 1}), 0D, (_sum, _i) -> _sum + {term('_i')})"


def _moment(window: str, size: int, centre: str = "0D", power: int = 1) -> str:
    """Build SQL for the window's moment of order `power` about `centre`."""

    def build_term(i: int | str) -> str:
        offsets = [f"(get({window}, {i}) - {centre})"] * power
        return f"coalesce({' * '.join(offsets)}, 0D)"

    return f"try_divide({_sum_over(size, build_term)}, size({window}))"


def mean(size: int) -> Filter:
    """Moving mean, computed relative to the current value so that constant windows are exact."""
    return _centred_filter(
        size, lambda window, current: f"{current} + {_moment(window, size, current)}"
    )


def deviation(size: int) -> Filter:
    """Moving population standard deviation."""

    def statistic(window: str, current: str) -> str:
        m1, m2 = (_moment(window, size, current, power) for power in (1, 2))
        return f"sqrt(greatest({m2} - {m1} * {m1}, 0D))"

    return _centred_filter(size, statistic)


def minimum(size: int) -> Filter:
    """Moving minimum."""
    return _centred_filter(size, lambda window, current: f"array_min({window})")


def maximum(size: int) -> Filter:
    """Moving maximum."""
    return _centred_filter(size, lambda window, current: f"array_max({window})")


def percentile(size: int, quantile: float) -> Filter:
    """Moving percentile, linearly interpolated between the two nearest ranks."""

    def statistic(window: str, current: str) -> str:
        position = f"({number(quantile)} * (size({window}) - 1))"
        low = f"get(sort_array({window}), int(floor({position})))"
        high = f"get(sort_array({window}), int(ceil({position})))"
        return f"if({position} % 1 = 0, {low}, {low} + ({high} - {low}) * ({position} % 1))"

    return _centred_filter(size, statistic)


def median(size: int) -> Filter:
    """Moving median."""
    return percentile(size, 0.5)


def savitzky_golay(size: int, degree: int) -> Filter:
    """Least-squares polynomial fit evaluated at the window centre (Savitzky and Golay 1964).

    Values are treated as equally spaced. Those too close to either end of the series to have a
    full window pass through unchanged.
    """
    if not 0 <= degree < size:
        raise ValueError(f"A window of {size} values cannot fit degree {degree}")
    weights = np.linalg.pinv(
        np.vander(np.linspace(-1, 1, size), degree + 1, increasing=True)
    )[0]
    weights_sql = numbers(weights)

    def statistic(window: str, current: str) -> str:
        delta = _sum_over(
            size, lambda i: f"{weights_sql}[{i}] * (get({window}, {i}) - {current})"
        )
        return f"{current} + coalesce({delta}, 0D)"

    return _centred_filter(size, statistic)


def custom(size: int, statistic: Callable[[Column], Column]) -> Filter:
    """User-defined statistic of the window array, using built-in functions or a pandas UDF."""

    def apply_with_empty_guard(window: str, current: str) -> Column:
        return statistic(F.expr(f"if({current} IS NULL, array(0D), {window})"))

    return _centred_filter(size, apply_with_empty_guard)


def _build_halo_rows(blocks: Blocks, columns: list[str], halo_size: int) -> DataFrame:
    """Build padding rows with the `halo_size` non-null values on each side of a block, per column.

    Spark applies the limit on a block's first and last values on the map side, so only those
    boundary values are shuffled.
    """
    block_keys = blocks.home
    order_by = (AT, *blocks.series.ties)
    structs = ", ".join(
        f"struct({index} AS _column, {is_head} AS _is_head, double({column}) AS _value)"
        for index, column in enumerate(columns)
        for is_head in (True, False)
    )
    unpivoted_df = project(
        blocks.counting, *block_keys, *order_by, f"inline(array({structs}))"
    )
    boundary_order = [
        *(f"if(_is_head, {x}, NULL)" for x in order_by),
        *(f"{x} DESC" for x in order_by),
    ]
    partition_by = ", ".join((*blocks.ids, "_column", "_is_head", *blocks.series.keys))
    row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(boundary_order)})"
    boundaries_df = summarise(
        derive(unpivoted_df.where("_value IS NOT NULL"), _place=row_number).where(
            f"_place <= {halo_size}"
        ),
        (*block_keys, "_column", "_is_head"),
        _end=f"sort_array(collect_list(struct({', '.join(order_by)}, _value)))",
    )
    extra_keys = ["_column", "_is_head"]
    preceding = blocks.across(
        f"ROWS BETWEEN {halo_size} PRECEDING AND 1 PRECEDING", extra_keys
    )
    following = blocks.across(
        f"ROWS BETWEEN 1 FOLLOWING AND {halo_size} FOLLOWING", extra_keys
    )
    neighbours_df = derive(
        boundaries_df,
        _tails=f"flatten(collect_list(_end) {preceding})",
        _heads=f"flatten(collect_list(_end) {following})",
    )
    tail_expr = (
        f"slice(_tails, greatest(size(_tails) - {halo_size} + 1, 1), {halo_size})"
    )
    halo_expr = f"inline(if(_is_head, slice(_heads, 1, {halo_size}), {tail_expr}))"
    halo_df = project(neighbours_df, *block_keys, "_column", halo_expr)
    return project(halo_df, *block_keys, *order_by, **pad_values(blocks.rows, columns))


def rolling(
    df: DataFrame, series: Series, steps: Mapping[str, tuple[str, Filter]]
) -> DataFrame:
    """Add one new DOUBLE column per step, given as `name: (source column, filter)`.

    Nulls are excluded from windows and stay null; windows shrink at the ends of a series. A
    source may be an earlier step's output. Blocks are padded for the longest such chain, so the
    rows are shuffled once regardless of the number of steps or columns.
    """
    root_columns, halo_sizes = {}, {}
    for name, (source, step) in steps.items():
        root_columns[name] = root_columns.get(source, source)
        halo_sizes[name] = halo_sizes.get(source, 0) + max(step.before, step.after)
    input_columns = list(dict.fromkeys(root_columns.values()))
    blocks = split_into_blocks(df, series)
    result_df = blocks.padded(
        _build_halo_rows(blocks, input_columns, max(1, *halo_sizes.values()))
    )

    window_columns = []
    for column in input_columns:
        result_df = derive(result_df, _missing=f"{column} IS NULL")
        for name in (name for name in steps if root_columns[name] == column):
            source, step = steps[name]
            window = f"_{source}_{step.before}_{step.after}"
            if window not in window_columns:
                frame = (
                    f"ROWS BETWEEN {step.before} PRECEDING AND {step.after} FOLLOWING"
                )
                over = blocks.within(frame, ["_missing"])
                result_df = derive(
                    result_df, **{window: f"collect_list(double({source})) {over}"}
                )
                window_columns.append(window)
            result_df = derive(result_df, **{name: step.statistic(window, source)})
            result_df = derive(
                result_df, **{name: f"if(_missing, NULL, double({name}))"}
            )
    return unpad(result_df, "_missing", *window_columns)


def trailing_mean(
    df: DataFrame, series: Series, column: str, name: str, size: int, at_least: int
) -> DataFrame:
    """Add the mean of the last `size` rows, or null if fewer than `at_least` have a value.

    Null rows count towards the window size.
    """

    def statistic(window: str, current: str) -> str:
        valid_values = f"array_remove({window}, double('NaN'))"
        return f"if(size({valid_values}) >= {at_least}, {_moment(valid_values, size)}, NULL)"

    # Use NaN as a placeholder for nulls, which windows would otherwise skip.
    filled_df = derive(df, _held=f"coalesce(double({column}), double('NaN'))")
    return rolling(
        filled_df, series, {name: ("_held", Filter(size - 1, 0, statistic))}
    ).drop("_held")
