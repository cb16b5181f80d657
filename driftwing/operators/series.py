"""Window operations on ordered series of any length.

A window partitioned by deployment would put years of one glider's data into a single task.
Instead, each series is split into blocks, and windows run per block. Values needed from other
blocks, such as the previous non-null value, are computed from a summary with one row per block
and added as *padding* rows. These sort to the block boundaries, take part in the window and are
then dropped. The result is identical to that of a single window over the whole series.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from driftwing.functions.times import to_epoch_micros
from driftwing.operators.columns import Step, derive, project, summarise
from driftwing.operators.lookup import has_small_groups, materialize_lookup
from driftwing.operators.ranking import keep_last
from driftwing.session import get_setting, sort_partition_count
from driftwing.workspace import materialize, write_counted

AT = "_at"
BLOCK = "_block"
PAD = "_pad"
RANGE = "_range"

# Blocks of each series already counted in the current `cut_once` context.
_blocks_cache: ContextVar[dict["Series", "Blocks"]] = ContextVar("known_cuts")


@dataclass(frozen=True)
class Series:
    """Specification of how rows are grouped and ordered into series.

    `keys` identify a series and are never null. `axis` is the numeric SQL expression to order by,
    with the `ties` columns as tie-breakers. `width` is the initial block width along the axis;
    without one, the axis already holds the IDs of evenly sized blocks. `whole` means that each
    series has been verified to fit in a single block and needs no padding.

    With `last_only`, operators deduplicate during their own shuffle, keeping the last row at each
    position. With `in_order`, blocks are range-partitioned rather than hash-partitioned, so a
    writer receives each series in order without another shuffle. `n_rows` is the row count for
    series without a width, which are not counted again.
    """

    keys: tuple[str, ...]
    axis: str
    width: float | None
    ties: tuple[str, ...] = ()
    last_only: bool = False
    in_order: bool = False
    whole: bool = False
    n_rows: int = 0


def by_time(
    rows: DataFrame, keys: Sequence[str], time_column: str, *tie_breakers: str
) -> Series:
    """Series along a time column, in blocks of `spark.driftwing.blockSeconds`."""
    width = get_setting(rows.sparkSession, "blockSeconds") * 10**6
    return Series(tuple(keys), to_epoch_micros(time_column), width, tie_breakers)


def by_value(keys: Sequence[str], value: str, width: float) -> Series:
    """Define series ordered by a measured quantity, in blocks of the given width."""
    return Series(tuple(keys), f"double({value})", width)


def by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Series]:
    """Define series ordered by columns with no natural scale, such as names or identifiers.

    The rows are materialized and returned with block IDs in the `RANGE` column. Most such series
    have one row per profile or file and fit in a single block (`whole`). If any exceeds
    `spark.driftwing.blockRows`, Spark's range partitioner creates evenly sized blocks. It relies
    on sampling, so the IDs are materialized too, keeping them stable across later passes.
    """
    checkpoint = write_counted(rows)
    series = Series(tuple(keys), RANGE, None, tuple(order_by), n_rows=checkpoint.n_rows)
    if has_small_groups(checkpoint, keys):
        return derive(checkpoint.rows, **{RANGE: "0"}), replace(series, whole=True)
    partitioned_df = checkpoint.rows.repartitionByRange(*keys, *order_by)
    return (
        materialize(derive(partitioned_df, **{RANGE: "spark_partition_id()"})),
        series,
    )


@dataclass(frozen=True)
class Blocks:
    """A series' `rows` with their positions and block IDs, plus a per-block `summary`.

    The `ids` columns order the blocks of a series. Each one after the first is added by a split
    step in `cuts`. If the rows have been counted, `n_rows` determines the number of partitions.
    """

    series: Series
    ids: tuple[str, ...]
    rows: DataFrame
    summary: DataFrame | None = None
    cuts: tuple[Step, ...] = ()
    n_rows: int = 0

    @property
    def next_id(self) -> str:
        """The name of the block ID column that the next split adds."""
        return f"{BLOCK}_{len(self.ids)}"

    def divided(self, step: Step) -> "Blocks":
        """Subdivide the blocks by applying a step that adds the `next_id` column."""
        ids = (*self.ids, self.next_id)
        return Blocks(
            self.series,
            ids,
            step(self.rows),
            cuts=(*self.cuts, step),
            n_rows=self.n_rows,
        )

    @property
    def home(self) -> tuple[str, ...]:
        """The key columns that uniquely identify a block."""
        return (*self.series.keys, *self.ids)

    def within(self, frame: str = "", extra_keys: Sequence[str] = ()) -> str:
        """Build an `OVER` clause for the rows of one block."""
        partition_by = ", ".join((*self.ids, *self.series.keys, *extra_keys))
        order_by = ", ".join((AT, *self.series.ties))
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def across(self, frame: str = "", extra_keys: Sequence[str] = ()) -> str:
        """Build an `OVER` clause for the block summaries of one series."""
        partition_by = ", ".join((*self.series.keys, *extra_keys))
        return (
            f"OVER (PARTITION BY {partition_by} ORDER BY {', '.join(self.ids)} {frame})"
        )

    def _shuffled(self, rows: DataFrame, in_order: bool = False) -> DataFrame:
        n_partitions = sort_partition_count(rows.sparkSession, self.n_rows)
        # Omit the constant block ID of a `whole` series: Spark optimises it out of windows, so
        # partitioning by it would trigger a second shuffle.
        partition_keys = (
            self.series.keys if self.series.whole and self.series.keys else self.home
        )
        partition_args = (
            (n_partitions, *partition_keys) if n_partitions else partition_keys
        )
        rows = (
            rows.repartitionByRange(*partition_args)
            if in_order
            else rows.repartition(*partition_args)
        )
        if not self.series.last_only:
            return rows
        with_next_df = derive(rows, _next=f"lead({AT}) {self.within()}")
        return with_next_df.where(f"{PAD} OR NOT _next <=> {AT}").drop("_next")

    @property
    def counting(self) -> DataFrame:
        """The rows, deduplicated by position if `last_only` is set."""
        return self._shuffled(self.rows) if self.series.last_only else self.rows

    def summarise(self, **aggregates: str) -> DataFrame:
        """Compute the given SQL aggregates per block, after any deduplication."""
        return summarise(self.counting, (*self.ids, *self.series.keys), **aggregates)

    def padded(self, padding_df: DataFrame) -> DataFrame:
        """Add the padding rows, repartition by block and deduplicate if `last_only` is set.

        Missing columns are filled with nulls.
        """
        if self.series.whole:
            return self._shuffled(self.rows, self.series.in_order)
        padded_df = self.rows.unionByName(
            derive(padding_df, **{PAD: "true"}), allowMissingColumns=True
        )
        return self._shuffled(padded_df, self.series.in_order)


def _split_oversized_blocks(
    blocks: Blocks, split_column: str, aggregates: dict[str, str]
) -> tuple[Blocks, bool]:
    """Split blocks until each is within the row limit or has a single `split_column` value.

    Return the blocks and whether any is still oversized.
    """
    max_rows = get_setting(blocks.rows.sparkSession, "blockRows")
    series = blocks.series
    extent_aggs = {
        "_rows": "count(1)",
        "_from": f"double(min({split_column}))",
        "_to": f"double(max({split_column}))",
    }
    counts = summarise(
        blocks.rows, (*blocks.ids, *series.keys), **extent_aggs, **aggregates
    )
    counts = write_counted(counts, flag=f"_rows > {max_rows}", amount="_rows")
    blocks = replace(blocks, n_rows=counts.total)
    oversized_df = counts.rows.where(f"_rows > {max_rows} AND _from < _to").select(
        *blocks.home, *extent_aggs
    )
    if not counts.n_flagged or oversized_df.isEmpty():
        return replace(blocks, summary=counts.rows), counts.n_flagged > 0
    id_column = blocks.next_id
    extents_df = materialize_lookup(oversized_df)
    bucket_expr = f"coalesce(width_bucket({split_column}, _from, _to, ceil(8 * _rows / {max_rows})), 0)"

    def assign_buckets(rows: DataFrame) -> DataFrame:
        return project(
            rows.join(extents_df, list(blocks.home), "left"),
            *rows.columns,
            **{id_column: bucket_expr},
        )

    return _split_oversized_blocks(
        blocks.divided(assign_buckets), split_column, aggregates
    )


@contextmanager
def cut_once() -> Iterator[None]:
    """Cache each series' block boundaries for reuse by later operators in this context.

    This saves each operator a pass over its input and suits pipelines that only change values.
    Results are correct for any rows, but block sizes are only bounded if the rows stay the same.
    """
    token = _blocks_cache.set({})
    try:
        yield
    finally:
        _blocks_cache.reset(token)


def split_into_blocks(rows: DataFrame, series: Series, **aggregates: str) -> Blocks:
    """Split the series into blocks and compute each block's `_rows` count and SQL aggregates.

    Rows are counted before they are shuffled. Blocks larger than `spark.driftwing.blockRows`
    (e.g. from a logging burst) are split recursively. If too many rows share a position (e.g. from
    a stuck clock), they are split on the first tie-breaker or, with `last_only`, deduplicated on
    the map side.
    """
    block_expr = f"floor({AT} / {series.width})" if series.width else AT
    bucketed_df = derive(
        derive(rows, **{AT: series.axis}), **{BLOCK: block_expr, PAD: "false"}
    )
    blocks = Blocks(series, (BLOCK,), bucketed_df, n_rows=series.n_rows)
    cache = _blocks_cache.get({})
    cache_key = replace(series, in_order=False)
    if series.last_only:
        blocks, has_oversized = _split_oversized_blocks(blocks, AT, {})
        if has_oversized:
            blocks = replace(
                blocks, rows=keep_last(blocks.rows, [AT, *series.keys], series.ties)
            )
    elif cache_key in cache:
        cached = cache[cache_key]
        blocks = reduce(
            Blocks.divided, cached.cuts, replace(blocks, n_rows=cached.n_rows)
        )
    elif series.width:
        # No deduplication is needed, so counts and aggregates can be computed in the same pass.
        blocks, has_oversized = _split_oversized_blocks(blocks, AT, aggregates)
        if has_oversized and series.ties:
            blocks, _ = _split_oversized_blocks(blocks, series.ties[0], aggregates)
        cache[cache_key] = blocks
        return blocks
    return replace(blocks, summary=blocks.summarise(_rows="count(1)", **aggregates))


def unpad(padded_df: DataFrame, *temp_columns: str) -> DataFrame:
    """Drop the padding rows and temporary columns."""
    id_columns = (name for name in padded_df.columns if name.startswith(BLOCK))
    return padded_df.where(f"NOT {PAD}").drop(AT, PAD, *id_columns, *temp_columns)


class Neighbours(NamedTuple):
    """Names of the columns that `with_neighbours` adds for one input column."""

    before: str
    before_at: str
    after: str
    after_at: str

    @classmethod
    def of(cls, column: str) -> "Neighbours":
        """Return the neighbour column names for `column`."""
        return cls(*(f"_{column}_{field}" for field in cls._fields))


def _if_not_null(column: str, value: str) -> str:
    return f"if({column} IS NULL, NULL, {value})"


def with_window_neighbours(
    rows: DataFrame, over: str, position: str, columns: Iterable[str]
) -> DataFrame:
    """Add the `Neighbours` of each column within the window `over`, using a single sort."""
    neighbour_exprs = {}
    for column in columns:
        shifts = [
            (shift, x)
            for shift in ("lag", "lead")
            for x in (column, _if_not_null(column, position))
        ]
        for name, (shift, source) in zip(Neighbours.of(column), shifts):
            neighbour_exprs[name] = f"{shift}({source}) IGNORE NULLS {over}"
    return project(rows, "*", **neighbour_exprs)


def _boundary_aggregates(
    columns: Sequence[str], tie_breakers: Sequence[str], agg_func: str
) -> dict[str, str]:
    """Build aggregates for each column's first (`min`) or last (`max`) non-null value per block."""
    aggregates = {}
    for index, column in enumerate(columns):
        if tie_breakers:
            struct_expr = f"struct({index} AS _column, {AT}, {', '.join(tie_breakers)}, {column} AS _value)"
            boundary_expr = f"{agg_func}({_if_not_null(column, struct_expr)})"
        else:
            # Numeric types allow hash aggregation, whereas comparing structs requires a sort.
            position = _if_not_null(column, AT)
            fields = f"{agg_func}({position}) AS {AT}, {agg_func}_by({column}, {position}) AS _value"
            boundary_expr = _if_not_null(
                f"{agg_func}({position})", f"struct({index} AS _column, {fields})"
            )
        aggregates[f"_{agg_func}_{index}"] = boundary_expr
    return aggregates


def pad_values(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build expressions that map a padding row's `_value` to the column indexed by `_column`."""
    types = dict(rows.dtypes)
    return {
        column: f"cast(if(_column = {index}, _value, NULL) AS {types[column]})"
        for index, column in enumerate(columns)
    }


def with_neighbours(
    rows: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Return padded rows with the previous and next non-null value of each column.

    Get the added column names from `Neighbours.of(column)`, and call `unpad` when done. All
    `columns` must have a common type.
    """
    tie_breakers = () if series.last_only else series.ties
    first_aggs = _boundary_aggregates(columns, tie_breakers, "min")
    last_aggs = _boundary_aggregates(columns, tie_breakers, "max")
    blocks = split_into_blocks(rows, series, **first_aggs, **last_aggs)
    neighbour_exprs = [
        f"{shift}({boundary}) IGNORE NULLS {blocks.across()}"
        for shift, boundaries in (("lag", last_aggs), ("lead", first_aggs))
        for boundary in boundaries
    ]
    neighbours_df = project(
        blocks.summary, *blocks.home, _pads=f"array({', '.join(neighbour_exprs)})"
    )
    exploded_df = project(neighbours_df, *blocks.home, "inline(_pads)").where(
        f"{AT} IS NOT NULL"
    )
    padding_df = project(
        exploded_df, *blocks.home, AT, *tie_breakers, **pad_values(rows, columns)
    )
    return with_window_neighbours(
        blocks.padded(padding_df), blocks.within(), AT, columns
    )


def running_total(rows: DataFrame, series: Series, amount: str, name: str) -> DataFrame:
    """Add the cumulative sum of the integer expression `amount`, including the current row."""
    blocks = split_into_blocks(
        derive(rows, _amount=f"bigint({amount})"), series, _amount="sum(_amount)"
    )
    preceding = blocks.across("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    padded_df = blocks.padded(
        project(blocks.summary, *blocks.home, _amount=f"sum(_amount) {preceding}")
    )
    cumulative_sum = f"sum(_amount) {blocks.within('ROWS UNBOUNDED PRECEDING')}"
    return unpad(derive(padded_df, **{name: cumulative_sum}), "_amount")


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by the `order_by` columns."""
    return running_total(*by_range(rows, keys, order_by), "1", name).drop(RANGE)


def with_previous(rows: DataFrame, series: Series, value: str, name: str) -> DataFrame:
    """Add the last non-null result of the expression `value` before each row."""
    neighbours = Neighbours.of("_lagged")
    padded_df = with_neighbours(derive(rows, _lagged=value), series, ["_lagged"])
    return unpad(derive(padded_df, **{name: neighbours.before}), "_lagged", *neighbours)
