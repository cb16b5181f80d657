"""Exact percentiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory, so it is used only
after a count confirms that no group exceeds `spark.driftwing.blockRows` values. Otherwise, values
are counted in narrow histogram buckets. Cumulative counts identify the buckets that contain the
target ranks, and only those are sorted. Oversized buckets are first subdivided, so no task ever
sorts more than `blockRows` values.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from driftwing.functions.numeric import number, numbers
from driftwing.functions.text import quote
from driftwing.operators.columns import derive, project, stack, summarise
from driftwing.operators.lookup import broadcast_if_small
from driftwing.session import get_setting
from driftwing.workspace import write_counted

# The initial buckets need no scan of the data: with 32 per power of two, fewer than 140,000 cover
# all doubles. The offset keeps the logarithm of the smallest magnitude positive.
_INITIAL_BUCKET = (
    "coalesce(bigint(signum(_value)) * floor((log2(abs(_value)) + 1100) * 32), 0)"
)
_REFINED_BUCKET = "coalesce(width_bucket(_value, _from, _to, 10000), 0)"

_max_group_sizes: ContextVar[dict[frozenset[str], int]] = ContextVar("largest_groups")


def _contains_rank(rank: str) -> str:
    return f"({rank} >= _below AND {rank} < _below + _count)"


def _ranked_buckets(
    values: DataFrame, parent_keys: Sequence[str], bucket_column: str
) -> DataFrame:
    """Return the range, count, starting rank and group total for each bucket at one level."""
    partition_by = f"PARTITION BY {', '.join(parent_keys)}"
    preceding_count = f"sum(_count) OVER ({partition_by} ORDER BY {bucket_column} ROWS UNBOUNDED PRECEDING) - _count"
    aggregates = {"_count": "count(1)", "_from": "min(_value)", "_to": "max(_value)"}
    if "_total" in values.columns:
        buckets = summarise(
            values, [*parent_keys, bucket_column, "_below", "_total"], **aggregates
        )
        return derive(buckets, _below=f"_below + {preceding_count}")
    buckets = summarise(values, [*parent_keys, bucket_column], **aggregates)
    return derive(
        buckets, _below=preceding_count, _total=f"sum(_count) OVER ({partition_by})"
    )


def _values_at_ranks(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str], limit: int
) -> DataFrame:
    """Return the `_ranked_buckets` rows for the individual values at the given ranks."""
    has_target_rank = " OR ".join(map(_contains_rank, ranks))
    needs_split = f"_count > {limit} AND _from < _to"
    bucket_keys = list(keys)
    bucket_expr = _INITIAL_BUCKET
    while bucket_expr:
        bucket_column = f"_cell_{len(bucket_keys)}"
        bucketed = derive(values, **{bucket_column: bucket_expr})
        buckets = write_counted(
            _ranked_buckets(bucketed, bucket_keys, bucket_column).where(
                has_target_rank
            ),
            flag=needs_split,
        )
        bucket_keys.append(bucket_column)
        values = bucketed.select(*bucket_keys, "_value").join(
            broadcast_if_small(buckets), bucket_keys
        )
        bucket_expr = _REFINED_BUCKET if buckets.n_flagged else None
    return _ranked_buckets(values, bucket_keys, "_value").where(has_target_rank)


@contextmanager
def known_group_sizes(rows: DataFrame, keys: Sequence[str]) -> Iterator[None]:
    """Cache the maximum group size for each prefix of `keys` for the duration of a `with` block.

    Percentiles in the block reuse these sizes, so their groups must be no larger than in `rows`.
    """
    counts = derive(rows, _n="1")
    for length in range(len(keys), -1, -1):
        max_size_exprs = {
            f"_most_{n}": f"max(_most_{n})" for n in range(length + 1, len(keys) + 1)
        }
        counts = summarise(counts, keys[:length], **max_size_exprs, _n="sum(_n)")
        counts = derive(counts, **{f"_most_{length}": "_n"})
    max_counts = counts.first()
    sizes = {
        frozenset(keys[:n]): max_counts[f"_most_{n}"] or 0
        for n in range(1, len(keys) + 1)
    }
    token = _max_group_sizes.set(sizes)
    try:
        yield
    finally:
        _max_group_sizes.reset(token)


def _all_groups_within_limit(
    values: DataFrame, keys: Sequence[str], limit: int
) -> bool:
    if bounds := [
        size
        for cached_keys, size in _max_group_sizes.get({}).items()
        if cached_keys <= set(keys)
    ]:
        return min(bounds) <= limit
    return not summarise(values, keys, n="count(1)").where(f"n > {limit}").count()


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    count: str | None = None,
) -> DataFrame:
    """Return one row per group with a non-null `value`, with one percentile column per fraction.

    Fraction p is linearly interpolated at position p * (n - 1) among the n sorted values. `count`
    names an optional output column for n. Values must be finite and keys non-null. The input is
    read at least twice, so materialize it first if it is expensive to compute.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("Percentile fractions must lie between 0 and 1")
    values = project(rows, *keys, _value=f"double({value})").where("_value IS NOT NULL")
    limit = get_setting(rows.sparkSession, "blockRows")
    if _all_groups_within_limit(values, keys, limit):
        percentile_array = f"percentile(_value, {numbers(fractions.values())})"
        percentile_exprs = {
            name: f"{percentile_array}[{index}]" for index, name in enumerate(fractions)
        }
        return summarise(
            values, keys, **({count: "count(1)"} if count else {}), **percentile_exprs
        )

    aggregates = {count: "max(_total)"} if count else {}
    ranks = []
    for name, fraction in fractions.items():
        position = f"({number(fraction)} * (_total - 1))"
        bounding_ranks = [f"floor({position})", f"ceil({position})"]
        low, high = (
            f"max(if({_contains_rank(rank)}, _value, NULL))" for rank in bounding_ranks
        )
        aggregates[name] = f"{low} + ({high} - {low}) * max({position} % 1)"
        ranks += bounding_ranks
    return summarise(_values_at_ranks(values, keys, ranks, limit), keys, **aggregates)


def column_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute `exact_percentiles` of several expressions at once, named `{value}_{fraction}`."""
    if len(values) == 1:
        [(name, value)] = values.items()
        prefixed_fractions = {
            f"{name}_{label}": fraction for label, fraction in fractions.items()
        }
        return exact_percentiles(rows, keys, value, prefixed_fractions)
    unpivoted = stack(
        rows, keys, "_variable", {name: {"_reading": x} for name, x in values.items()}
    )
    percentiles = exact_percentiles(
        unpivoted, [*keys, "_variable"], "_reading", fractions
    )
    columns = {
        f"{name}_{fraction}": f"max(if(_variable = {quote(name)}, {fraction}, NULL))"
        for name in values
        for fraction in fractions
    }
    return summarise(percentiles, keys, **columns)
