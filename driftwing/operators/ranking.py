"""Deduplication and top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftwing.operators.columns import derive

# Number of salt buckets that `top_n_per_group` splits each group into before the final ranking.
TOP_N_BUCKETS = 256


def _row_number_expr(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by the SQL sort expressions in `order_by`.

    Spark also applies the one-row limit on the map side, so even a heavily skewed key shuffles only
    one row per map task. Sorting is fastest with the highest-cardinality key first.
    """
    return (
        derive(rows, _rank=_row_number_expr(keys, order_by))
        .where("_rank = 1")
        .drop("_rank")
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by the `order_by` columns. Nulls sort lowest."""
    return keep_first(rows, keys, [f"{name} DESC" for name in order_by])


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `rank_column`."""
    salted = derive(
        rows, _salt=f"pmod(xxhash64({', '.join(order_by)}), {TOP_N_BUCKETS})"
    )
    candidates = derive(
        salted, _rank=_row_number_expr([*keys, "_salt"], order_by)
    ).where(f"_rank <= {n}")
    top_rows = derive(candidates, _rank=_row_number_expr(keys, order_by)).where(
        f"_rank <= {n}"
    )
    return derive(top_rows, **{rank_column: "bigint(_rank)"}).drop("_salt", "_rank")
