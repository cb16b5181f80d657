"""Projections and schema checks."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwing.functions.numeric import finite_or_null
from driftwing.functions.text import identifier, quote

# A transformation with precomputed limits, applicable to any DataFrame with the required columns.
Step = Callable[[DataFrame], DataFrame]


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *columns: str, **computed: str) -> DataFrame:
    """Select `columns`, followed by the `computed` SQL expressions."""
    return rows.selectExpr(*columns, *_alias_expressions(computed))


def derive(rows: DataFrame, /, **computed: str | Column) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns(
        {name: F.expr(x) if isinstance(x, str) else x for name, x in computed.items()}
    )


def derive_once(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add new, expensive columns, evaluating them once per row at this point in the plan.

    Spark inlines a regular column's expression into each filter that it pushes down, and may defer
    it into the loop of a later `explode`. It does neither with the output of a generator.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(computed))})))"
    )


def summarise(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the given SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def stack(
    rows: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    cases: dict[str, dict],
) -> DataFrame:
    """Unpivot each row into one row per case, with its name in `label_column`, then its fields."""
    structs = (
        f"struct({quote(name)} AS {label_column}, {', '.join(_alias_expressions(fields))})"
        for name, fields in cases.items()
    )
    return rows.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")


def get_existing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `rows`, in the order given."""
    return [name for name in columns if name in rows.columns]


def require_columns(rows: DataFrame, required: Iterable[str], output_name: str) -> None:
    """Fail fast with a ValueError listing any missing required columns."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(
            f"Cannot make {output_name}; missing columns: {', '.join(missing)}"
        )


def lower_case_names(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ValueError if that would create duplicates."""
    lowercase_names = [name.lower() for name in rows.columns]
    duplicates = [name for name, count in Counter(lowercase_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Columns differ only in case: {', '.join(duplicates)}")
    return rows if lowercase_names == rows.columns else rows.toDF(*lowercase_names)


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    columns = {
        name: (
            finite_or_null(identifier(name))
            if dtype in ("float", "double")
            else identifier(name)
        )
        for name, dtype in rows.dtypes
    }
    return project(rows, **columns)
