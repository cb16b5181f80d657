"""DuckDB SQL fragments that implement the operators with a single window over each series."""


def finite(column: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def interpolated(
    column: str, keys: str, order_by: str = "sample_time", max_gap_seconds: float = 1e12
) -> str:
    """Build SQL that fills nulls by linear interpolation over `sample_time`, per `keys` group."""
    time_expr = f"CASE WHEN {column} IS NOT NULL THEN epoch_us(sample_time) END"
    window_prefix = f"PARTITION BY {keys} ORDER BY {order_by} ROWS BETWEEN"
    (v0, v1), (t0, t1) = (
        (
            f"last_value({x} IGNORE NULLS) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)",
            f"first_value({x} IGNORE NULLS) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)",
        )
        for x in (f"{column}::DOUBLE", time_expr)
    )
    return f"""CASE WHEN {t1} = {t0} THEN {v0}
        WHEN {t1} - {t0} <= {max_gap_seconds} * 1e6
        THEN {v0} + ({v1} - {v0}) * (epoch_us(sample_time) - {t0}) / ({t1} - {t0}) END"""


def polynomial(x: str, *coefficients: float) -> str:
    """Build SQL for a polynomial in `x`, with coefficients ordered from the constant term up."""
    terms = (
        f"({c!r})::DOUBLE * pow({x}, {power})" for power, c in enumerate(coefficients)
    )
    return f"({' + '.join(terms)})"
