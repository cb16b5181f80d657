"""Number literals, missing values and polynomials."""

from collections.abc import Iterable, Sequence

from driftwing.functions.text import matches

# A decimal number with optional sign and exponent. Possessive, so matching never backtracks.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def number(value: float) -> str:
    """`value` as a DOUBLE literal; a bare `0.5` would be a DECIMAL."""
    return f"({float(value)!r}D)"


def numbers(values: Iterable[float]) -> str:
    """`values` as a literal array of DOUBLE."""
    return f"array({', '.join(map(number, values))})"


def finite_or_null(value: str) -> str:
    """`value` with NaN and the infinities as null, the only missing value used here."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def null_to_nan(value: str) -> str:
    """`value` as a DOUBLE with NaN for null, as input to a long formula that ends in `finite`.

    NaN spreads through arithmetic as null would, but without a check around every operation.
    """
    return f"coalesce(double({value}), double('NaN'))"


def parse_number(text: str) -> str:
    """The finite number that `text` spells out in full, else null."""
    return finite_or_null(
        f"try_cast(if({matches(text, NUMBER_PATTERN)}, {text}, NULL) AS DOUBLE)"
    )


def polynomial(x: str, coefficients: Sequence[float | str]) -> str:
    """A polynomial in Horner's form; coefficients are numbers or expressions, constant first."""
    first, *rest = coefficients
    head = first if isinstance(first, str) else number(first)
    return f"({head} + ({x}) * {polynomial(x, rest)})" if rest else f"({head})"


def floor_to_multiple(value: str, step: float) -> str:
    """The greatest multiple of `step` that does not exceed `value`."""
    return f"({number(step)} * floor(({value}) / {number(step)}))"


def min_max_aggregates(**columns: str) -> dict[str, str]:
    """The DOUBLE aggregates `{name}_min` and `{name}_max` of each named column."""
    return {
        f"{name}_{end}": f"double({end}({column}))"
        for name, column in columns.items()
        for end in ("min", "max")
    }


def scale_and_offset(counts: str, dark: float, scale: float) -> str:
    """A sensor's factory calibration: counts less the dark count, times the scale factor."""
    return f"((double({counts}) - {number(dark)}) * {number(scale)})"
