"""SQL expressions for string literals, regex matching, path components and CSV fields."""

from collections.abc import Iterable

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(value: str) -> str:
    """Format `value` as an escaped SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether `text` equals one of `values`; the result is never null."""
    literals = ", ".join(quote(value) for value in values)
    return f"({text} IS NOT NULL AND {text} IN ({literals}))" if literals else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches the regex `pattern`."""
    anchored = rf"(?s)\A(?:{pattern})\z"
    return f"regexp_like({text}, {quote(anchored)})"


def split_lines(text: str) -> str:
    """Split `text` on LF or CRLF line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def base_name(path: str) -> str:
    """Return the part of `path` after the last slash, or the whole path if there is none."""
    return f"substring_index({path}, '/', -1)"


def parent_directory(path: str) -> str:
    """Return `path` up to and including the last slash, or an empty string if there is none."""
    return f"left({path}, length({path}) - length({base_name(path)}))"


def extension(name: str) -> str:
    """Return the file extension with its dot; empty for `.rc`, `x.` and names without a dot."""
    pattern = quote(r"(?s).(\.[^.]+)\z")
    return f"regexp_extract({name}, {pattern}, 1)"


def csv_field(value: str) -> str:
    """Format `value` as a CSV field, quoting only when needed; null becomes an empty field."""
    text = f"coalesce(string({value}), '')"
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return rf"""if(regexp_like({text}, '[",\r\n]'), {quoted}, {text})"""


def join_fields(values: Iterable[str], separator: str = ",") -> str:
    """Join values that need no quoting into a delimited line; nulls become empty fields."""
    fields = ", ".join(f"coalesce(string({value}), '')" for value in values)
    return f"concat_ws({quote(separator)}, {fields})"
