"""The gliders' sensor text format, parsed by built-in expressions.

A file starts with tag lines (`name: value`). Three label lines follow, with the sensors' names,
units and byte sizes, and then the data lines. Fields are split at spaces and tabs, lines end in
LF or CRLF, and blank lines mean nothing. Each file has its own set and order of sensors.

A file is *readable* if its label lines agree in length and name no sensor twice. A data line is
*good* if it has one field per sensor, each `NaN` or a finite number. Nothing here raises on bad
input: both are flags, so that jobs can set the rest aside.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftwing.functions.numeric import NUMBER_PATTERN
from driftwing.functions.text import matches, quote
from driftwing.operators.columns import derive, derive_once, project

_TAG_LINES_PATTERN = r"\A(?:[ \n]*+[^ \n]++(?<=:)[^\n]*+)*+[ \n]*+"
_LINE_BREAK_PATTERN = r"\n[ \n]*+"
_NUMBERS_PATTERN = rf"(?:(?:NaN|{NUMBER_PATTERN})(?: ++|\z))++"

# The data lines of a row of `with_header`; null if it is unreadable.
BODY_LINES_SQL = (
    f"if(readable, array_remove(split(body, {quote(_LINE_BREAK_PATTERN)}), ''), NULL)"
)
# Where a row holds only a piece of a file, this column counts the data lines before the piece.
ROW_OFFSET_COLUMN = "rows_before"


def fields(line: str) -> str:
    """The fields of a line that `with_header` or `data_lines` produced."""
    return f"array_remove(split({line}, ' '), '')"


def tag(name: str) -> str:
    """The value of a file's first tag of this name, or null. Needs `with_header`."""
    pattern = rf"(?:\A|\n) *+\Q{name}\E:(?![^ \n]) *+([^ \n]*+)"
    return f"nullif(regexp_extract(tags, {quote(pattern)}, 1), '')"


def sensor_index_sql(name: str) -> str:
    """Where a file's lines hold the sensor that the expression `name` gives: from 0, or -1."""
    return f"int(array_position(names, {name})) - 1"


def reading(spot: str) -> str:
    """A line's value at `spot`; null if that is NaN, the sensor is absent or the line is bad."""
    return f"nanvl(get(readings, {spot}), double(NULL))"


def parse_header(files: DataFrame) -> DataFrame:
    """Replace `file_text` by `tags`, `names`, `units`, `sizes`, `body` and `readable`."""
    plain = derive(files, _text=r"replace(replace(file_text, '\r\n', '\n'), '\t', ' ')")
    tagged = derive(
        plain, tags=f"regexp_extract(_text, {quote(_TAG_LINES_PATTERN)}, 0)"
    )
    parts = f"split(substr(_text, length(tags) + 1), {quote(_LINE_BREAK_PATTERN)}, 4)"
    labelled = derive_once(
        derive_once(tagged, _parts=parts),
        names=fields("lower(get(_parts, 0))"),
        units=fields("get(_parts, 1)"),
        sizes=fields("get(_parts, 2)"),
    )
    lengths = ("size(units)", "size(sizes)", "size(array_distinct(names))")
    agree = " AND ".join(f"{length} = size(names)" for length in lengths)
    readable = f"coalesce(size(names) > 0 AND {agree}, false)"
    headed = derive(labelled, body="get(_parts, 3)", readable=readable)
    return headed.drop("file_text", "_text", "_parts")


def parse_data_lines(headed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per data line of the readable files: `row_no`, `line`, `good` and `readings`.

    A bad line has null readings. With `keep_empty`, a file that is unreadable or has no data
    lines keeps one row, in which all four columns are null.
    """
    explode = "posexplode_outer" if keep_empty else "posexplode"
    lines = project(headed, "*", f"{explode}({BODY_LINES_SQL}) AS (row_no, line)").drop(
        "body"
    )
    numbers = f"if({matches('line', _NUMBERS_PATTERN)}, cast({fields('line')} AS ARRAY<DOUBLE>), NULL)"
    complete = (
        "size(_numbers) = size(names)"
        " AND NOT array_contains(_numbers, double('Infinity'))"
        " AND NOT array_contains(_numbers, double('-Infinity'))"
    )
    parsed = derive_once(lines, _numbers=numbers)
    checked = derive_once(parsed, readings=f"if({complete}, _numbers, NULL)").drop(
        "_numbers"
    )
    good = "if(line IS NULL, NULL, readings IS NOT NULL)"
    earlier = (
        f"coalesce({ROW_OFFSET_COLUMN}, 0)"
        if ROW_OFFSET_COLUMN in headed.columns
        else "0"
    )
    return derive(checked, row_no=f"{earlier} + row_no + 1L", good=good)


def parse_sensor_lines(
    headed: DataFrame, sensors: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """`data_lines` with a DOUBLE column for each of `sensors`."""
    spots = {
        f"_spot_{index}": sensor_index_sql(quote(name))
        for index, name in enumerate(sensors)
    }
    lines = parse_data_lines(derive_once(headed, **spots), keep_empty)
    return project(lines, "*", **dict(zip(sensors, map(reading, spots)))).drop(*spots)


def rejects(lines: DataFrame) -> DataFrame:
    """The unreadable files and bad lines among `data_lines(..., keep_empty=True)`."""
    return project(
        lines.where("NOT readable OR NOT good"),
        "file_path",
        "deployment",
        "data_mode",
        "row_no",
        line=f"array_join({fields('line')}, ' ')",
        reason="if(readable, 'bad_line', 'unreadable_file')",
    )
