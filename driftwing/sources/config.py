"""Parse each deployment's four YAML files into flattened settings and configuration tables.

Scalars are kept as strings, since `0055` is a serial number and `1.10` a version. An invalid file
is recorded with a failure reason and excludes only its own deployment. Requires PyYAML.
"""

import json
import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from driftwing.functions.text import quote
from driftwing.operators.columns import derive, project, summarise
from driftwing.session import task_count
from driftwing.sources.folders import CONFIG_FILES, list_files, with_text
from driftwing.workspace import materialize

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONFIG_KINDS = ("deployment", "global_attributes", "instruments", "sensor_defs")
# Nested aliases can expand a few lines into billions of values. A file is rejected if alias
# expansion adds more than this many.
MAX_ALIASED_VALUES = 2_000_000
# Files nested deeper than this are rejected to avoid stack overflows in downstream readers.
MAX_NESTING_DEPTH = 400

_YAML_NULLS = ("", "~", "null", "Null", "NULL")
_PARSED_SCHEMA = (
    "reason STRING, json STRING, settings ARRAY<STRUCT<path: STRING, value: STRING>>"
)
_ATTRS_TYPE = "MAP<STRING, STRING>"
_SENSOR_SCHEMA = f"dtype STRING, type STRING, nc_var_name STRING, dimension STRING, attrs {_ATTRS_TYPE}"
_PLATFORM_TYPE = (
    "STRUCT<id STRING, depth_rating STRING, os_version STRING, instrument STRING>"
)
_INSTRUMENT_SCHEMA = f"nc_var_name STRING, type STRING, attrs {_ATTRS_TYPE}"


class Configuration(NamedTuple):
    """Product metadata tables. A definition with a `deployment` applies only to that deployment."""

    deployments: DataFrame
    sensor_defs: DataFrame


@dataclass
class _Node:
    """A YAML node: its value, raw `text` if scalar, and size and height after alias expansion."""

    value: object
    text: str | None = None
    size: int = 1
    height: int = 0
    is_open: bool = False
    key: str | None = None

    def add(self, child: "_Node") -> None:
        """Add the next list item, mapping key or mapping value. Duplicate keys keep the last value."""
        self.size, self.height = self.size + child.size, max(
            self.height, child.height + 1
        )
        if isinstance(self.value, list):
            self.value.append(child.value)
        elif self.key is not None:
            self.value[self.key], self.key = child.value, None
        elif child.text is None:
            raise ValueError("a key is a list or a mapping")
        else:
            self.key = child.text


def _resolve_node(event, anchors: dict[str, _Node]) -> _Node:
    """Return the node an event starts or references. A duplicate anchor overrides the earlier one."""
    if isinstance(event, yaml.AliasEvent):
        if event.anchor not in anchors or anchors[event.anchor].is_open:
            raise ValueError(f"the alias {event.anchor} is unknown or contains itself")
        return anchors[event.anchor]
    if isinstance(event, yaml.ScalarEvent):
        is_null = not event.style and event.value in _YAML_NULLS
        node = _Node(None if is_null else event.value, event.value)
    else:
        node = _Node(
            [] if isinstance(event, yaml.SequenceStartEvent) else {}, is_open=True
        )
    anchors[event.anchor] = node
    return node


def _load_yaml_documents(text: str) -> list:
    """Parse YAML text into documents made of dicts, lists, strings and None.

    Documents are built from parser events because PyYAML's own composer has no depth limit.
    """
    stack, anchors = [_Node([])], {}
    for event in yaml.parse(text, getattr(yaml, "CBaseLoader", yaml.BaseLoader)):
        if isinstance(event, yaml.CollectionEndEvent):
            node = stack.pop()
            node.is_open = False
        elif isinstance(event, yaml.NodeEvent):
            node = _resolve_node(event, anchors)
        else:
            continue
        if len(stack) + node.height > MAX_NESTING_DEPTH:
            raise ValueError(f"it is nested more than {MAX_NESTING_DEPTH} levels deep")
        if node.size > len(text) + MAX_ALIASED_VALUES:
            raise ValueError("its aliases stand for too many values")
        if node.is_open:
            stack.append(node)
        else:
            stack[-1].add(node)
    return stack[0].value


def _flatten_settings(value, path: str = "") -> Iterator[tuple[str, str | None]]:
    """Yield a (JSON Pointer, value) pair for each scalar."""
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from _flatten_settings(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
    else:
        yield path, value


def _parse(text: str | None, expect_list: bool) -> dict:
    try:
        documents = _load_yaml_documents(text or "")
    except (yaml.YAMLError, ValueError) as error:
        return {"reason": " ".join(str(error).split())}
    if len(documents) != 1:
        return {"reason": "it has several documents" if documents else "it is empty"}
    [content] = documents
    if not isinstance(content, list if expect_list else dict):
        return {"reason": f"it is not a {'list' if expect_list else 'mapping'}"}
    return {"json": json.dumps(content), "settings": list(_flatten_settings(content))}


def _parsed(files: DataFrame, expect_list_sql: str) -> DataFrame:
    """Replace `file_text` with `json` and `settings`, or with a `reason` if parsing fails."""
    if yaml is None:
        raise ImportError(
            "Reading YAML configuration needs PyYAML, the extra driftwing[yaml]"
        )
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, list_flags in batches:
            for text, expect_list in zip(texts, list_flags):
                yield pa.array([_parse(text.as_py(), expect_list.as_py())], arrow_type)

    parsed_col = F.arrow_udf(parse_batches, schema).asNondeterministic()(
        "file_text", F.expr(expect_list_sql)
    )
    repartitioned_df = files.repartition(task_count(files))
    return (
        repartitioned_df.withColumn("_parsed", parsed_col)
        .select("*", "_parsed.*")
        .drop("_parsed", "file_text")
    )


def parse_configs(files: DataFrame) -> DataFrame:
    """Parse `files` and materialize one row per deployment and required `config_kind`.

    `status` is `ok` (with `json` and `settings`), or `missing` or `broken` (with a `reason`).
    """
    kinds_sql = f"explode(array({', '.join(map(quote, CONFIG_KINDS))})) AS config_kind"
    expected_df = derive(
        project(files.select("deployment").distinct(), "deployment", kinds_sql),
        file_path="concat(deployment, '/data/data-config/', config_kind, '.yml')",
    )
    available_df = project(files, "deployment", "file_path", "file_text", _found="true")
    # Build the hash table from the file names so the contents are neither broadcast nor sorted.
    joined_df = expected_df.hint("shuffle_hash").join(
        available_df, ["deployment", "file_path"], "left"
    )
    validated_df = derive(
        _parsed(joined_df, "config_kind = 'instruments'"),
        status="if(_found, if(json IS NULL, 'broken', 'ok'), 'missing')",
        reason="if(_found, reason, 'there is no such file')",
    )
    return materialize(validated_df.drop("_found"))


def _decode_definitions(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each sensor definition separately so a malformed entry doesn't affect the others."""
    entries_df = project(
        parsed,
        *passthrough_cols,
        f"explode(from_json(json, '{_ATTRS_TYPE}')) AS (sensor, entry)",
    )
    return project(
        derive(entries_df, entry=f"from_json(entry, '{_SENSOR_SCHEMA}')"),
        *passthrough_cols,
        "sensor",
        dtype="nullif(entry.dtype, '')",
        var_type="nullif(entry.type, '')",
        nc_var_name="nullif(entry.nc_var_name, '')",
        dim_name="nullif(entry.dimension, '')",
        attrs="entry.attrs",
    )


def build_valid_configuration(parsed: DataFrame) -> Configuration:
    """Build the tables from `parse_configs` output for deployments whose files are all valid.

    The project comes from `global_attributes.yml`. Attributes in that file are overridden by those
    of the same name in `deployment.yml`. `platform_attributes` contains all platform entries.
    """
    json_aggs = {
        f"_{kind}": f"max(if(config_kind = '{kind}', json, NULL))"
        for kind in CONFIG_KINDS[:-1]
    }
    valid_df = summarise(
        parsed, ["deployment"], _ok="every(status = 'ok')", **json_aggs
    ).where("_ok")
    overrides_sql = (
        f"from_json(_deployment, 'global_attributes {_ATTRS_TYPE}').global_attributes"
    )
    instruments_sql = "from_json(_instruments, 'ARRAY<STRING>')"
    decoded_df = derive(
        valid_df,
        _shared=f"from_json(_global_attributes, '{_ATTRS_TYPE}')",
        _own=f"coalesce({overrides_sql}, map())",
        _items=f"transform({instruments_sql}, item -> from_json(item, '{_INSTRUMENT_SCHEMA}'))",
    )
    inherited_sql = (
        "map_filter(_shared, (name, value) -> NOT map_contains_key(_own, name))"
    )
    deployments_df = project(
        decoded_df,
        "deployment",
        project="_shared['project']",
        platform=f"from_json(_deployment, 'platform {_PLATFORM_TYPE}').platform",
        global_attributes=f"map_concat({inherited_sql}, _own)",
        instruments="transform(_items, x -> struct(x.nc_var_name, x.type AS var_type, x.attrs))",
        platform_attributes=f"from_json(_deployment, 'platform {_ATTRS_TYPE}').platform",
    )
    sensor_configs_df = parsed.where("config_kind = 'sensor_defs'").join(
        valid_df, "deployment", "left_semi"
    )
    return Configuration(
        deployments_df, _decode_definitions(sensor_configs_df, "deployment")
    )


def read_config_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all `{deployment}/data/data-config` files under `root`. Paths start at the deployment."""
    return CONFIG_FILES.read(spark, root).withColumnRenamed("own_path", "file_path")


def read_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Read the validly configured deployments under `root`, logging a warning if any are invalid."""
    parsed = parse_configs(read_config_files(spark, root))
    n_invalid, example_path = project(
        parsed.where("status != 'ok'"), "count(1)", "min(file_path)"
    ).first()
    if n_invalid:
        log.warning(
            "%d configuration files are missing or broken, such as %s",
            n_invalid,
            example_path,
        )
    return build_valid_configuration(parsed).deployments


def read_sensor_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Read fleet-wide sensor definitions from the YAML files under `root`, one row per entry.

    Every deployment depends on these files, so an invalid one raises an error.
    """
    files = list_files(spark, root).where(r"file_path RLIKE '\\.ya?ml$'")
    parsed = _parsed(with_text(files, root), "false")
    validated_json_sql = (
        "if(json IS NULL, raise_error(concat(file_path, ' is broken: ', reason)), json)"
    )
    return _decode_definitions(derive(parsed, json=validated_json_sql))
