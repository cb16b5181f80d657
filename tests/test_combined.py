"""Tests for multi-file datasets and for fleet trajectories against their YAML definitions."""

from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml
from driftwing.plans.products import sql
from driftwing.sources.combined import (
    DataSet,
    read_combined,
    read_footers,
    widest_type_sql,
)
from driftwing.sources.folders import list_files
from tests.odd_rows import staged
from tests.support import at, values


def write_dataset_file(path, **columns: tuple) -> None:
    """Write a single-row Parquet file from a `(type, value, attributes)` tuple per column."""
    fields = [
        pa.field(name, dtype, metadata=attrs)
        for name, (dtype, _, attrs) in columns.items()
    ]
    pq.write_table(
        pa.table([[x[1]] for x in columns.values()], schema=pa.schema(fields)), path
    )


def test_schema_merge_widens_types_and_drops_conflicting_attributes(spark, tmp_path):
    attrs_a = {"units": "m", "serial": "1"}
    attrs_b = {"units": "m", "serial": "2", "wet": "yes"}
    write_dataset_file(
        tmp_path / "a.parquet", z=(pa.float32(), 0.5, attrs_a), flag=(pa.int8(), 1, {})
    )
    write_dataset_file(
        tmp_path / "b.parquet",
        Z=(pa.float64(), 0.1, attrs_b),
        flag=(pa.string(), "on", {}),
    )
    write_dataset_file(
        tmp_path / "c.parquet", z=(pa.int8(), -3, {}), t=(pa.timestamp("us"), at(0), {})
    )
    combined_df = read_combined(spark, str(tmp_path))
    assert combined_df.dtypes == [
        ("Z", "double"),
        ("flag", "string"),
        ("t", "timestamp_ntz"),
    ]
    assert combined_df.schema["Z"].metadata == {"units": "m", "wet": "yes"}
    expected = [(-3, None, at(0)), (0.1, "on", None), (0.5, "1", None)]
    assert values(combined_df, "z", "flag", "t") == expected


def test_widest_type_returns_least_common_type(spark):
    cases = {
        "date": "date",
        "tinyint int": "int",
        "tinyint float": "float",
        "int float": "double",
        "double string": "string",
        "date int": None,
    }
    select_list = ", ".join(
        widest_type_sql(f"split('{types}', ' ')") for types in cases
    )
    assert list(spark.sql(f"SELECT {select_list}").first()) == list(cases.values())


def test_date_range_prunes_non_overlapping_row_groups(spark, tmp_path):
    times = pa.table({"time": [at(6 * 3600 * step) for step in range(-40, 40)]})
    pq.write_table(times, tmp_path / "dated.parquet", row_group_size=4)
    pq.write_table(times[:41], tmp_path / "unmarked.parquet", write_statistics=False)
    root = str(tmp_path)
    date_range = (date(2023, 1, 10), date(2023, 1, 11))
    dataset = DataSet(root, read_footers(list_files(spark, root), root, "time"))
    assert dataset.row_groups(date_range).count() == 3
    assert values(dataset.rows(days=date_range), "time") == [
        at(0),
        *(at(21600 * n) for n in range(8)),
    ]


def reference_combine(
    readings: list[dict], definitions: dict[str, dict]
) -> list[tuple]:
    groups, rows = defaultdict(list), []
    for reading in readings:
        if reading["deployment"] in definitions:
            groups[reading["data_mode"], reading["sensor"]].append(reading)
    spark_types = {"f4": "float", "i1": "tinyint", "i4": "int", "S1": "string"}
    for (mode, sensor), group in groups.items():
        deployments, measurements = {x["deployment"] for x in group}, [
            x["reading"] for x in group
        ]
        entries = [
            definitions[deployment].get(sensor, {}) for deployment in deployments
        ]
        types = {
            spark_types.get(entry.get("dtype", entry.get("type")), "double")
            for entry in entries
        }
        wide_types = types - {"tinyint"} or types
        common_type = (
            "string"
            if "string" in types
            else min(wide_types) if len(wide_types) == 1 else "double"
        )
        attr_values = defaultdict(set)
        for name, value in sorted(
            item for x in entries for item in x.get("attrs", {}).items()
        ):
            attr_values[name].add(value)
        merged_attrs = ";".join(
            f"{name}={min(distinct)}"
            for name, distinct in attr_values.items()
            if len(distinct) == 1
        )
        conflicting_attrs = ";".join(
            name for name, distinct in attr_values.items() if len(distinct) > 1
        )
        n_in_range = sum(at(0) <= x["sample_time"] < at(4 * 86400) for x in group)
        stats = len(measurements), min(measurements), max(measurements), n_in_range
        rows.append(
            (
                mode,
                sensor,
                len(deployments),
                common_type,
                *stats,
                merged_attrs,
                conflicting_attrs,
            )
        )
    return rows


def stringify_scalars(node: yaml.Node):
    """Convert a YAML mapping to a dict, keeping scalars as strings and dropping null entries."""
    if isinstance(node, yaml.ScalarNode):
        return node.value
    return {
        key.value: stringify_scalars(x)
        for key, x in node.value
        if not x.tag.endswith(":null")
    }
