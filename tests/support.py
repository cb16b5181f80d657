"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from driftwing.jobs import JOBS

START = datetime(2023, 1, 10)

_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


class JobRun(NamedTuple):
    """A job's result, the result's query plan, the output directory and all recorded plans."""

    result: pa.Table
    plan: str
    folder: Path
    plans: list[str]

    def table(self, path: str) -> pa.Table:
        """Read a Parquet table written by the job."""
        return read_stored_table(self.folder / path)

    def report(self, name: str) -> list[dict]:
        """Return the rows of the named report."""
        return self.table(f"reports/{name}").to_pylist()

    def lines(self, name: str) -> list[str]:
        """Return the lines of the single output file matching `name`, searching recursively."""
        [file] = self.folder.rglob(name)
        return file.read_text().splitlines()


def read_stored_table(path: Path) -> pa.Table:
    """Read all rows of a table or dataset with PyArrow, bypassing driftwing and Spark."""
    if not (path / "_table.json").exists():
        return pq.read_table(path, partitioning=None)
    metadata = json.loads((path / "_table.json").read_text())
    schema = to_arrow_schema(StructType.fromJson(metadata["schema"]).toNullable())
    partitioning = ds.partitioning(
        pa.schema(map(schema.field, metadata["folders"])), flavor="hive"
    )
    table = pq.read_table(path, schema=schema, partitioning=partitioning)
    columns = {
        x: table[x].fill_null("") if x in metadata["folders"] else table[x]
        for x in schema.names
    }
    return pa.table(columns)


def read_stored_contents(folder: Path) -> dict[str, list]:
    """Read Parquet rows per directory and CSV/EVL lines per file, recursively under `folder`.

    Directories with no rows and header-only text files are omitted.
    """
    contents: dict[str, list] = {}
    for file in sorted(folder.rglob("[!._]*.*")):
        if file.is_file() and file.suffix == ".parquet":
            rows = map(repr, pq.ParquetFile(file).read().to_pylist())
            contents.setdefault(str(file.parent.relative_to(folder)), []).extend(rows)
        elif file.suffix in (".csv", ".evl"):
            header_lines = 2 if file.suffix == ".evl" else 1
            contents[str(file.relative_to(folder))] = file.read_text().splitlines()[
                header_lines:
            ]
    return {name: sorted(rows) for name, rows in contents.items() if rows}


def sql_job_params(sql_module: ModuleType) -> list:
    """Return `(job, statement)` params for each job with a query in its package's `sql` module."""
    return [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for name, job in JOBS.items()
        if job.__module__.rpartition(".")[0] == sql_module.__package__
        and hasattr(sql_module, name.upper())
    ]


def data_dir(scale: str) -> str:
    """Return the directory of the shared test tables at the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows as Parquet using the fleet table schemas, filling missing columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, texts: dict[str, str]) -> None:
    """Write each text to its relative path under `folder`."""
    for path, text in texts.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for table in Path(folder).glob("*.parquet"):
            files = f"{table}/**/*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns in order; every result has its key columns first."""
    return table.sort_by([(name, "ascending") for name in table.column_names])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows (in any order), with `tolerance` for floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col, expected_col, tolerance, tolerance * 1e-3, equal_nan=True
            )
            is_match = is_close & np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            is_match = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples (nulls first), or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def install_plan_recorder(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch writes and actions to capture plans for `recorded_plans`, even in micro-batches."""

    def with_plan_recording(action):
        def wrapper(target, *args, **kwargs):
            if (plans := _plans.get()) is not None:
                plans.append(
                    physical_plan(
                        target if isinstance(target, DataFrame) else target._df
                    )
                )
            return action(target, *args, **kwargs)

        return wrapper

    for cls, method_names in (
        (DataFrameWriter, "parquet save saveAsTable"),
        (ClassicFrame, "collect count isEmpty toArrow toLocalIterator"),
    ):
        for name in method_names.split():
            monkeypatch.setattr(cls, name, with_plan_recording(getattr(cls, name)))

    def foreach_batch_with_context(
        writer, handler, foreach_batch=DataStreamWriter.foreachBatch
    ):
        context = copy_context()
        return foreach_batch(writer, lambda *args: context.run(handler, *args))

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_context)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plans of all actions run within the `with` block."""
    token = _plans.set([])
    try:
        yield _plans.get()
    finally:
        _plans.reset(token)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def huber_loss(x, y, slope: float, intercept: float, sigma: float) -> float:
    """Return the Huber regression objective with epsilon 1.5."""
    z = np.abs(y - intercept - slope * x) / sigma
    return float(np.sum(sigma * (1 + np.where(z <= 1.5, z**2, 3 * z - 2.25))))


def min_huber_loss(x, y) -> float:
    """Find the minimum `huber_loss` by nested ternary search, assuming only convexity."""

    def ternary_search(func, low: float, high: float) -> float:
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if func(left) < func(right) else (left, high)
        return func(low)

    def minimise_over_sigma(residuals) -> float:
        """Return the minimum loss over all inlier/outlier splits, each at its optimal sigma."""
        residuals = np.sort(np.abs(residuals))
        denom = len(residuals) - 2.25 * np.arange(len(residuals))[::-1]
        sigma = np.maximum(
            np.sqrt(np.cumsum(residuals**2)[denom > 0] / denom[denom > 0]), 1e-12
        )
        n_inliers = np.searchsorted(residuals, 1.5 * sigma, side="right")
        square_sums, sums = (
            np.append(0, np.cumsum(residuals**power)) for power in (2, 1)
        )
        outlier_loss = 3 * (sums[-1] - sums[n_inliers]) - 2.25 * sigma * (
            len(residuals) - n_inliers
        )
        return float(
            np.min(
                len(residuals) * sigma + square_sums[n_inliers] / sigma + outlier_loss
            )
        )

    x, y = x - np.median(x), y - np.median(y)
    return ternary_search(
        lambda slope: ternary_search(
            lambda a: minimise_over_sigma(y - a - slope * x), -9, 9
        ),
        -9,
        9,
    )
