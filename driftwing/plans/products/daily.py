"""The clean series partitioned by day, so any date range can be read without a full scan.

    {root}/daily_rows.parquet/day=2023-01-10/    clean rows for all gliders, not interpolated
    {root}/daily_edges.parquet/year=2023/        one row per series, day and interpolated sensor

An edge row holds the day's `first` and `last` readings and the nearest readings `before` and
`after` that day, at any distance. These boundary readings make interpolating a slice equivalent to
interpolating the full series. No stored clean row depends on another day, so adding rows rewrites
only the affected day partitions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.text import is_in
from driftwing.functions.times import in_date_range
from driftwing.operators.columns import (
    derive,
    get_existing_columns,
    project,
    stack,
    summarise,
)
from driftwing.operators.interpolate import interpolate
from driftwing.operators.ranking import keep_last
from driftwing.plans.products import cleaning
from driftwing.plans.products.cleaning import (
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    TIME_FIRST_KEY,
)
from driftwing.sensors import INTERPOLATED, SERIES_KEYS
from driftwing.sinks import tables
from driftwing.sources.inputs import read_input
from driftwing.sources.tables import (
    is_complete,
    read_stored_schema,
    read_table,
    table_path,
)
from driftwing.workspace import (
    exists,
    materialize,
    empty_dataframe,
    output_root,
    scratch_scope,
)

ROWS, EDGES = "daily_rows", "daily_edges"


def _daily_boundary_readings(df: DataFrame) -> DataFrame:
    """Return the `first` and `last` reading per series, day and sensor (null if there is none)."""
    agg_exprs, cols_by_sensor = {}, {}
    for sensor in INTERPOLATED.values():
        value = f"double({sensor if sensor in df.columns else 'NULL'})"
        ts = f"if({value} IS NULL, NULL, sample_time)"
        for agg in ("min", "max"):
            reading = (
                f"struct({agg}({ts}) AS sample_time, {agg}_by({value}, {ts}) AS value)"
            )
            agg_exprs[f"{agg}_{sensor}"] = f"if(count({value}) > 0, {reading}, NULL)"
        cols_by_sensor[sensor] = {"first": f"min_{sensor}", "last": f"max_{sensor}"}
    group_keys = (*SERIES_KEYS, "day")
    return stack(
        summarise(df, group_keys, **agg_exprs), group_keys, "sensor", cols_by_sensor
    )


def _with_adjacent_readings(edges_df: DataFrame) -> DataFrame:
    """Add the readings `before` and `after` each day. One row per day keeps the windows small."""
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)}, sensor ORDER BY day)"
    return derive(
        edges_df,
        before=f"lag(last) IGNORE NULLS {over_clause}",
        after=f"lead(first) IGNORE NULLS {over_clause}",
        year="string(year(day))",
    )


@dataclass(frozen=True)
class DailySeries:
    """Reads and writes the `daily_rows` and `daily_edges` tables under `root`."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether a call to `add` has run to completion."""
        return is_complete(self.spark, table_path(self.root, EDGES))

    def _read(self, table_name: str, partitions: Iterable[str]) -> DataFrame:
        path = table_path(self.root, table_name)
        if existing := [
            part for part in partitions if exists(self.spark, f"{path}/{part}")
        ]:
            return read_table(self.spark, self.root, table_name, existing)
        return empty_dataframe(self.spark, read_stored_schema(self.spark, path))

    def _write(
        self, df: DataFrame, table_name: str, partition_col: str, *sort_cols: str
    ) -> None:
        path = table_path(self.root, table_name)
        is_update = is_complete(self.spark, path)
        write = tables.update_partitions if is_update else tables.write_partitions
        write(
            tables.repartition_for_write(df, partition_col, *sort_cols),
            path,
            [partition_col],
            sort_cols,
        )

    def add(self, staged_df: DataFrame) -> None:
        """Upsert staged rows into their day partitions, as if all rows had been cleaned at once.

        This is idempotent, so an interrupted call can be resumed by adding the same rows again.
        """
        df = cleaning.other_sensors_to_array(cleaning.normalize_staged_rows(staged_df))
        df = derive(df, day="string(date(sample_time))")
        with scratch_scope(self.spark):
            if is_complete(self.spark, path := table_path(self.root, ROWS)):
                tables.recover_pending_update(self.spark, path)
                partitions = (
                    f"day={day}" for [day] in df.select("day").distinct().collect()
                )
                df = df.unionByName(
                    self._read(ROWS, partitions), allowMissingColumns=True
                )
            clean_df = materialize(keep_last(df, TIME_FIRST_KEY, PRECEDENCE_COLUMNS))
            self._write(clean_df, ROWS, "day", *ROW_KEY)

            edges_df = materialize(
                _daily_boundary_readings(derive(clean_df, day="date(day)"))
            )
            if self.exists():
                stored_df = tables.recover_pending_update(
                    self.spark, table_path(self.root, EDGES)
                )
                edges_df = edges_df.union(
                    stored_df.join(edges_df, "day", "left_anti").select(
                        edges_df.columns
                    )
                )
            self._write(_with_adjacent_readings(edges_df), EDGES, "year", "day")

    def anchored(
        self, first_day: date, last_day: date, sensors: Sequence[str]
    ) -> DataFrame:
        """Return a date range's rows, plus rows for each sensor's nearest readings outside it."""
        days = [
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ]
        df = self._read(ROWS, (f"day={day}" for day in days)).drop("day")
        edges_df = self._read(EDGES, {f"year={day.year}" for day in days})
        edges_df = edges_df.where(f"day BETWEEN DATE'{first_day}' AND DATE'{last_day}'")
        adjacent_df = project(
            edges_df, *SERIES_KEYS, "sensor", "inline(array(before, after))"
        )
        out_of_range = f"NOT {in_date_range('sample_time', first_day, last_day)}"
        dtypes = dict(df.dtypes)
        anchors_df = summarise(
            adjacent_df.where(f"{out_of_range} AND {is_in('sensor', sensors)}"),
            ROW_KEY,
            row_no="bigint(NULL)",
            **{
                name: f"cast(max(if(sensor = '{name}', value, NULL)) AS {dtypes[name]})"
                for name in get_existing_columns(df, sensors)
            },
        )
        return df.unionByName(anchors_df, allowMissingColumns=True)

    def slice(
        self,
        first_day: date,
        last_day: date,
        variables: Iterable[str] = tuple(INTERPOLATED),
    ) -> DataFrame:
        """Return a date range's clean rows, with `variables` interpolated as in the full series."""
        targets = {name: INTERPOLATED[name] for name in variables}
        df = self.anchored(first_day, last_day, list(targets.values()))
        missing = {
            k: v for k, v in targets.items() if k not in df.columns and v in df.columns
        }
        filled_df = interpolate(df, cleaning.time_series(df), missing)
        return filled_df.where(in_date_range("sample_time", first_day, last_day))


def stored_date_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: str = "2023-01-10",
    last_day: str = "2023-01-13",
    reload: bool = False,
) -> DataFrame:
    """Upsert staged rows into the daily tables, and return a date range's track and attitude.

    With `reload`, skip the upsert and read only that date range from `out_dir`.
    """
    daily_series = DailySeries(spark, output_root(spark, out_dir))
    if not reload:
        daily_series.add(read_input(spark, data_dir, "sensor_rows"))
    date_range = map(date.fromisoformat, (first_day, last_day))
    return daily_series.slice(*date_range).select(*ROW_KEY, *INTERPOLATED)
