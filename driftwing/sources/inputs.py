"""Single entry point for reading job inputs.

A data folder may store an input as a packed table (`{name}.parquet`), as loose files under
`{name}/`, or both. New data arrives as files; later compaction avoids listing millions of small objects.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from driftwing.operators.columns import Step, derive
from driftwing.operators.lookup import materialize_lookup
from driftwing.sensors import SERIES_KEYS
from driftwing.session import scale_shuffle_partitions
from driftwing.sources import config, folders
from driftwing.sources.combined import read_combined
from driftwing.sources.tables import read_table, table_path
from driftwing.workspace import exists

# Loose-file reader for each input. Any other input is read as a folder of Parquet datasets.
_FILE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "config_files": config.read_config_files,
    "deployments": config.read_deployments,
    "sensor_defs": config.read_sensor_definitions,
    "store_objects": folders.list_objects,
    "segment_files": folders.SEGMENT_FILES.read,
    "dba_files": folders.MERGED_FILES.read,
    "bottle_samples": folders.read_bottle_sheets,
    "image_files": folders.IMAGE_FILES.read,
    "camera_configs": folders.SETTINGS_FILES.read,
}
_RAW_TABLE = "segment_files"
_RAW_LISTING = replace(
    folders.SEGMENT_FILES,
    columns=("file_path", *SERIES_KEYS, "arrived_at", "size_bytes"),
)


def _union_inputs(dfs: list[DataFrame], data_dir: str, name: str) -> DataFrame:
    if not dfs:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a folder {name}"
        )
    return scale_shuffle_partitions(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    )


def read_input(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read the named input from its packed table, its loose files, or the union of both.

    `options` are passed to the loose-file reader.
    """
    dfs = []
    file_reader = _FILE_READERS.get(name, read_combined)
    if exists(spark, table_path(data_dir, name)):
        dfs.append(read_table(spark, data_dir, name))
    if exists(spark, f"{data_dir}/{name}"):
        dfs.append(file_reader(spark, f"{data_dir}/{name}", **options))
    return _union_inputs(dfs, data_dir, name)


@dataclass(frozen=True)
class RawFiles:
    """Lazy access to `segment_files` for jobs that select files before reading their contents.

    Combines the rows of the `packed` table with the listing of `loose` files in the data folder.
    """

    packed: DataFrame | None = None
    loose: DataFrame | None = None
    data_dir: str = ""

    @classmethod
    def listed(cls, spark: SparkSession, data_dir: str) -> "RawFiles":
        """List the raw files currently in `data_dir`."""
        packed = loose = None
        if exists(spark, table_path(data_dir, _RAW_TABLE)):
            packed = read_table(spark, data_dir, _RAW_TABLE)
        if exists(spark, f"{data_dir}/{_RAW_TABLE}"):
            loose = _RAW_LISTING.read(spark, f"{data_dir}/{_RAW_TABLE}")
        return cls(packed, loose, data_dir)

    def _both(self, transform_packed: Step, transform_loose: Step) -> DataFrame:
        sources = ((self.packed, transform_packed), (self.loose, transform_loose))
        return _union_inputs(
            [transform(df) for df, transform in sources if df is not None],
            self.data_dir,
            _RAW_TABLE,
        )

    def where(self, condition: str) -> "RawFiles":
        """Filter the files by `condition`, which must not reference `file_text`."""
        filtered_dfs = (
            df if df is None else df.where(condition)
            for df in (self.packed, self.loose)
        )
        return RawFiles(*filtered_dfs, self.data_dir)

    def versions(self) -> DataFrame:
        """Return file metadata with a `version` hash. Loose files hash size and time instead of text."""
        return self._both(
            partial(derive, version="xxhash64(file_path, file_text)"),
            partial(derive, version="xxhash64(file_path, size_bytes, arrived_at)"),
        ).drop("file_text", "size_bytes")

    def open(self, selected_df: DataFrame) -> DataFrame:
        """Read the files whose `file_path` is in `selected_df`. No other files are opened."""
        paths_df = materialize_lookup(selected_df.select("file_path"))
        folder = f"{self.data_dir}/{_RAW_TABLE}"

        def filter_selected(files: DataFrame) -> DataFrame:
            return files.join(paths_df, "file_path", "left_semi")

        return self._both(
            filter_selected,
            lambda df: folders.SEGMENT_FILES.open(filter_selected(df), folder),
        )
