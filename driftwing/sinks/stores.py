"""File I/O for Spark tasks that directly access any file system supported by Arrow."""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from posixpath import dirname
from string import Formatter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parquet metadata key that holds Spark's serialized schema.
SPARK_SCHEMA = "org.apache.spark.sql.parquet.row.metadata"
# Characters to escape in data values used in paths, matching Spark's partition path escaping.
_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(32), 127, *b"\"#%'*/:=?\\{[]^")
}


def open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, host = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if scheme == "file":
        return LocalFileSystem(), path
    fs, base_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return fs, base_path.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a fully qualified Hadoop URI for random-access reads."""
    fs, path = open_store(uri)
    return fs.open_input_file(path)


def write_atomically(fs: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write `chunks` to a temporary file and rename it to `path` once complete."""
    fs.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.writelines(chunks)
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def format_path(template: str, values: Mapping[str, object]) -> str:
    """Fill a path template with escaped values.

    Empty values become `%`. A leading `.` or `_` in any path segment is escaped to prevent
    path traversal and hidden files.
    """
    names = (name for _, name, _, _ in Formatter().parse(template) if name)
    path = template.format_map(
        {x: str(values[x]).translate(_PATH_ESCAPES) or "%" for x in names}
    )
    return re.sub("(?<![^/])[._]", lambda match: f"%{ord(match[0]):02X}", path)


def iter_group_slices(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield `(key, slice)` pairs from sorted batches, split at group (output file) boundaries."""
    for batch in filter(len, batches):
        is_boundary = np.zeros(len(batch) - 1, dtype=bool)
        for name in group_cols:
            is_boundary |= np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield tuple(batch[name][start].as_py() for name in group_cols), batch[
                start:end
            ]
