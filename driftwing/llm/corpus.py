"""Shared helpers for corpus operators: reading tables, assigning folds, sampling and batching."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwing.session import input_bytes, scale_shuffle_partitions, task_count
from driftwing.sources.tables import read_table

MIB = 2**20
_ANNOTATION_BATCH_BYTES = 4 * MIB

Annotator = Callable[[pa.Array], dict]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir` and scale the shuffle partitions to it."""
    return scale_shuffle_partitions(read_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its file splits to use all cores."""
    size_mib = input_bytes(df) // MIB
    n_tasks = task_count(df)
    return df.repartition(min(size_mib, n_tasks)) if 1 < size_mib < 4 * n_tasks else df


def sanitize_text(name: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace malformed UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_sample_filter(hash_col: Column, n_rows: Column, sample_size: int) -> Column:
    """Return a predicate keeping about 2 * `sample_size` of `n_rows` rows, by lowest 64-bit hash.

    Without this pre-filter, every task would send its top `sample_size` rows to a single partition.
    """
    return hash_col / 2.0**64 + 0.5 <= (2 * sample_size + 64) / F.greatest(
        n_rows, F.lit(1)
    )


def sample_by_hash(df: DataFrame, sample_size: int, *key_cols: str) -> DataFrame:
    """Return a deterministic sample of at most `sample_size` rows, by the hash of `key_cols`."""
    hash_col = F.xxhash64(*key_cols)
    candidates = df.where(hash_sample_filter(hash_col, F.lit(df.count()), sample_size))
    return candidates.orderBy(hash_col, *df.columns).limit(sample_size)


def annotate(
    docs: DataFrame, create_annotator: Callable[[], Annotator], schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed from each document's text, without a shuffle.

    Each task calls `create_annotator` once and applies the annotator to every batch of texts. Only
    the text column is sent to Python. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = create_annotator()
        for block in iter_text_blocks(
            (pa.record_batch({"text": x}) for x in batches), _ANNOTATION_BATCH_BYTES
        ):
            annotations = annotator(block["text"].combine_chunks())
            yield pa.RecordBatch.from_pydict(
                annotations, arrow_schema
            ).to_struct_array()
        # An idle worker would otherwise hold memory that the executor could use for other work.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    annotate_udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    annotated = docs.withColumn(result_col, annotate_udf(sanitize_text()))
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows, in order, into tables of about `max_bytes` of text. Texts are never split."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts cannot grow the buffer without bound.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 32, dtype=np.int64
        )
        while len(end_offsets):
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, len(end_offsets)
            )
            buffer.append(batch[:n_rows])
            remaining_bytes -= end_offsets[n_rows - 1]
            batch = batch[n_rows:]
            end_offsets = end_offsets[n_rows:] - end_offsets[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)
