"""Store a tokenized corpus as wavelet matrix shards that support reading, counting and search.

    {folder}/shards/*.wavelet    token ids of consecutive documents, in ascending doc_id order
    {folder}/manifest/           Parquet: `file`, `start`, `n_tokens` and `n_docs` of each shard

A shard starts with `MAGIC`, the section count (uint32) and the section lengths (uint64), in
little-endian order. Each section is a checksummed Zstandard frame: doc_ids (int64), their null
mask (one byte each), document lengths (int64), and the `wavelet` bit planes. Spark commits the
manifest and readers only open the files it lists, so output from failed attempts is never read.
"""

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwing.llm.arrays import get_list_lengths, lengths_to_offsets
from driftwing.llm.corpus import MIB, iter_text_blocks, sanitize_text
from driftwing.llm.token_encoder import TokenEncoder, splits_by_pattern
from driftwing.llm.wavelet import (
    BitPlane,
    access,
    decode_ids,
    build_planes,
    count,
    find_occurrences,
)
from driftwing.operators.columns import project, summarise
from driftwing.session import task_count
from driftwing.sinks.stores import open_file, open_store, write_atomically
from driftwing.workspace import materialize, qualify_path

MAGIC = b"WAVELET1"
_MANIFEST_SCHEMA = "file STRING, start BIGINT, n_tokens BIGINT, n_docs BIGINT"
_TASKS_PER_SUM = 1024


class Shard(NamedTuple):
    """The documents in one shard file. `start` is the shard's token offset in the corpus."""

    doc_ids: pa.Array
    lengths: np.ndarray
    planes: list[BitPlane]
    start: int = 0


def _serialise(shard: Shard) -> bytes:
    sections = [
        shard.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        shard.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        shard.lengths.astype("<i8").tobytes(),
        *(plane.packed for plane in shard.planes),
    ]
    frames = list(
        map(zstandard.ZstdCompressor(1, write_checksum=True).compress, sections)
    )
    header = struct.pack(f"<I{len(frames)}Q", len(frames), *map(len, frames))
    return b"".join([MAGIC, header, *frames])


def _open_shard(path: str, start: int) -> Shard:
    with open_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a shard of token ids")
        [n_sections] = struct.unpack("<I", file.read(4))
        sizes = struct.unpack(f"<{n_sections}Q", file.read(8 * n_sections))
        doc_ids, null_mask, lengths, *planes = [
            zstandard.decompress(file.read(n)) for n in sizes
        ]
    lengths = np.frombuffer(lengths, "<i8")
    doc_ids = pa.array(
        np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
    )
    return Shard(
        doc_ids,
        lengths,
        [BitPlane(plane, int(lengths.sum())) for plane in planes],
        start,
    )


def _add_start_offsets(shards: DataFrame) -> DataFrame:
    """Build the manifest, using a two-level prefix sum so that no task receives all shards."""
    shards = shards.withColumn("band", F.expr(f"task DIV {_TASKS_PER_SUM}"))
    band_totals = summarise(shards, ["band"], n="sum(n_tokens)")
    band_offsets = project(
        band_totals, "band", before="sum(n) OVER (ORDER BY band) - n"
    )
    offset_in_band = (
        "sum(n_tokens) OVER (PARTITION BY band ORDER BY task, number) - n_tokens"
    )
    manifest = project(
        shards.join(band_offsets, "band"), "*", start=f"before + {offset_in_band}"
    )
    return manifest.select("file", "start", "n_tokens", "n_docs")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 8 * MIB,
) -> DataFrame:
    """Tokenize all texts into a new folder, appending `end_id` to each, and return the manifest.

    `tokenizer_path` is a JSON file for the tokenizers library. No special tokens are added, and
    special token strings in the input are encoded as ordinary text. Each shard holds whole
    documents totalling about `shard_bytes` of text. A null or empty text encodes to just `end_id`.
    Null doc_ids sort first, and ties on doc_id are broken by a hash of the text. Other columns
    are ignored. Empty input gives an empty manifest.
    """
    spark, folder = docs.sparkSession, qualify_path(docs.sparkSession, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    in_chunks = splits_by_pattern(tokenizer_json)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, root), partition_id, encoder = (
            open_store(folder),
            TaskContext.get().partitionId(),
            None,
        )
        for shard_index, block in enumerate(iter_text_blocks(batches, shard_bytes)):
            encoder = encoder or TokenEncoder(tokenizer_bc.value, in_chunks)
            encoded = encoder.encode(block["text"].combine_chunks())
            lengths = get_list_lengths(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
            )
            planes = build_planes(ids.astype(np.min_scalar_type(ids.max())))
            content = _serialise(
                Shard(block["doc_id"].combine_chunks(), lengths + 1, planes)
            )
            # The name includes a content hash, so a retry only overwrites a file with identical bytes.
            name = f"{partition_id:06d}-{shard_index:04d}-{hashlib.sha1(content).hexdigest()[:16]}.wavelet"
            write_atomically(store, f"{root}/shards/{name}", [content])
            entry = dict(
                file=name,
                task=partition_id,
                number=shard_index,
                n_tokens=len(ids),
                n_docs=len(block),
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    texts = texts.withColumn("tie", F.xxhash64("text"))
    partitioned = texts.repartitionByRange(task_count(texts), "doc_id", "tie")
    shard_entries = partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_partition,
        "file STRING, task BIGINT, number BIGINT, n_tokens BIGINT, n_docs BIGINT",
    )
    _add_start_offsets(materialize(shard_entries)).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file`, `start`, `n_tokens` and `n_docs` for each shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _flat_map_shards(
    manifest: DataFrame, folder: str, map_fn: Callable[[Shard], dict], schema: str
) -> DataFrame:
    """Apply `map_fn` to each shard in the manifest and return the combined rows."""
    folder = qualify_path(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = _open_shard(f"{folder}/shards/{entry['file']}", entry["start"])
            yield pa.record_batch(map_fn(shard))

    [n_bytes] = project(manifest, "coalesce(2 * sum(n_tokens), 0)").first()
    return manifest.repartition(task_count(manifest, n_bytes)).mapInArrow(
        read_partition, schema
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document.

    `ids` holds the token ids packed as little-endian uint32, including the end token.
    """

    def decode_documents(shard: Shard) -> dict:
        offsets = lengths_to_offsets(shard.lengths)
        ids = decode_ids(shard.planes).astype("<u4")
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        packed = pa.Array.from_buffers(pa.large_binary(), len(shard.lengths), buffers)
        return {
            "doc_id": shard.doc_ids,
            "start": shard.start + offsets[:-1],
            "n_tokens": shard.lengths,
            "ids": packed.cast(pa.binary()),
        }

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return _flat_map_shards(
        read_manifest(spark, folder), folder, decode_documents, schema
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Return `position` and `token` for the range [start, stop), opening only overlapping shards."""

    def read_tokens(shard: Shard) -> dict:
        positions = np.arange(
            max(start - shard.start, 0), min(stop - shard.start, shard.planes[0].size)
        )
        return {
            "position": shard.start + positions,
            "token": access(shard.planes, positions),
        }

    overlapping_shards = read_manifest(spark, folder).where(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    return _flat_map_shards(
        overlapping_shards, folder, read_tokens, "position BIGINT, token BIGINT"
    )


def count_tokens(spark: SparkSession, folder: str, tokens: Iterable[int]) -> DataFrame:
    """Return each `token` and its count `n`, using two rank queries per bit plane of each shard."""
    unique_tokens = sorted(set(tokens))

    def count_in_shard(shard: Shard) -> dict:
        counts = [count(shard.planes, token) for token in unique_tokens]
        return {
            "token": np.array(unique_tokens, np.int64),
            "n": np.array(counts, np.int64),
        }

    shard_counts = _flat_map_shards(
        read_manifest(spark, folder), folder, count_in_shard, "token BIGINT, n BIGINT"
    )
    return summarise(shard_counts, ["token"], n="sum(n)")


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return `doc_id`, document `offset` and corpus `position` for each occurrence of `token`."""

    def find_in_shard(shard: Shard) -> dict:
        positions = find_occurrences(shard.planes, token)
        offsets = lengths_to_offsets(shard.lengths)
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        return {
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - offsets[doc_indices],
            "position": shard.start + positions,
        }

    schema = "doc_id BIGINT, offset BIGINT, position BIGINT"
    return _flat_map_shards(read_manifest(spark, folder), folder, find_in_shard, schema)
