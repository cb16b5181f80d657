"""Compute a value once per distinct word in a corpus and join the results back by position.

One row per word occurrence would be several times the size of the corpus and heavily skewed, with a
third of the rows under a few keys. Instead, documents are tokenized into dictionary-encoded blocks
of several megabytes. A block stores its vocabulary and a vocabulary index (slot) per position:

1. `build_word_blocks` materializes the blocks, bucketed by block id.
2. `lookup_distinct_words` hash-partitions only the block vocabularies, computes a result for each
   distinct word in the corpus, and shuffles the results back. Positional data is never shuffled.
3. `unpack_blocks` decodes each block's words and results so a task can reassemble them by position.

Even the most frequent word is shuffled only once per block. If that would still overload a task,
the blocks' words are first merged by multi-level tree aggregation, avoiding hot keys at any scale.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.llm.arrays import get_list_lengths, build_list_array
from driftwing.llm.corpus import MIB, repartition_if_small, iter_text_blocks
from driftwing.operators.columns import derive
from driftwing.session import input_bytes, task_count
from driftwing.workspace import materialize, materialize_bucketed

BLOCK_BYTES = 32 * MIB
# Approximate maximum number of blocks, or groups of blocks, whose words one task aggregates.
FAN_IN = 4096
_SPLIT_BYTES = 2 * MIB
_INPUT_PER_WORD_BUCKET = 8 * MIB
_PARCEL = "STRUCT<bucket: BIGINT, words: ARRAY<BINARY>, counts: ARRAY<INT>>"
_BLOCK = f"""block BIGINT, doc_ids ARRAY<BIGINT>, counted ARRAY<BOOLEAN>, lengths ARRAY<INT>,
    slots ARRAY<BINARY>, parcels ARRAY<{_PARCEL}>"""

# Splits each text into dictionary-encoded words.
Splitter = Callable[[pa.Array], pa.ListArray]
# Takes distinct items and their corpus-wide counts, and returns one value per item.
LookupFunction = Callable[[pa.Array, pa.Array], pa.Array]


class WordBlocks(NamedTuple):
    """Materialized blocks, with the table's bucket count and the word shuffle's partitioning."""

    rows: DataFrame
    n_buckets: int
    word_buckets: int
    n_tasks: int
    n_blocks: int


class Block(NamedTuple):
    """Dictionary-encoded documents of `lengths` words each. Word i is `words[slots[i]]`."""

    doc_ids: pa.Array
    counted: pa.Array
    lengths: np.ndarray
    slots: np.ndarray
    words: pa.Array | None
    answers: pa.Array
    enclosed: pa.Array | None

    def longest_first(self) -> "Block":
        """Return a copy with the documents sorted by descending word count."""
        order = np.argsort(-self.lengths, kind="stable")
        return self._replace(
            doc_ids=self.doc_ids.take(order),
            counted=self.counted.take(order),
            lengths=self.lengths[order],
            slots=build_list_array(pa.array(self.slots), self.lengths)
            .take(order)
            .flatten()
            .to_numpy(),
        )

    def stretches(self, n_words: int) -> Iterator["Block"]:
        """Yield sub-blocks of about `n_words` words, each with one or more whole documents."""
        end_offsets = np.cumsum(self.lengths, dtype=np.int64)
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // n_words)) + 1),
            len(end_offsets),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield self._replace(
                doc_ids=self.doc_ids[start:stop],
                counted=self.counted[start:stop],
                lengths=self.lengths[start:stop],
                slots=self.slots[
                    end_offsets[start] - self.lengths[start] : end_offsets[stop - 1]
                ],
            )


def _pack_byte_planes(numbers: np.ndarray) -> list[bytes]:
    """Split 32-bit integers into four byte planes and compress each one."""
    planes = numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return [zstandard.compress(plane.tobytes(), 1) for plane in planes]


def _unpack_byte_planes(planes: list[bytes]) -> np.ndarray:
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.column_stack(columns).view("<u4").ravel()


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    return np.argsort(order).astype(np.uint32)


def _explode(rows: pa.Table, splitter: Splitter) -> tuple:
    """Tokenize documents and return their ids, `counted` flags, lengths and flattened words."""
    words = splitter(rows["text"].combine_chunks())
    doc_ids = pa.concat_arrays(rows["doc_id"].chunks)
    return doc_ids, rows["counted"].to_numpy(), get_list_lengths(words), words.flatten()


def _build_block_columns(
    pieces: Iterator[tuple], n_buckets: int
) -> dict[str, pa.Array]:
    doc_ids, counted, lengths, encoded = zip(*pieces)
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    words = encoded[0].dictionary.cast(pa.binary())
    word_ids = [chunk.indices.to_numpy() for chunk in encoded]
    frequencies = sum(np.bincount(ids, minlength=len(words)) for ids in word_ids)
    counted_masks = map(np.repeat, counted, lengths)
    counts = sum(
        np.bincount(chunk[mask], minlength=len(words))
        for chunk, mask in zip(word_ids, counted_masks)
    )

    buckets = np.fromiter(map(zlib.crc32, np.asarray(words)), np.int64) % n_buckets
    # Sort alphabetically so that both the words and their lookup results compress better.
    alphabetical = pc.sort_indices(words).to_numpy()
    by_bucket = alphabetical[np.argsort(buckets[alphabetical], kind="stable")]
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    request_fields = (words.take(by_bucket), pa.array(counts[by_bucket], pa.int32()))
    # Encode words by frequency rank, which compresses well, and store a rank-to-slot mapping.
    by_rank = np.argsort(-frequencies, kind="stable")
    ranks = np.concatenate([*map(_invert_permutation(by_rank).take, word_ids)])
    return {
        "doc_ids": pa.concat_arrays(doc_ids),
        "counted": pa.array(np.concatenate(counted)),
        "lengths": pa.array(np.concatenate(lengths), pa.int32()),
        "slots": pa.array(
            _pack_byte_planes(ranks)
            + _pack_byte_planes(_invert_permutation(by_bucket)[by_rank])
        ),
        "parcels": pa.StructArray.from_arrays(
            [
                bucket_ids,
                *(build_list_array(values, bucket_sizes) for values in request_fields),
            ],
            ["bucket", "words", "counts"],
        ),
    }


def _to_block_row(number: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    list_columns = {
        name: build_list_array(values, [len(values)])
        for name, values in columns.items()
    }
    return pa.record_batch({"block": [number], **list_columns})


def build_word_blocks(
    docs: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
) -> WordBlocks:
    """Tokenize documents with `splitter` and materialize them as bucketed blocks.

    `docs` needs `doc_id`, non-null `text` and `counted` columns. Only rows where `counted` is true
    contribute to the word counts.
    """
    n_tasks = task_count(docs)
    chunk_bytes = min(block_bytes, _SPLIT_BYTES)
    word_buckets = max(8 * n_tasks, input_bytes(docs) // _INPUT_PER_WORD_BUCKET)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _explode(rows, splitter) for rows in iter_text_blocks(batches, chunk_bytes)
        )
        for block_id, first_chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            block_chunks = chain(
                [first_chunk], islice(chunks, block_bytes // chunk_bytes - 1)
            )
            yield _to_block_row(
                block_id, _build_block_columns(block_chunks, word_buckets)
            )
        pa.default_memory_pool().release_unused()

    rows = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), "text", "counted")
    )
    max_buckets = int(
        docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    # Each bucket is one task. Use far more buckets than blocks so few tasks get multiple blocks.
    n_buckets = min(
        max(4 * n_tasks, 16 * input_bytes(docs) // BLOCK_BYTES), max_buckets
    )
    blocks_df = materialize_bucketed(
        rows.mapInArrow(encode_partition, _BLOCK), "block", n_buckets
    )
    return WordBlocks(
        blocks_df, n_buckets, word_buckets, 2 * n_tasks, blocks_df.count()
    )


def _sum_item_counts(parcels: pa.Table) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return all requested items, dictionary-encoded, and the total count of each distinct item."""
    items = pc.dictionary_encode(parcels["items"].combine_chunks().flatten())
    totals = np.bincount(items.indices, parcels["counts"].combine_chunks().flatten())
    return items, pa.array(totals.astype(np.int64))


def _build_responses(parcels: pa.Table, answers: pa.Array) -> pa.Table:
    responses = build_list_array(answers, get_list_lengths(parcels["items"]))
    return parcels.select(["block", "bucket"]).append_column("answers", responses)


def _merge_requests(parcels: pa.Table) -> pa.Table:
    """Merge a block group's requests for one bucket into a single request with sorted items."""
    items, totals = _sum_item_counts(parcels)
    order = pc.sort_indices(items.dictionary)
    list_columns = (
        build_list_array(values.take(order), [len(order)])
        for values in (items.dictionary, totals)
    )
    key_columns = (parcels["pool"][:1], parcels["bucket"][:1])
    return pa.table(
        [*key_columns, *list_columns], ["block", "bucket", "items", "counts"]
    )


def _split_responses(parcels: pa.Table, pooled: pa.Table) -> pa.Table:
    items, _ = _sum_item_counts(parcels)
    result_indices = _invert_permutation(pc.sort_indices(items.dictionary).to_numpy())[
        items.indices
    ]
    return _build_responses(
        parcels, pooled["answers"].combine_chunks().flatten().take(result_indices)
    )


def _process_requests(
    blocks: WordBlocks, parcels: DataFrame, lookup_fn: LookupFunction, schema: str
) -> DataFrame:
    def process_bucket(requests: pa.Table) -> pa.Table:
        items, totals = _sum_item_counts(requests)
        return _build_responses(
            requests, lookup_fn(items.dictionary, totals).take(items.indices)
        )

    if blocks.n_blocks <= FAN_IN:
        by_bucket = parcels.repartition(blocks.n_tasks, "bucket").groupBy("bucket")
        return by_bucket.applyInArrow(process_bucket, schema)
    block_groups = blocks._replace(n_blocks=-(-blocks.n_blocks // FAN_IN))
    with_group_key = materialize(
        parcels.withColumn("pool", F.pmod(F.xxhash64("block"), block_groups.n_blocks))
    )
    by_group = with_group_key.repartition(blocks.n_tasks, "pool", "bucket").groupBy(
        "pool", "bucket"
    )
    merged_requests = by_group.applyInArrow(
        _merge_requests, derive(parcels, counts="array(bigint(NULL))").schema
    )
    merged_responses = materialize(
        _process_requests(block_groups, merged_requests, lookup_fn, schema)
    )
    return by_group.cogroup(merged_responses.groupBy("block", "bucket")).applyInArrow(
        _split_responses, schema
    )


def exchange(
    blocks: WordBlocks, parcels: DataFrame, lookup_fn: LookupFunction, result_type: str
) -> DataFrame:
    """Process lookup requests and return each block's `replies`, co-partitioned with the blocks.

    Each row of `parcels` is a request with `block` and `bucket` keys and `items` and `counts` lists.
    """
    schema = f"block BIGINT, bucket BIGINT, answers ARRAY<{result_type}>"
    responses = _process_requests(blocks, parcels, lookup_fn, schema).repartition(
        blocks.n_buckets, "block"
    )
    return responses.groupBy("block").agg(
        F.expr("collect_list(struct(bucket, answers)) replies")
    )


def lookup_distinct_words(
    blocks: WordBlocks,
    lookup_fn: LookupFunction,
    result_type: str,
    enclosed: DataFrame | None = None,
) -> DataFrame:
    """Compute one `lookup_fn` result per distinct word and join the results back to the blocks.

    Decode the output with `unpack_blocks`. Pass the result of another `exchange` as `enclosed` to
    join it as well; the output then also includes each block's words.
    """
    requests = blocks.rows.selectExpr(
        "block", "inline(parcels) AS (bucket, items, counts)"
    )
    responses = exchange(blocks, requests, lookup_fn, result_type)
    joined = blocks.rows.join(responses.hint("merge"), "block", "left")
    if enclosed is not None:
        extra_responses = enclosed.withColumnRenamed("replies", "enclosed").hint(
            "merge"
        )
        joined = joined.selectExpr("*", "parcels.words").join(
            extra_responses, "block", "left"
        )
    return joined.drop("parcels")


def _flatten_responses(responses: pa.StructArray) -> pa.Array:
    return (
        responses.field("answers").take(np.argsort(responses.field("bucket"))).flatten()
    )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Decode a partition of `lookup_distinct_words` output into `Block` objects."""
    for batch in batches:
        for i in range(len(batch)):
            row = {
                name: batch[name][i : i + 1].flatten()
                for name in batch.column_names[1:]
            }
            planes = row["slots"].to_pylist()
            by_rank = _unpack_byte_planes(planes[4:])
            yield Block(
                doc_ids=row["doc_ids"],
                counted=row["counted"],
                lengths=row["lengths"].to_numpy(),
                slots=_unpack_byte_planes(planes[:4]),
                words=row["words"].flatten().take(by_rank) if "words" in row else None,
                answers=_flatten_responses(row["replies"]).take(by_rank),
                enclosed=(
                    _flatten_responses(row["enclosed"]) if "enclosed" in row else None
                ),
            )
            pa.default_memory_pool().release_unused()
