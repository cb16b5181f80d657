"""Language model scoring: byte-level context mixing, with a unigram baseline.

Both models are fitted on all training documents. The word counts and the next-bit counts for each
word prefix grow with the corpus, so they stay distributed (`word_blocks`, `word_contexts`).
Only the table of short byte contexts, sized by `slot_bits`, is aggregated and broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwing.llm.arrays import (
    get_flat_bytes,
    get_list_lengths,
    build_list_array,
    lengths_to_offsets,
    split_on_whitespace,
)
from driftwing.llm.context_mixing import (
    END,
    add_counts,
    compute_code_lengths,
    pack_log_odds,
    get_table_size,
)
from driftwing.llm.corpus import (
    MIB,
    repartition_if_small,
    iter_text_blocks,
    sanitize_text,
)
from driftwing.llm.word_blocks import (
    Block,
    lookup_distinct_words,
    build_word_blocks,
    unpack_blocks,
)
from driftwing.llm.word_contexts import compute_corpus_odds, group_odds_by_word
from driftwing.session import task_count
from driftwing.workspace import materialize

# The broadcast table takes 768 MiB at 22 bits and 24 MiB at the default of 17.
SLOT_BITS = range(10, 23)
_STRIPES = 256
_WORDS_PER_BATCH = 2**19
# Each task flushes its 32-bit counts before they can overflow.
_BYTES_PER_COUNT_BATCH = 2**29
_METRICS_SCHEMA = """doc_id BIGINT, counted BOOLEAN, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE,
    n_distinct DOUBLE, n_bytes INT, bits DOUBLE"""


def spelled(text: bytes) -> bytes:
    """Normalize a text for the model: lowercase A-Z, end each word with a space, append `END`."""
    return b" ".join([*text.lower().split(), END])


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Normalize each text as in `spelled` and split it after every space."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words.flatten())
    lengths = get_list_lengths(words)
    word_tokens = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    indices = np.insert(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths)[1:], len(word_tokens)
    )
    vocabulary = pa.concat_arrays([word_tokens, pa.array([END], word_tokens.type)])
    return build_list_array(
        pa.DictionaryArray.from_arrays(indices, vocabulary), lengths + 1
    )


def fit_predictors(texts: DataFrame, slot_bits: int) -> np.ndarray:
    """Fit the log-odds table on every byte of the `text` column, which must be non-null."""
    if slot_bits not in SLOT_BITS:
        raise ValueError(f"slot_bits must be from {SLOT_BITS[0]} to {SLOT_BITS[-1]}")

    def compress_stripes(counts: np.ndarray) -> pa.RecordBatch:
        compressed = [
            zstandard.compress(stripe.tobytes(), 1)
            for stripe in np.split(counts, _STRIPES)
        ]
        return pa.record_batch({"stripe": np.arange(_STRIPES), "cells": compressed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(get_table_size(slot_bits), np.uint32)
        n_bytes = 0
        for block in iter_text_blocks(batches, 4 * MIB):
            encoded = block["text"].cast(pa.binary()).to_pylist()
            add_counts(counts, list(map(spelled, encoded)), slot_bits)
            n_bytes += block.nbytes
            if n_bytes > _BYTES_PER_COUNT_BATCH:
                yield compress_stripes(counts)
                counts[:], n_bytes = 0, 0
        if n_bytes:
            yield compress_stripes(counts)

    def aggregate_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(get_table_size(slot_bits) // _STRIPES, np.int64)
        for batch in batches:
            for cells in batch["cells"]:
                totals += np.frombuffer(zstandard.decompress(cells.as_py()), np.uint32)
        yield batch.select(["stripe"])[:1].append_column(
            "cells", [pack_log_odds(totals).tobytes()]
        )

    schema = "stripe BIGINT, cells BINARY"
    partial_counts = repartition_if_small(texts.select("text")).mapInArrow(
        count_partition, schema
    )
    by_stripe = partial_counts.repartition(
        min(task_count(texts), _STRIPES), "stripe"
    ).groupBy("stripe")
    table = np.zeros((_STRIPES, get_table_size(slot_bits) // _STRIPES), np.uint32)
    for stripe, cells in by_stripe.applyInArrow(aggregate_stripe, schema).collect():
        table[stripe] = np.frombuffer(cells, np.uint32)
    return table.ravel()


def _gather_word_odds(word_odds: pa.Array, indices: np.ndarray) -> np.ndarray:
    return get_flat_bytes(word_odds.take(indices)).view(np.int64)


def _compute_block_metrics(
    block: Block, table: np.ndarray, slot_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the metrics of each text in a block, as batches matching `_METRICS_SCHEMA`.

    Each token occurrence adds 1 / count to `n_distinct`. Summing it over the training texts
    therefore gives the vocabulary size without another shuffle for a distinct count.
    """
    counts = block.answers.to_numpy()
    word_odds = group_odds_by_word(block.words, block.enclosed)
    is_known = counts > 0
    log_counts = np.log10(counts + 0.5)
    inverse_counts = 1 / np.maximum(counts, 1)
    pa.default_memory_pool().release_unused()
    # Context mixing processes texts in lockstep, so batching similar lengths minimizes wasted work.
    for batch in block.longest_first().stretches(_WORDS_PER_BATCH):
        starts = lengths_to_offsets(batch.lengths)[:-1]
        texts = pc.binary_join(
            build_list_array(batch.words.take(batch.slots), batch.lengths), b""
        )
        yield pa.record_batch(
            {
                "doc_id": batch.doc_ids,
                "counted": batch.counted,
                "n_tokens": batch.lengths.astype(np.int64),
                "n_known": np.add.reduceat(
                    is_known[batch.slots], starts, dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[batch.slots], starts),
                "n_distinct": np.add.reduceat(inverse_counts[batch.slots], starts),
                "n_bytes": pc.binary_length(texts),
                "bits": compute_code_lengths(
                    texts.to_pylist(),
                    _gather_word_odds(word_odds, batch.slots),
                    table,
                    slot_bits,
                ),
            }
        )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    slot_bits: int = 17,
    block_bytes: int = 14 * MIB,
) -> DataFrame:
    """Score every row with models fitted on the rows matching `is_training` (null means false).

    Each text is tokenized into words, with A-Z lowercased, plus an end token. Returns `doc_id` and:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training tokens);
    - `base_score`: the unigram log10 probability with add-0.5 smoothing;
    - `score`: the context-mixing log10 probability of the text as normalized by `spelled`;
    - `bits_per_byte`: the context-mixing code length per byte, which is the metric to filter on.

    A null or empty text has only the end token. Without training rows every byte costs eight bits.
    Rows with a null or duplicate doc_id are scored and counted individually. Long texts are never
    truncated, and an empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", sanitize_text(), is_training.eqNullSafe(True).alias("counted")
    )
    table = fit_predictors(texts.where("counted"), slot_bits)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)
    blocks = build_word_blocks(texts, _tokenize, block_bytes)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            yield from _compute_block_metrics(block, broadcast_table.value, slot_bits)

    enriched_blocks = lookup_distinct_words(
        blocks, lambda _, counts: counts, "BIGINT", compute_corpus_odds(blocks)
    )
    metrics = materialize(enriched_blocks.mapInArrow(score_partition, _METRICS_SCHEMA))
    totals = metrics.where("counted").selectExpr(
        "sum(n_tokens)", "round(sum(n_distinct))"
    )
    train_tokens, n_distinct = (total or 0 for total in totals.first())
    log_total = math.log10(train_tokens + 0.5 * (n_distinct + 1))
    return metrics.select(
        *("doc_id", "n_tokens", "n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
