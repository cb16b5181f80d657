"""Byte-level BPE that encodes each distinct pre-token in a corpus only once.

Pre-tokens are exploded with their positions, deduplicated, shuffled and encoded. Their token ids
are then joined back and reassembled by position. `word_blocks` handles the shuffle and the join.
"""

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.functions.text import identifier
from driftwing.llm.arrays import concat_lists, build_list_array
from driftwing.llm.corpus import sanitize_text
from driftwing.llm.pretokens import pretokens
from driftwing.llm.word_blocks import (
    BLOCK_BYTES,
    lookup_distinct_words,
    build_word_blocks,
    unpack_blocks,
)

# The vocabulary is broadcast, so its size is capped. Public vocabularies have under 300,000 tokens.
MAX_TOKENS = 2**21
_WORDS_PER_BATCH = 2**18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank (also its token id) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _validate_ranks(ranks: dict[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    if max(len(ranks), *ranks.values()) > MAX_TOKENS:
        raise ValueError(
            f"A vocabulary of more than {MAX_TOKENS} ids is too large to broadcast"
        )


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair until no pair forms a token.

    Ties go to the leftmost pair. Merge candidates are kept in a heap, so the running time is
    near-linear even for multi-megabyte words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(word[i : i + 2]), i, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
            heapq.heappush(heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def encode(
    docs: DataFrame, ranks: dict[bytes, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, without special tokens.

    Null or empty text produces no ids. Rows with a null or duplicate doc_id are encoded
    independently, like any other row. Other columns are ignored.
    """
    _validate_ranks(ranks)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    id_dtype = np.dtype("<u2" if max(ranks.values()) < 2**16 else "<u4")

    def encode_words(words: pa.Array, _: pa.Array) -> pa.Array:
        vocab = broadcast_ranks.value
        encoded = (
            np.array(encode_word(word, vocab), id_dtype) for word in np.asarray(words)
        )
        return pa.array((ids.tobytes() for ids in encoded), pa.binary())

    def reassemble_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            packed_ids = pc.binary_join(
                build_list_array(block.answers, [len(block.answers)]), b""
            )[0]
            ids = pa.array(np.frombuffer(packed_ids.as_py(), id_dtype), pa.int32())
            ids_by_word = build_list_array(
                ids, pc.binary_length(block.answers).to_numpy() // id_dtype.itemsize
            )
            for chunk in block.stretches(_WORDS_PER_BATCH):
                ids_by_doc = concat_lists(ids_by_word.take(chunk.slots), chunk.lengths)
                yield pa.record_batch([chunk.doc_ids, ids_by_doc], ["doc_id", "ids"])

    texts = docs.select("doc_id", sanitize_text(), F.lit(False).alias("counted"))
    encoded_blocks = lookup_distinct_words(
        build_word_blocks(texts, pretokens, block_bytes), encode_words, "BINARY"
    )
    return encoded_blocks.mapInArrow(reassemble_docs, "doc_id BIGINT, ids ARRAY<INT>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's `ids` to bytes, adding or replacing the `decoded` column.

    This is a map-side join: every task gets the id-to-bytes lookup table, so token order is
    preserved without a shuffle. The result is null if `ids` is null or has a null or unknown id.
    """
    _validate_ranks(ranks)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    ids = range(max(tokens_by_id) + 1)
    vocab_table = pa.table(
        {"id": ids, "bytes": pa.array(map(tokens_by_id.get, ids), pa.binary())}
    )
    # Spark concatenates strings bytewise, so individual tokens need not be valid UTF-8.
    lookup_expr = "sort_array(collect_list(struct(id, string(bytes) AS piece))).piece"
    token_bytes = (
        encoded.sparkSession.createDataFrame(vocab_table)
        .selectExpr(lookup_expr)
        .scalar()
    )
    with_vocab = encoded.select(
        F.struct("*").alias("row"), token_bytes.alias("token_bytes")
    )
    pieces_expr = (
        "transform(row.ids, id -> coalesce(get(token_bytes, id), '')) AS pieces"
    )
    decoded_expr = "if(array_contains(pieces, ''), NULL, binary(array_join(pieces, ''))) AS decoded"
    passthrough_cols = (
        f"row.{identifier(name)}" for name in encoded.drop("decoded").columns
    )
    return with_vocab.selectExpr("row", pieces_expr).selectExpr(
        *passthrough_cols, decoded_expr
    )
