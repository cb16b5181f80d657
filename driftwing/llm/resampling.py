"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al. (2023). The source and target corpora are each modelled as a bag of hashed word
n-grams. A document's weight is its log-likelihood ratio under the two models, computed by summing
per-bucket log ratios. Taking the top k weights after adding Gumbel noise samples without
replacement, in proportion to the likelihood ratio.

All logarithms are scaled by 1000 and floored to integers, so summation order cannot affect the
sample. The noise is derived from the document id, so task retries are deterministic.
"""

import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftwing.llm.arrays import (
    get_flat_bytes,
    get_list_lengths,
    lengths_to_offsets,
    split_on_whitespace,
)
from driftwing.llm.corpus import (
    MIB,
    Annotator,
    annotate,
    repartition_if_small,
    iter_text_blocks,
    sanitize_text,
)
from driftwing.llm.regular_sampling import compute_exact_ranks, sort_key
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.session import run_concurrently
from driftwing.workspace import write_counted

# The log ratios are broadcast to every task, at eight bytes per bucket.
MAX_BUCKETS = 2**22

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for feature hashing and sampling.

    Features are word n-grams of length 1 to `longest_run`, hashed into `buckets` buckets. The
    sample size is `percent` percent of the documents with at least `min_words` words, rounded down.
    """

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: float = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        if not (self.longest_run >= 1 and 1 <= self.buckets <= MAX_BUCKETS):
            raise ValueError(
                f"Features need a word or more, and 1 to {MAX_BUCKETS} buckets"
            )
        if not 0 <= self.percent <= 100:
            raise ValueError(f"Cannot draw {self.percent} percent")


def _words(texts: pa.Array) -> pa.ListArray:
    normalized = get_flat_bytes(texts).tobytes().translate(_NORMALIZATION_TABLE)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy()).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, normalized))
    return split_on_whitespace(pa.StringArray.from_buffers(len(texts), *buffers))


def _hash_ngram_features(
    words: pa.ListArray, settings: ResamplingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the n-gram count per text and the flattened bucket indices."""
    flat_words = words.flatten()
    n_words = get_list_lengths(words)
    for size in range(1, settings.longest_run + 1):
        ngrams = flat_words
        if size > 1:
            remaining = np.repeat(lengths_to_offsets(n_words)[1:], n_words) - np.arange(
                len(flat_words)
            )
            starts = np.flatnonzero(remaining >= size)
            ngrams = pc.binary_join_element_wise(
                *(flat_words.take(starts + i) for i in range(size)), " "
            )
        encoded = pc.dictionary_encode(ngrams.cast(pa.binary()))
        hashes = np.fromiter(map(zlib.crc32, np.asarray(encoded.dictionary)), np.int64)
        buckets = (hashes % settings.buckets)[encoded.indices.to_numpy()]
        yield np.maximum(n_words - size + 1, 0), buckets


def count_buckets(docs: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """Count the features in each bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(settings.buckets, np.int64)
        for block in iter_text_blocks(batches, 2 * MIB):
            for _, buckets in _hash_ngram_features(
                _words(block["text"].combine_chunks()), settings
            ):
                totals += np.bincount(buckets, minlength=settings.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = repartition_if_small(docs.select(sanitize_text())).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    bucket_totals = summarise(partial_counts, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(settings.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> np.ndarray:
    """Return `floor(1000 * log(p_target / p_docs))` for each bucket.

    Counts use add-one smoothing, so a corpus with no rows or no words has a uniform distribution.
    """
    source_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_buckets(docs, settings) + 1,
        lambda: count_buckets(target, settings) + 1,
    )
    ratios = (target_counts * float(source_counts.sum())) / (
        source_counts * float(target_counts.sum())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()])


def add_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of the log ratios of a text's features.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    All three columns are zero for a null or empty text. Each row is scored on its own text alone,
    without truncation. Existing columns with these names are replaced.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def make_annotator() -> Annotator:
        def score(texts: pa.Array) -> dict:
            words = _words(texts)
            n_features, weight = np.zeros((2, len(texts)), np.int64)
            for counts, buckets in _hash_ngram_features(words, settings):
                n_features += counts
                weight += np.diff(
                    lengths_to_offsets(log_ratios_bc.value[buckets])[
                        lengths_to_offsets(counts)
                    ]
                )
            return {
                "n_words": get_list_lengths(words),
                "n_features": n_features,
                "weight": weight,
            }

        return score

    return annotate(
        repartition_if_small(docs),
        make_annotator,
        "n_words BIGINT, n_features BIGINT, weight BIGINT",
    )


def _gumbel_noise(seed: int) -> str:
    hash_expr = f"bigint(conv(left(sha2(concat_ws(':', '{seed:d}', string(doc_id)), 256), 8), 16, 10))"
    return f"floor(-1000D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"


def rank_samples(
    weighted_docs: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and 1-based `rank` to the output of `add_importance_weights`.

    Ties are broken by ascending `doc_id`, nulls last. Duplicate rows are ranked separately and get
    consecutive ranks. Unsampled rows have a null rank, and empty input gives empty output. Only
    the sort keys are shuffled, regardless of the other columns. Existing `score` and `rank`
    columns are replaced.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    is_eligible = f"n_words >= {settings.min_words:d}"
    scored = derive(
        weighted_docs.drop("rank"), score=f"weight + {_gumbel_noise(settings.seed)}"
    )
    sort_exprs = (
        "-score",
        "doc_id IS NULL",
        "coalesce(doc_id, 0)",
        "monotonically_increasing_id()",
    )
    materialized = write_counted(
        derive(scored, **{key_col: sort_key(*sort_exprs)}), is_eligible
    )
    sample_size = Fraction(str(settings.percent)) * materialized.n_flagged // 100
    ranks = compute_exact_ranks(
        project(materialized.rows.where(is_eligible), key=key_col)
    )
    sampled = project(ranks.where(f"rank <= {sample_size}"), "rank", **{key_col: "key"})
    return materialized.rows.join(materialize_lookup(sampled), key_col, "left").drop(
        key_col
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the sampled rows of `docs`.

    Keeps all input columns, plus those added by `add_importance_weights` and `rank_samples`.
    """
    weighted_docs = add_importance_weights(
        docs, fit_log_ratios(docs, target, settings), settings
    )
    return rank_samples(weighted_docs, settings).where("rank IS NOT NULL")
