"""Toxicity scoring with a weighted k-nearest-neighbour classifier and exact TF-IDF cosine search.

Each text is queried with all of its terms. A term is a word or a prefix stem of a longer word,
which handles unseen suffixes. Abuse is often just a few words in a long text, so plain TF-IDF would
return neighbours on the same topic. Each term's IDF is therefore boosted by the strength of its
association with toxicity, measured with a likelihood-ratio test.

Spark builds an inverted index of the labelled examples, which is size-checked and broadcast. Each
task loads it into a `block_max` index and scores its own partition locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from driftwing.llm.arrays import (
    get_list_lengths,
    build_list_array,
    extract_normalized_words,
)
from driftwing.llm.block_max import BlockMaxIndex, SparseLists
from driftwing.llm.corpus import (
    MIB,
    Annotator,
    annotate,
    sample_by_hash,
    repartition_if_small,
    iter_text_blocks,
    sanitize_text,
)
from driftwing.operators.columns import summarise
from driftwing.workspace import materialize, scratch_scope, write_counted

STEM_LENGTHS = (4, 6)
# Vote weight is 1 / (cosine distance + _SMOOTHING), shifted so that zero similarity gives zero.
_SMOOTHING = 0.01
# Prior added to each class's vote total, so that a few weak votes cannot decide the score.
_PRIOR_WEIGHT = 0.5
# Logistic coefficients before fitting: log clean vote total, log toxic vote total, intercept.
_DEFAULT_CALIBRATION = (-1.0, 1.0, -1.0)
# Worst-case posting size: a row and a count, plus the hash and list length of a single-use term.
_POSTING_BYTES = 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_examples` bounds model size and time per text for any corpus size.

    Examples are never truncated. Fitting fails if their index could exceed `max_index_bytes`.
    """

    neighbours: int = 15
    max_examples: int = 4000
    max_index_bytes: int = 256 * MIB


class ToxicityModel(NamedTuple):
    """Training examples sorted by `doc_id`, their inverted index and the calibration coefficients.

    Each hash in `terms` has a posting list with `lengths` entries in `rows` (example indices) and
    `counts` (term frequencies).
    """

    doc_ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    neighbours: int
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION


def _count_terms(texts: pa.Array) -> SparseLists:
    """Return the 64-bit hash and frequency of each distinct word and stem in each text."""
    words, parts = extract_normalized_words(texts), []
    word_keys, word_counts = np.unique(words.row << 32 | words.slot, return_counts=True)
    rows = word_keys >> 32
    word_ids = word_keys & 0xFFFFFFFF
    word_lengths = pc.utf8_length(words.vocabulary)
    for stem_length in (None, *STEM_LENGTHS):
        terms = words.vocabulary
        keys = word_keys
        counts = word_counts
        if stem_length:
            stems = pc.dictionary_encode(
                pc.utf8_replace_slice(terms, stem_length, 2**31, "-")
            )
            has_stem = word_lengths.to_numpy()[word_ids] > stem_length
            stem_keys = (rows << 32 | stems.indices.to_numpy()[word_ids])[has_stem]
            terms = stems.dictionary
            keys, counts = np.unique(
                np.repeat(stem_keys, word_counts[has_stem]), return_counts=True
            )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, np.asarray(terms.cast(pa.binary()))), np.uint64
        )
        parts.append((keys >> 32, hashes.view(np.int64)[keys & 0xFFFFFFFF], counts))
    rows, hashes, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(rows, kind="stable")
    return SparseLists(
        np.bincount(rows, minlength=len(texts)), hashes[order], counts[order]
    )


def _compute_term_weights(doc_freq, toxic_freq, n_docs, n_toxic) -> np.ndarray:
    """Compute IDF weights, boosted for terms associated with toxicity.

    A term occurs in `doc_freq` of `n_docs` examples and in `toxic_freq` of the `n_toxic` toxic
    ones. In a dot product, its plain TF-IDF contribution is scaled by 1 + G x association^2. G is
    the G-test statistic, and the association ranges from 0 at the toxic base rate towards 1. An
    extra boost near 1 lets a single unambiguous insult stand out even in a book-length text.
    """

    def sum_xlogx(*counts) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    joint_sum = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_docs - doc_freq - n_toxic + toxic_freq,
        n_docs,
    )
    g_statistic = np.maximum(
        2
        * (
            joint_sum
            - sum_xlogx(doc_freq, n_docs - doc_freq, n_toxic, n_docs - n_toxic)
        ),
        0,
    )
    association = np.maximum(
        toxic_freq * n_docs / (doc_freq + 1) - n_toxic, 0
    ) / np.maximum(n_docs - n_toxic, 1)
    boost = 1 + g_statistic * (association**2 + 128 * association**16)
    return (np.log((1 + n_docs) / (1 + doc_freq)) + 1) * np.sqrt(boost)


def _l2_normalize(
    counts: np.ndarray, weights: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    tfidf = (1 + np.log(counts)) * weights
    return tfidf / np.sqrt(np.bincount(text_indices, tfidf**2))[text_indices]


class NearestNeighbourIndex:
    """Task-local search index built from a `ToxicityModel`."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.numbers = pd.Index(model.terms)
        postings = SparseLists(model.lengths, model.rows, model.counts)
        # The extra entry represents all out-of-vocabulary terms.
        self.n = np.append(model.lengths, 0)
        self.n_toxic = np.bincount(
            postings.owners[model.toxic[model.rows] > 0], minlength=len(self.n)
        )
        self.totals = len(model.toxic), int(model.toxic.sum())
        self.weights = _compute_term_weights(self.n, self.n_toxic, *self.totals)
        weights = _l2_normalize(model.counts, self.weights[postings.owners], model.rows)
        self.index = BlockMaxIndex(
            SparseLists(self.n, model.rows, weights), len(model.toxic)
        )

    def nearest(
        self, texts: pa.Array, held_out_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each text's nearest examples.

        For leave-one-out queries, `held_out_rows` gives each text's own row in the model, which is
        excluded from both the query's term weights and its results.
        """
        terms = _count_terms(texts)
        term_ids = self.numbers.get_indexer(terms.numbers) % len(self.n)
        text_indices = terms.owners
        weights, (n_docs, n_toxic) = self.weights[term_ids], self.totals
        if held_out_rows is not None:
            held_out_labels = self.model.toxic[held_out_rows][text_indices]
            adjusted_freqs = (
                self.n[term_ids] - 1,
                self.n_toxic[term_ids] - held_out_labels,
            )
            weights = _compute_term_weights(
                *adjusted_freqs, n_docs - 1, n_toxic - held_out_labels
            )
        vectors = SparseLists(
            terms.lengths, term_ids, _l2_normalize(terms.weights, weights, text_indices)
        )
        return self.index.nearest(vectors, self.model.neighbours, held_out_rows)

    def tallies(self, rows: np.ndarray, cosines: np.ndarray) -> list[np.ndarray]:
        """Return the weighted clean and toxic vote totals for each text."""
        votes = 1 / (1 - cosines + _SMOOTHING) - 1 / (1 + _SMOOTHING)
        labels = np.append(self.model.toxic, 0).take(rows, mode="clip")
        return [(votes * (labels == label)).sum(axis=1) for label in (0, 1)]


def _calibration_inputs(vote_totals: list[np.ndarray]) -> np.ndarray:
    log_votes = np.log(np.column_stack(vote_totals) + _PRIOR_WEIGHT)
    return np.column_stack([log_votes, np.ones(len(log_votes))])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, toxic_rate: float
) -> tuple[float, ...]:
    """Fit a logistic regression on the vote features, regularised towards `_DEFAULT_CALIBRATION`.

    The toxic class is reweighted to `toxic_rate` of the total weight, whatever its sample size.
    """
    class_priors = np.array([1 - toxic_rate, toxic_rate])
    weights = len(labels) * class_priors[labels] / np.bincount(labels)[labels]
    coefs = np.zeros(len(_DEFAULT_CALIBRATION))
    for _ in range(50):
        p = _logistic(features @ coefs)
        hessian = features.T @ (features * (weights * p * (1 - p))[:, None]) + np.eye(
            len(coefs)
        )
        gradient = features.T @ (weights * (p - labels)) + coefs - _DEFAULT_CALIBRATION
        coefs -= np.linalg.solve(hessian, gradient)
    return tuple(coefs.tolist())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return a stratified hash sample of distinct labelled texts, and the overall toxic rate."""
    valid_labels = labels.where("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = write_counted(
        summarise(valid_labels, ["doc_id"], toxic="bool_or(boolean(toxic))"), "toxic"
    )
    n_toxic = min(
        labelled.n_flagged,
        max(max_examples // 2, max_examples - labelled.n_rows + labelled.n_flagged),
    )
    strata = (("toxic", n_toxic), ("NOT toxic", max_examples - n_toxic))
    sampled = DataFrame.union(
        *(
            sample_by_hash(labelled.rows.where(condition), n, "doc_id")
            for condition, n in strata
        )
    )
    texts = materialize(
        docs.select("doc_id", sanitize_text()).join(F.broadcast(sampled), "doc_id")
    )
    deduplicated = summarise(
        texts, ["text"], doc_id="min(doc_id)", toxic="bigint(bool_or(toxic))"
    )
    examples = materialize(deduplicated.withColumn("lot", F.xxhash64("text")))
    return examples, labelled.n_flagged / max(labelled.n_rows, 1)


def _iter_indexed_examples(
    batches: Iterator[pa.RecordBatch], text_hashes: pa.Array
) -> Iterator[tuple]:
    """Yield batches of example texts with their row indices in the model."""
    for block in iter_text_blocks(batches, 2 * MIB):
        yield block["text"].combine_chunks(), pc.index_in(
            block["lot"], text_hashes
        ).to_numpy()


def _build_inverted_index(
    examples: DataFrame, text_hashes: pa.Array, max_bytes: int
) -> list[np.ndarray]:
    """Build the model's `terms`, `lengths`, `rows` and `counts`, checking size before collecting."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rows in _iter_indexed_examples(batches, text_hashes):
            terms = _count_terms(texts)
            packed = rows[terms.owners].astype(np.int64) << 32 | terms.weights
            yield pa.record_batch({"term": terms.numbers, "posting": packed})

    postings = write_counted(
        repartition_if_small(examples).mapInArrow(
            emit_postings, "term BIGINT, posting BIGINT"
        )
    )
    if postings.n_rows * _POSTING_BYTES > max_bytes:
        raise ValueError(
            f"An index of {postings.n_rows} postings may not fit into {max_bytes} bytes;"
            " lower max_examples or raise max_index_bytes"
        )
    index = summarise(
        postings.rows, ["term"], postings="sort_array(collect_list(posting))"
    )
    index = index.toArrow().sort_by("term")
    counts, rows = (
        pc.list_flatten(index["postings"]).to_numpy().view("<i4").reshape(-1, 2).T
    )
    return [index["term"].to_numpy(), get_list_lengths(index["postings"]), rows, counts]


def _fit_calibration(
    model: ToxicityModel, examples: DataFrame, text_hashes: pa.Array, toxic_rate: float
) -> tuple[float, ...]:
    """Fit the calibration coefficients on the examples' leave-one-out votes."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(tuple(model))

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NearestNeighbourIndex(ToxicityModel(*broadcast_model.value))
        for texts, rows in _iter_indexed_examples(batches, text_hashes):
            vote_totals = index.tallies(*index.nearest(texts, rows))
            yield pa.record_batch([rows, *vote_totals], ["row", "clean", "toxic"])

    votes = repartition_if_small(examples).mapInArrow(
        leave_one_out, "row INT, clean DOUBLE, toxic DOUBLE"
    )
    _, *vote_totals = map(np.asarray, votes.toArrow().sort_by("row").columns)
    broadcast_model.destroy()
    return _fit_platt_scaling(_calibration_inputs(vote_totals), model.toxic, toxic_rate)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on at most `settings.max_examples` labelled documents, balanced if possible.

    `labels` has `doc_id` and `toxic` columns. Null labels, null ids and labels with no matching
    document are ignored. Identical texts are deduplicated into one example, which is toxic if any
    of their labels is. Texts are never truncated. Empty inputs produce a model with no examples.
    """
    with scratch_scope(docs.sparkSession):
        labels = labels.select("doc_id", "toxic")
        examples, toxic_rate = _sample_examples(docs, labels, settings.max_examples)
        metadata = examples.select("doc_id", "toxic", "lot").toArrow()
        metadata = metadata.sort_by(
            [(name, "ascending") for name in metadata.column_names]
        )
        text_hashes = metadata["lot"].combine_chunks()
        ids_and_labels = map(np.asarray, metadata.columns[:2])
        inverted_index = _build_inverted_index(
            examples, text_hashes, settings.max_index_bytes
        )
        model = ToxicityModel(*ids_and_labels, *inverted_index, settings.neighbours)
        return model._replace(
            calibration=_fit_calibration(model, examples, text_hashes, toxic_rate)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Add `score`, the calibrated probability that a text is toxic, and the supporting `evidence`.

    The `evidence` column lists up to `evidence` nearest examples with their labels and cosine
    similarities, breaking ties by ascending `doc_id`. A text that shares no term with any example,
    such as a null or empty one, gets no evidence and the zero-vote baseline score (0.27 for a model
    with no examples). Long texts are not truncated. Each row is scored on its text alone, and empty
    input produces empty output. Existing `score` and `evidence` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_scorer() -> Annotator:
        local_model = ToxicityModel(*broadcast_model.value)
        index = NearestNeighbourIndex(local_model)

        def score_batch(texts: pa.Array) -> dict:
            rows, cosines = index.nearest(texts)
            log_odds = (
                _calibration_inputs(index.tallies(rows, cosines))
                @ local_model.calibration
            )
            is_evidence = (cosines > 0) & (np.arange(rows.shape[1]) < evidence)
            fields = [
                local_model.doc_ids[rows[is_evidence]],
                local_model.toxic[rows[is_evidence]],
                cosines[is_evidence],
            ]
            neighbours = pa.StructArray.from_arrays(
                fields, ["doc_id", "toxic", "cosine"]
            )
            return {
                "score": _logistic(log_odds),
                "evidence": build_list_array(neighbours, is_evidence.sum(axis=1)),
            }

        return score_batch

    neighbour_type = "STRUCT<doc_id: BIGINT, toxic: INT, cosine: DOUBLE>"
    return annotate(
        repartition_if_small(docs),
        make_scorer,
        f"score DOUBLE, evidence ARRAY<{neighbour_type}>",
    )
