"""Test importance resampling against a Python reference, and the parallel sort against `sorted`."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from driftwing.llm import queries, resampling
from driftwing.llm.regular_sampling import compute_exact_ranks, sort_key
from driftwing.llm.resampling import ResamplingSettings
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    shared_table,
    write_corpus,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_resample(
    docs: list[tuple], target: list[str], settings=ResamplingSettings()
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        sizes = range(1, settings.longest_run + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % settings.buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    n_source = source_counts.total() + settings.buckets
    n_target = target_counts.total() + settings.buckets
    ratios = {
        x: (target_counts[x] + 1) * n_source / ((source_counts[x] + 1) * n_target)
        for x in source_counts
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        )
        salted_id = (
            f"{settings.seed}" if doc_id is None else f"{settings.seed}:{doc_id}"
        )
        id_hash = int(hashlib.sha256(salted_id.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(hash_ngrams(text)), weight, score, None])
        eligible += [rows[-1]] * (len(tokenize(text)) >= settings.min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible[: int(settings.percent * len(eligible) // 100)], 1
    ):
        row[4] = rank
    return in_order(map(tuple, rows))


def test_corpus_resampling_matches_reference(spark, corpus, tmp_path):
    docs = pq.read_table(f"{corpus}/documents.parquet")
    target = shared_table("benchmark")
    folder = write_corpus(tmp_path, documents=docs, benchmark=target)
    actual = queries.importance_draws(spark, folder)
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    assert actual.dtypes == [(name, "bigint") for name in COLUMNS]
    assert collect_sorted_rows(actual, *COLUMNS) == reference_resample(
        rows, target["text"].to_pylist()
    )


@pytest.mark.parametrize("target", [[random_text(1, 300), None, "A b, c"], []])
def test_resampling_edge_case_rows_with_trigrams_matches_reference(strained, target):
    settings = ResamplingSettings(
        longest_run=3, buckets=97, min_words=0, percent=87.5, seed=5
    )
    rows = edge_case_rows() + [(7, "Same row")] * 3
    docs = make_documents(strained, rows, "n_words", "weight", "score", "rank", "key")
    log_ratios = resampling.fit_log_ratios(
        docs, make_documents(strained, list(enumerate(target))), settings
    )
    ranked = resampling.rank_samples(
        resampling.add_importance_weights(docs, log_ratios, settings), settings
    )
    assert collect_sorted_rows(ranked, *COLUMNS) == reference_resample(
        rows, target, settings
    )
    assert set(collect_sorted_rows(ranked, "key")) == {("own",)}


def test_breaks_score_ties_by_ascending_id_with_nulls_last(spark):
    settings = ResamplingSettings(min_words=0, percent=100)
    ids = spark.sql(
        "SELECT explode(array(5L, NULL, -2L, 3L)) doc_id, 0L n_words, 0L weight"
    )
    tied = resampling.rank_samples(ids, settings).selectExpr(
        "doc_id", "n_words", "-score AS weight"
    )
    ranked = collect_sorted_rows(
        resampling.rank_samples(tied, settings), "rank", "doc_id", "score"
    )
    assert ranked == [(1, -2, 0), (2, 3, 0), (3, 5, 0), (4, None, 0)]


def test_samples_documents_similar_to_target(spark):
    rows = [
        (n, random_text(n, 60, "zo gi pa" if n % 10 == 0 else "ba ke li"))
        for n in range(200)
    ]
    target = make_documents(spark, [(0, random_text(-1, 2000, "zo gi pa"))])
    sampled = resampling.resample(make_documents(spark, rows), target)
    assert collect_sorted_rows(sampled, "doc_id", "text") == in_order(rows[::10])


@pytest.mark.parametrize("collected_samples", [20, 10**6])
def test_ranks_are_exact_and_segments_balanced_with_skewed_scores(
    strained, collected_samples
):
    rng = random.Random(4)
    scores = [rng.choice((0, rng.randrange(-(2**63), 2**63), n)) for n in range(20_000)]
    df = strained.createDataFrame(list(enumerate(scores)), "id LONG, score LONG")
    keyed = df.selectExpr("id", f"{sort_key('score', 'id')} AS key")
    ranked = (
        compute_exact_ranks(keyed, 1000, collected_samples)
        .join(keyed, "key")
        .toPandas()
    )
    assert sorted(ranked["rank"]) == list(range(1, len(scores) + 1))
    assert list(ranked.sort_values("rank").id) == sorted(
        range(len(scores)), key=scores.__getitem__
    )
    assert ranked.segment.value_counts().max() <= 2 * 1000


@pytest.mark.parametrize(
    "wrong", [{"percent": 101}, {"buckets": 0}, {"longest_run": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ResamplingSettings(**wrong)
