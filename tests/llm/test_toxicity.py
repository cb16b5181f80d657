"""Test the index and k-NN search against dense dot products, and scores against held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from driftwing.llm import queries, toxicity
from driftwing.llm.block_max import BLOCK_ROWS, BlockMaxIndex, SparseLists
from driftwing.llm.corpus import in_fold
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    shared_table,
)
from tests.support import data_dir


def to_sparse_lists(dense: np.ndarray) -> SparseLists:
    return SparseLists(
        np.count_nonzero(dense, axis=1), np.nonzero(dense)[1], dense[dense > 0]
    )


@pytest.mark.parametrize("levels", [2, 1000])
def test_index_neighbours_match_dense_dot_product(levels):
    rng = np.random.default_rng(levels)
    nonzero_mask = rng.random((3000, 30)) < np.geomspace(0.001, 0.5, 30)
    dense = rng.integers(1, levels, (3000, 30)) * nonzero_mask
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(to_sparse_lists(dense.T), len(dense))
    for query, rows, similarities in zip(
        dense[::10], *index.nearest(to_sparse_lists(dense[::10]), 7)
    ):
        products = (dense @ query).round(9)
        expected = [
            row for row in np.argsort(-products, kind="stable")[:7] if products[row]
        ]
        assert rows[similarities > 0].tolist() == expected
        assert similarities[similarities > 0] == pytest.approx(products[expected])
    assert index.n_opened < index.n_matching


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = BlockMaxIndex(
        to_sparse_lists(1 / (1 + np.arange(100 * BLOCK_ROWS))[None]), 100 * BLOCK_ROWS
    )
    # Inflate weights without updating the block maxima, so they would rank first if ever read.
    for block in index.blocks:
        block.weights[block.weights < 1 / (20 * BLOCK_ROWS)] = 9
    assert index.nearest(to_sparse_lists(np.ones((1, 1))), 3)[0].tolist() == [[0, 1, 2]]
    assert index.n_opened < 0.05 * index.n_matching


def reference_term_counts(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        words + [f"{word[:n]}-" for word in words for n in (4, 6) if len(word) > n]
    )


def reference_vectors(texts: list[str], examples: list[tuple[str, int]]) -> list[dict]:
    class_counts = Counter(label for _, label in examples)
    doc_freqs = Counter(
        (term, label)
        for text, label in examples
        for term in reference_term_counts(text)
    )

    def compute_weight(term: str) -> float:
        n = doc_freqs[term, 0] + doc_freqs[term, 1]
        total = len(examples)
        contingency = [
            (doc_freqs[term, x], n * class_counts[x] / total) for x in class_counts
        ]
        contingency += [
            (
                class_counts[x] - doc_freqs[term, x],
                (total - n) * class_counts[x] / total,
            )
            for x in class_counts
        ]
        g_statistic = 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in contingency
            if observed
        )
        toxic_excess = max(
            doc_freqs[term, 1] / (n + 1) - class_counts[1] / total, 0
        ) / (class_counts[0] / total)
        boost = 1 + g_statistic * (toxic_excess**2 + 128 * toxic_excess**16)
        return (math.log((1 + total) / (1 + n)) + 1) * math.sqrt(boost)

    raw = [
        {
            x: (1 + math.log(n)) * compute_weight(x)
            for x, n in reference_term_counts(t).items()
        }
        for t in texts
    ]
    norms = (math.hypot(*vector.values()) for vector in raw)
    return [{x: value / norm for x, value in v.items()} for v, norm in zip(raw, norms)]


def test_neighbours_and_scores_match_brute_force(spark):
    docs, labels = (
        shared_table(name, "sf0.001").to_pandas() for name in ("documents", "labels")
    )
    examples = docs.merge(labels).groupby("text").agg({"doc_id": "min", "toxic": "max"})
    vectors = reference_vectors([*docs.text], list(examples.toxic.items()))
    by_text = dict(zip(docs.text, vectors))
    docs_df = make_documents(spark, [*zip(docs.doc_id, docs.text)])
    model = toxicity.fit_toxicity(docs_df, spark.createDataFrame(labels))
    for row in toxicity.score_toxicity(docs_df, model, evidence=15).collect():
        query_vector = by_text[row.text]
        cosines = (
            sum(query_vector.get(x, 0) * y for x, y in by_text[t].items())
            for t in examples.index
        )
        candidates = zip(
            examples.doc_id, examples.toxic, (round(cosine, 9) for cosine in cosines)
        )
        neighbours = sorted(
            (x for x in candidates if x[2]), key=lambda x: (-x[2], x[0])
        )[:15]
        assert np.array(row.evidence) == pytest.approx(np.array(neighbours), abs=2e-9)
        votes = [
            sum(1 / (1.01 - c) - 1 / 1.01 for _, y, c in neighbours if y == x)
            for x in (0, 1)
        ]
        log_odds = np.dot([*np.log(np.add(votes, 0.5)), 1], model.calibration)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-6)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    scores = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).drop("evidence").toPandas()
    )
    held_out = scores[scores.held_out].merge(
        shared_table("labels", "sf0.1").to_pandas()
    )
    assert len(scores) == len(shared_table("documents", "sf0.1"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_detects_toxicity_in_low_resource_languages_and_near_duplicates(spark, scale):
    docs = shared_table("documents", scale).to_pandas()
    labels = shared_table("labels", scale)
    rows = list(zip(docs.doc_id, docs.text))
    near_duplicates = [(-1 - doc_id, f"{text} the end") for doc_id, text in rows]
    scored = queries.with_toxicity(
        make_documents(spark, rows + near_duplicates), spark.createDataFrame(labels)
    )
    scored = scored.selectExpr(
        "greatest(doc_id, -1 - doc_id) AS doc_id", "score >= 0.5 AS caught"
    )
    scored = scored.withColumn("held_out", in_fold(queries.CLASSIFIER_FOLD)).toPandas()
    with_labels = scored.merge(labels.to_pandas()).merge(docs)
    toxic = with_labels[with_labels.toxic == 1]
    assert toxic.caught[~toxic.held_out].all()
    assert toxic.caught[toxic.lang != "en"].mean() > 0.85
    assert not with_labels.caught[with_labels.toxic == 0].any()


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels for 60 texts; every third has the synthetic insult "snarg" plus a suffix."""
    rows = [
        (n, random_text(n, 40) + f" snarg{'aeiou'[n % 5]}" * (n % 3 == 0))
        for n in range(100, 160)
    ]
    labels = [(n, int(n % 3 == 0)) for n, _ in rows] + [
        (102, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    return make_documents(spark, rows * 2), spark.createDataFrame(
        labels, "doc_id BIGINT, toxic INT"
    )


def test_flags_unseen_insult_suffix_with_evidence_but_not_edge_case_rows(
    spark, labelled
):
    model = toxicity.fit_toxicity(*labelled)
    trailing_insult_row = (50, random_text(1, 50_000) + " SNARGLY!")
    docs = make_documents(
        spark, [*edge_case_rows(), trailing_insult_row], "score", "evidence"
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(model.doc_ids) == 60 and len(scored) == len(edge_case_rows()) + 1
    [flagged] = [row for row in scored if row.score >= 0.5]
    assert flagged.doc_id == 50
    assert [
        (neighbour.doc_id % 3, neighbour.toxic) for neighbour in flagged.evidence
    ] == [(0, 1)] * 3


def test_single_toxic_example_is_learned_alongside_common_insult(spark, labelled):
    # The insult "vrelk" is synthetic test data.
    rare_toxic_text = f"{random_text(7, 40)} vrelk"
    docs = labelled[0].union(make_documents(spark, [(7, rare_toxic_text), (8, None)]))
    labels = labelled[1].union(
        spark.createDataFrame([(7, 1), (8, 0)], labelled[1].schema)
    )
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(
        make_documents(spark, [*edge_case_rows(), (50, rare_toxic_text.upper())]), model
    )
    [flagged] = scored.where("score >= 0.5").collect()
    assert flagged.doc_id == 50 and tuple(flagged.evidence[0]) == (
        7,
        1,
        pytest.approx(1),
    )


def test_model_enforces_example_and_size_limits(labelled):
    model = toxicity.fit_toxicity(*labelled, toxicity.ToxicitySettings(max_examples=30))
    assert (len(model.doc_ids), model.toxic.sum()) == (30, 15)
    model_bytes = sum(
        array.nbytes for array in (model.terms, model.lengths, model.rows, model.counts)
    )
    with pytest.raises(ValueError, match="lower max_examples"):
        toxicity.fit_toxicity(
            *labelled, toxicity.ToxicitySettings(15, 30, model_bytes - 1)
        )


def test_held_out_labels_are_excluded_from_training(spark, labelled):
    docs, labels = labelled
    held_out = labels.where("crc32(string(doc_id)) % 5 = 0")
    [(score,)] = set(
        collect_sorted_rows(queries.with_toxicity(docs, held_out), "score")
    )
    assert score == pytest.approx(0.27, abs=0.01)
