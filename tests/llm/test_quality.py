"""Test text counts against SQL, distances against known values, and verdicts against labels."""

import math
import re
from collections import Counter
from statistics import median

import numpy as np
import pytest

from driftwing.llm import queries, sql
from driftwing.llm.quality import (
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
)
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    shared_table,
)
from tests.support import assert_same_table, data_dir, run_sql


def test_text_counts_match_reference_sql(spark, corpus):
    expected = run_sql(sql.TEXT_COUNTS, corpus)
    actual = queries.quality_verdicts(spark, corpus).select(expected.column_names)
    assert_same_table(actual.toArrow(), expected)


def test_jensen_shannon_matches_known_distances():
    counts = np.array([[7, 0], [0, 3], [5, 5], [0, 0]])
    assert jensen_shannon(counts, np.array([1.0, 0])) == pytest.approx(
        [0, 1, 0.557923, 0], abs=1e-6
    )


def reference_class_counts(text: str) -> list[int]:
    patterns = ("[a-z]", "[A-Z]", "[0-9]", " ", "[.,]", "[!?]", "[#+]", r"\x00")
    return [len(re.findall(pattern, text)) for pattern in patterns]


def reference_comparison(
    counts: list, reference: list, max_distance: float, min_count: int
) -> tuple[float, bool]:
    pairs = [(a / sum(counts), b / sum(reference)) for a, b in zip(counts, reference)]
    divergence = sum(
        x * math.log2(2 * x / sum(pair)) / 2 for pair in pairs for x in pair if x
    )
    noise = (len(counts) - 1) / (4 * math.log(2) * sum(counts))
    return (
        math.sqrt(divergence),
        sum(counts) >= min_count and divergence > max_distance**2 + noise,
    )


def test_distances_and_verdicts_match_reference(spark):
    def count_words(*texts: str) -> Counter:
        return Counter(re.findall("[a-z0-9]+", " ".join(texts).lower()))

    def compare_to_language(text: str, lang: str) -> tuple:
        lang_texts = [doc for _, doc, doc_lang in rows if doc_lang == lang]
        per_mille = (
            [math.ceil(1000 * n / len(doc)) for n in reference_class_counts(doc)]
            for doc in lang_texts
        )
        by_class = reference_comparison(
            reference_class_counts(text), [*map(median, zip(*per_mille))], 0.18, 40
        )
        word_counts = count_words(text), count_words(*lang_texts)
        top_words = sorted(
            word_counts[1], key=lambda word: (-word_counts[1][word], word)
        )[:16]
        counts = (
            [*(x[w] for w in top_words), x.total() - sum(x[w] for w in top_words)]
            for x in word_counts
        )
        by_word = reference_comparison(*counts, 0.22, 25)
        return (
            by_class[0] + by_word[0],
            lang,
            by_class[0],
            by_word[0],
            by_class[1] or by_word[1],
        )

    # Languages "bb" and "cc" have identical texts to force a tie.
    syllables = {"aa": "ba ke li mo", "bb": "zu ra fi", "cc": "zu ra fi"}
    rows = [
        (n, random_text(n, 10 + 30 * n, pool) + " Yes, 42 #+!" * (n % 3) ** 5, lang)
        for lang, pool in syllables.items()
        for n in range(12)
    ]
    docs = make_documents(spark, rows)
    verdicts = evaluate_quality(docs, fit_language_profiles(docs)).collect()
    for row in verdicts:
        _, lang, *distances, divergent = min(
            compare_to_language(row.text, lang) for lang in syllables
        )
        assert (row.reference, row.kept) == (lang, not (divergent or row.base_failed))
        assert [row.char_distance, row.word_distance] == pytest.approx(distances)
    assert {row.divergent for row in verdicts} == {True, False}


def test_verdicts_agree_with_labels(spark):
    verdicts = queries.quality_verdicts(spark, data_dir("sf0.01")).toPandas()
    with_labels = verdicts[~verdicts.base_failed].merge(
        shared_table("labels").to_pandas()
    )
    assert not verdicts.kept[verdicts.base_failed].any()
    assert with_labels.kept[with_labels.quality == 1].mean() > 0.98
    assert with_labels.kept[with_labels.quality == 0].mean() < 0.15


def test_each_histogram_rejects_independently_unless_below_min_count(spark):
    training = [(n, random_text(n, 300), "aa") for n in range(20)] + [
        (1, None, "bb"),
        (2, "x", None),
    ]
    profiles = fit_language_profiles(make_documents(spark, training, "n", "kind"))
    keywords = [word for word in random_text(1, 900).split() if len(word) > 4]
    texts = [
        random_text(50, 300),
        random_text(50, 300).upper(),
        " ".join(keywords),
        " ".join(keywords[:20]),
    ]
    verdicts = evaluate_quality(
        make_documents(spark, list(enumerate(texts)), "kept", "n_words"), profiles
    )
    assert [profile.lang for profile in profiles] == ["aa"]
    assert [kept for _, kept in collect_sorted_rows(verdicts, "doc_id", "kept")] == [
        True,
        False,
        False,
        True,
    ]
    assert (
        evaluate_quality(make_documents(spark, edge_case_rows()), profiles)
        .where("kept")
        .count()
        >= 1
    )


def test_only_base_checks_apply_without_language_profiles(spark):
    docs = make_documents(spark, edge_case_rows())
    verdicts = evaluate_quality(docs, fit_language_profiles(docs)).collect()
    assert len(verdicts) == len(edge_case_rows())
    assert all(
        row.reference is None and row.kept != row.base_failed for row in verdicts
    )
