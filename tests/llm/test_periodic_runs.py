"""Test maximal pairs and periodic runs against brute-force reference implementations."""

from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwing.llm import queries
from driftwing.llm.maximal_pairs import find_maximal_pairs
from driftwing.llm.periodic_runs import (
    RunSettings,
    collapse_runs,
    find_runs,
    compute_run_columns,
)
from tests.llm.plain_runs import (
    reference_collapse_runs,
    reference_report,
    reference_runs,
    split_words,
)
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)

# Generates nested repeated phrases over a small vocabulary.
NESTED_REPEATS = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda inner: st.builds(
        lambda x, n, y: (x * n + y)[:300], inner, st.integers(1, 9), inner
    ),
    max_leaves=8,
)


def assert_matches_reference(texts: list[list[str]], run_settings: RunSettings) -> None:
    actual = compute_run_columns(
        pa.array([" ".join(words) for words in texts]), run_settings
    )
    for words, runs, collapsed in zip(
        texts, actual["runs"].to_pylist(), actual["collapsed"]
    ):
        expected = reference_runs(
            words, run_settings.min_words, run_settings.min_repeats
        )
        assert [tuple(run.values()) for run in runs] == expected
        assert collapsed.as_py() == reference_collapse_runs(words, expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5), st.integers(0, 40))
def test_finds_each_maximal_pair_within_max_distance_once(
    sequence, min_length, max_distance
):
    symbols = [*sequence, 0]
    expected = [
        (i, j - i, length)
        for i, j in combinations(range(len(symbols)), 2)
        if (length := len(commonprefix([symbols[i:], symbols[j:]]))) >= min_length
        and symbols[i - 1] != symbols[j - 1]
        and j - i <= max_distance
    ]
    assert (
        sorted(
            find_maximal_pairs(np.array(symbols), min_length, lambda _: max_distance)
        )
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=4),
    st.integers(1, 30),
    st.sampled_from([2, 2.5, 3]),
)
def test_nested_and_overlapping_runs_match_reference(texts, min_words, min_repeats):
    assert_matches_reference(texts, RunSettings(min_words, min_repeats))


def test_fibonacci_word_runs_match_reference():
    shorter, longer = ["b"], ["a"]
    while len(longer) < 4000:
        shorter, longer = longer, longer + shorter
    assert_matches_reference([longer, longer], RunSettings())


def test_thresholds_are_inclusive_and_runs_do_not_span_documents():
    phrase = list("abcdefghi")
    texts = [["a"] * 23, ["a"] * 24, (phrase * 3)[:-1], phrase * 3, phrase[:8] * 3]
    actual = compute_run_columns(pa.array([" ".join(words) for words in texts]))["runs"]
    assert [len(runs) for runs in actual] == [0, 1, 0, 1, 1]


def test_scales_to_long_single_word_run_and_many_nonadjacent_repeats():
    phrase = random_text(3, 17)
    texts = ["on " * 200_000, " ".join(f"{n} {phrase}" for n in range(30_000))]
    actual = compute_run_columns(pa.array(texts))
    assert actual["runs"].to_pylist() == [
        [{"start": 0, "length": 200_000, "period": 1}],
        [],
    ]
    assert actual["collapsed"].to_pylist() == ["on", texts[1]]


def test_corpus_report_matches_reference(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    actual = queries.periodic_run_report(spark, corpus)
    expected = (
        reference_report(doc["doc_id"], split_words(doc["text"])) for doc in docs
    )
    assert collect_sorted_rows(actual, *actual.columns) == in_order(expected)


def test_reports_first_run_when_strongest_runs_tie(spark):
    text = f"{'a b ' * 13} stop {'c d e ' * 13} stop {'f ' * 12} stop {'g h ' * 12}"
    actual = queries.report_runs(make_documents(spark, [(1, text)]))
    assert collect_sorted_rows(actual, *actual.columns) == [
        reference_report(1, split_words(text))
    ]
    assert collect_sorted_rows(actual, "n_runs", "start", "exponent_milli") == [
        (3, 0, 13_000)
    ]


def test_collapses_trailing_run_and_preserves_edge_case_rows_without_runs(spark):
    prefix = random_text(9, 70_000)
    docs = make_documents(
        spark, [*edge_case_rows(), (50, prefix + "\nBuy  now!" * 12)], "runs", "row"
    )
    collapsed = collapse_runs(docs)
    assert collapsed.dtypes == docs.dtypes
    expected = [
        (doc_id, "a b c d e" if text == "a b c d e " * 7 else text)
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_rows(collapsed, "doc_id", "text") == in_order(
        [*expected, (50, f"{prefix} Buy now!")]
    )
    periodic = find_runs(docs).where("size(runs) > 0")
    assert collect_sorted_rows(periodic, "strongest.*") == [(0, 35, 5), (70_000, 24, 2)]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunSettings(min_repeats=1.5)
