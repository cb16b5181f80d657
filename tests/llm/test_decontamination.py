"""Test spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from driftwing.llm import decontamination, queries
from driftwing.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    shared_table,
)
from tests.support import data_dir, recorded_plans


def make_benchmark(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, text STRING")


def min_substitutions(text: str, item: str) -> int:
    text_windows, item_windows = (
        sliding_window_view(np.array(x.split()), 13) for x in (text, item)
    )
    return int((text_windows[:, None] != item_windows[None]).sum(axis=2).min())


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_overlaps_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    items = [random_text(seed, 13 + seed) for seed in range(8)]
    texts = []
    for i in range(300):
        words = rng.choice(items).split()
        for pos in rng.sample(range(len(words)), i % 6):
            words[pos] = "other"
        texts.append(
            " ".join([random_text(i + 99, i % 4), *words, random_text(-i, i % 3)])
        )
    result = find_contamination(
        make_documents(spark, list(enumerate(texts))), make_benchmark(spark, items)
    )
    min_distances = [
        min(min_substitutions(text, item) for item in items) for text in texts
    ]
    assert {0, 1, 2, 3} <= set(min_distances)
    assert collect_sorted_rows(
        result, "doc_id", "contaminated", "substitutions"
    ) == in_order(
        (doc_id, n <= 2, n if n <= 2 else None)
        for doc_id, n in enumerate(min_distances)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_short_items_with_substitutions_at_any_position(request, session):
    spark = request.getfixturevalue(session)
    items, cases = [[f"w{n}x{i}" for i in range(n)] for n in range(2, 14)], []
    for item in items:
        max_substitutions = 0 if len(item) < 7 else 1 if len(item) < 13 else 2
        cases += [(item[1:], None), (item[:-1], None)]
        for n in range(max_substitutions + 2):
            for positions in combinations(range(len(item)), n):
                words = [
                    "other" if i in positions else word for i, word in enumerate(item)
                ]
                cases += [
                    (x, n if n <= max_substitutions else None)
                    for x in (words, ["a", *words, "z"])
                ]
    docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    )
    benchmark = make_benchmark(spark, list(map(" ".join, items)))
    result = find_contamination(docs, benchmark, SpacedSeeds(min_overlap_words=2))
    assert collect_sorted_rows(
        result, "doc_id", "contaminated", "substitutions"
    ) == in_order((doc_id, n is not None, n) for doc_id, (_, n) in enumerate(cases))


def closest_overlap(text: list, item: list) -> tuple[int, int] | None:
    """Return (overlap length, minimum substitutions) by brute force, or None if nothing matches."""
    n = min(len(item), 13)
    if len(text) < n:
        return None
    text_windows, item_windows = (
        sliding_window_view(np.array(x), n) for x in (text, item)
    )
    min_distance = int((text_windows[:, None] != item_windows[None]).sum(axis=2).min())
    return (n, min_distance) if min_distance <= 2 * n // 13 else None


@pytest.mark.parametrize("session, shared, own", [("spark", 8, 6), ("strained", 5, 3)])
def test_phrase_shared_by_many_items_does_not_fan_out_candidates(
    request, monkeypatch, session, shared, own
):
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    phrase = [f"shared{i}" for i in range(shared)]
    items = [
        [*phrase, *(f"w{rng.randrange(30)}" for _ in range(own))] for _ in range(400)
    ]
    texts = [["a", *phrase, *["other"] * own]]
    for i in range(60):
        words = list(rng.choice(items))
        for pos in rng.sample(range(len(words)), i % 4):
            words[pos] = "other"
        texts.append(["a"] * (i % 3) + words + ["z"] * (i % 2))
    candidate_dfs = []

    def record_candidates(*args, original=decontamination._candidates):
        candidate_dfs.append(original(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_candidates", record_candidates)
    docs = make_documents(spark, list(enumerate(map(" ".join, texts))))
    result = find_contamination(docs, make_benchmark(spark, list(map(" ".join, items))))
    expected = []
    for doc_id, text in enumerate(texts):
        matches = {
            item_id: x[1]
            for item_id, item in enumerate(items)
            if (x := closest_overlap(text, item))
        }
        expected.append(
            (doc_id, min(matches, default=None), min(matches.values(), default=None))
        )
    assert {None, 0, 1} <= {min_distance for *_, min_distance in expected}
    assert collect_sorted_rows(
        result, "doc_id", "item_id", "substitutions"
    ) == in_order(expected)
    assert candidate_dfs[-1].where("doc_id = 0").count() == 0


def test_short_overlaps_are_reported_but_not_flagged_as_contaminated(spark):
    passage = random_text(1, 20)
    docs = make_documents(
        spark, [(1, "just one"), (2, "one of the few"), (3, f"of the {passage}")]
    )
    benchmark = make_benchmark(spark, [None, "?", "One", "Of the", passage])
    result = find_contamination(docs, benchmark)
    expected = [(1, False, 1, 2), (2, False, 2, 3), (3, True, 13, 4)]
    assert (
        collect_sorted_rows(
            result, "doc_id", "contaminated", "overlap_words", "item_id"
        )
        == expected
    )
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (1,),
        (2,),
    ]
    assert (
        drop_contaminated(docs, benchmark, SpacedSeeds(min_overlap_words=1)).count()
        == 0
    )


def test_detects_injected_passages_without_python_udfs(spark):
    with recorded_plans() as plans:
        flagged = (
            queries.benchmark_overlaps(spark, data_dir("sf0.01"))
            .where("contaminated")
            .collect()
        )
    items = shared_table("benchmark")["text"].to_pylist()
    texts = {
        row["doc_id"]: row["text"] for row in shared_table("documents").to_pylist()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected_ids
        and expected_ids <= {row.doc_id for row in flagged}
        and len(flagged) < 1.2 * len(expected_ids)
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(plans)
    )


def test_keeps_edge_case_rows_and_drops_contaminated_rows_regardless_of_id(spark):
    item = random_text(7, 30, "xa xe xi xo xu")
    short_item = "this item has just nine words in it all"
    contaminated = [
        (None, item.upper().replace(" ", ",\n")),
        (4, f"{random_text(1, 60_000)} {item}"),
        *[(77, f"well {short_item}!")] * 2,
        (78, short_item.replace("all", "too")),
    ]
    clean = [*edge_case_rows(), (79, short_item.replace("it all", "here too"))]
    docs = make_documents(
        spark, clean + contaminated, "seed", "n_hits", "text_hash", "item_id"
    )
    result = drop_contaminated(
        docs, make_benchmark(spark, [item, item, short_item, None, "", "one"])
    )
    assert result.dtypes == docs.dtypes and collect_sorted_rows(
        result, "doc_id", "text"
    ) == in_order(clean)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(
        clean + contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
