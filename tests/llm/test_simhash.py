"""Test SimHash fingerprints, the grid join and connected components against brute force."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftwing.llm import queries, simhash
from driftwing.llm.components import connected_components
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)

# Reference SimHash implementation in SQL, using Spark's built-in XXH64 and no batching.
_WORDS_SQL = r"""regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x20\\x09-\\x0D]+', 0)"""
_HASHES_SQL = """if(size(words) = 0, array(), transform(sequence(1, greatest(size(words) - 2, 1)),
    at -> xxhash64(array_join(slice(words, at, 3), ' '))))"""
_MAJORITY_BITS_SQL = """aggregate(sequence(0, 63), 0L, (bits, at) -> bits | if(
    2 * size(filter(hashes, h -> getbit(h, at) = 1)) > size(hashes), shiftleft(1L, at), 0L))"""


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def least_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_fingerprints_match_reference_sql(spark):
    fingerprinted = simhash.add_fingerprints(
        make_documents(spark, edge_case_rows(), "fingerprint")
    )
    for name, expression in (
        ("words", _WORDS_SQL),
        ("hashes", _HASHES_SQL),
        ("expected", _MAJORITY_BITS_SQL),
    ):
        fingerprinted = fingerprinted.withColumn(
            name, F.explode(F.array(F.expr(expression)))
        )
    rows = collect_sorted_rows(fingerprinted, "fingerprint", "expected")
    assert len(rows) == len(edge_case_rows()) and all(
        actual == expected for actual, expected in rows
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 1), (2, 2), (2, 32), (3, 8)]
)
def test_grid_join_finds_exactly_the_pairs_within_max_distance(
    spark, max_distance, segment_bits
):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))):
        flippable_bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 4)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, n % 5))
            for n in range(25)
        }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint BIGINT")
    actual = simhash.find_close_pairs(df, max_distance, segment_bits).distinct()
    expected = (
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert collect_sorted_rows(actual, "a", "b") == in_order(expected)


def test_connected_components_handles_chain_star_and_degenerate_edges(strained):
    chain = random.Random(2).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 600),
    ] * 2
    pairs = strained.createDataFrame(
        [*edges, (900, 900), (None, 901)], "a BIGINT, b BIGINT"
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(connected_components(pairs), "node", "root") == in_order(
        expected.items()
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    fingerprints = {
        row["doc_id"]: simhash.fingerprint((row["text"] or "").encode(), 3)
        for row in docs
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = least_reachable(fingerprints, edges)
    assert collect_sorted_rows(
        queries.simhash_groups(spark, corpus), "doc_id", "fingerprint", "component_id"
    ) == (
        in_order(
            (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", roots[doc_id])
            for doc_id in fingerprints
        )
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(3, 3000)
    variants = (f"{text} {random_text(seed, seed)}" for seed in range(200))
    base_hash = simhash.fingerprint(text.encode(), 3)
    near_duplicate = next(
        x
        for x in variants
        if hamming_distance(simhash.fingerprint(x.encode(), 3), base_hash) == 2
    )
    expected = [
        (2, near_duplicate),
        (5, None),
        (7, "repeated row"),
        (7, "same id, other text"),
        (None, "no id"),
    ]
    rows = [
        *expected,
        (3, text),
        (None, text.upper()),
        (6, ""),
        (7, "repeated row"),
        (None, "no id"),
    ]
    docs = make_documents(spark, rows, "fingerprint", "root", "row", "component_id")
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text", "root") == in_order(
        (*row, "own") for row in expected
    )


@pytest.mark.parametrize(
    ("session", "keys"), [("spark", []), ("strained", ["row_no"] * 2)]
)
def test_texts_are_shuffled_at_most_once_and_never_by_group(request, session, keys):
    duplicates = [(doc_id, "one text in many rows") for doc_id in range(10, 400)]
    docs = make_documents(
        request.getfixturevalue(session), [(1, random_text(1, 50)), *duplicates]
    )
    result = simhash.drop_near_duplicates(docs)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == keys
    assert collect_sorted_rows(result, "doc_id") == [(1,), (10,)]
