"""Test lookup table balance and stability, shard assignment, and shard output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_digest, xxh64_intdigest

from driftwing.llm import queries
from driftwing.llm.sharding import TABLE_SIZE, assign_shards, build_lookup_table
from tests.llm.texts import make_documents, edge_case_rows
from tests.support import executed_plan


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    slot_counts = Counter(build_lookup_table(range(100))).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1
    assert build_lookup_table([5, 2, 9, 2], 101) == build_lookup_table([2, 5, 9], 101)


@pytest.mark.parametrize(
    ("shards", "size"), [([4], 2), ([0, 3, 9], 11), (range(64), 1009)]
)
def test_lookup_table_matches_reference(shards, size):
    def build_preference_list(shard: int) -> list[int]:
        offset, step = (xxh64_intdigest(b"%d" % shard, seed) for seed in (1, 2))
        return [(offset + i * (step % (size - 1) + 1)) % size for i in range(size)]

    preferences = {shard: build_preference_list(shard) for shard in shards}
    shard_by_slot = {}
    for i in range(size):
        shard = shards[i % len(shards)]
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    assert build_lookup_table(shards, size) == [
        shard_by_slot[slot] for slot in range(size)
    ]


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 100), ([1], 1), ([], 7), (range(8), 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shards_edge_case_rows_by_key_without_shuffle(strained):
    assigned = assign_shards(
        make_documents(strained, edge_case_rows(), "slot", "shard"),
        range(5),
        table_size=101,
    )
    rows = assigned.collect()
    shard_by_slot = build_lookup_table(range(5), 101)
    assert len(rows) == len(edge_case_rows()) and all(
        row.shard == shard_by_slot[row.slot] for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert "hashpartitioning" not in executed_plan(assigned)


def test_writes_each_document_unchanged_to_assigned_shard(spark, corpus, tmp_path):
    assigned = queries.shard_placement(spark, corpus, out_dir=str(tmp_path))
    shard_by_slot = build_lookup_table(range(64))
    for row in assigned.collect():
        id_hash = int.from_bytes(xxh64_digest(b"%d" % row.doc_id, 42), signed=True)
        assert row.shard == shard_by_slot[id_hash % TABLE_SIZE]
    written = (
        pq.read_table(tmp_path / "shards")
        .drop_columns(["slot", "shard"])
        .sort_by("doc_id")
    )
    assert (
        written.to_pylist() == pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    )
