"""Test pre-tokenization against the regex pattern and BPE token IDs against tiktoken."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwing.llm import bpe, queries, word_blocks
from driftwing.llm.pretokens import PATTERN, pretokens, get_tokenizer_path
from driftwing.llm.word_blocks import lookup_distinct_words, build_word_blocks
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    collect_sorted_rows,
)

EDGE_CASE_TEXT = st.text(" \n\t\r  'stdAé×1٣.,漢😀", max_size=30)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(get_tokenizer_path(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(max_size=9), min_size=1, max_size=4))
def test_pretokens_match_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert pretokens(sliced).to_pylist() == [
        regex.findall(PATTERN, text) for text in texts
    ]


def test_token_ids_and_digests_match_tiktoken(spark, corpus, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library(row["text"])
        hash_inputs = (",".join(map(str, ids)), row["text"] or "")
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    result = queries.bpe_round_trip(spark, corpus)
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    assert collect_sorted_rows(result, *result.columns) == in_order(
        map(build_expected_row, rows)
    )


def test_edge_case_rows_round_trip_with_small_blocks(
    strained, ranks, library, monkeypatch
):
    monkeypatch.setattr(word_blocks, "_SPLIT_BYTES", 20)
    docs = make_documents(strained, edge_case_rows(), "ids", "block", "counted")
    decoded = bpe.decode(bpe.encode(docs, ranks, block_bytes=40), ranks)
    assert collect_sorted_rows(decoded, "doc_id", "ids", "decoded") == in_order(
        (doc_id, library(text), (text or "").encode())
        for doc_id, text in edge_case_rows()
    )


def test_looks_up_each_distinct_word_once_without_shuffling_blocks(spark):
    lookup_count = spark.sparkContext.accumulator(0)

    def lookup(words: pa.Array, counts: pa.Array) -> pa.Array:
        lookup_count.add(len(words))
        return counts

    docs = spark.range(200).selectExpr(
        "id doc_id", "'the word ' || id % 7 text", "true counted"
    )
    result = lookup_distinct_words(
        build_word_blocks(docs, pretokens, block_bytes=500), lookup, "BIGINT"
    )
    assert len(result.collect()) > 8 and lookup_count.value == 9
    assert "Bucketed: true" in result._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.listTables()


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xff"]], [], None, [None], [-1], [len(ranks)]]
    encoded = spark.createDataFrame(list(enumerate(id_lists)), "n INT, ids ARRAY<INT>")
    decoded = [
        text
        for _, text in collect_sorted_rows(bpe.decode(encoded, ranks), "n", "decoded")
    ]
    assert decoded == [b"a\xff", b"", None, None, None, None]
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.decode(encoded, {b"a": 0})
