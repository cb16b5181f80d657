"""Test BPE merges against a naive implementation and tokenization against `tokenizers`."""

import hashlib
import sys
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftwing.llm import queries, word_bpe
from driftwing.llm.merge_queue import MergeRules
from driftwing.llm.pretokens import get_tokenizer_path
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    collect_sorted_rows,
)

TOKENIZER_FILE = get_tokenizer_path(queries.WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_FILE)
VOCABULARY = word_bpe.read_vocabulary(TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *"aZé'sStdİıΣςẞǅ٣½²ªµ×😀漢 \t\n\x85\xa0\x1c\x00̸́ ​Å<=>",
    *("'re", "'LL", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "하"),
]


@pytest.fixture(scope="module")
def encoder() -> word_bpe.Encoder:
    return word_bpe.Encoder(VOCABULARY)


def reference_round_trip(text: str | None) -> tuple[list[int], str]:
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 4)),
)
def test_merge_queue_matches_naive_implementation(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    expected = list(word)
    while candidates := [
        (ranks[x], i) for i, x in enumerate(pairwise(expected)) if x in ranks
    ]:
        _, i = min(candidates)
        expected[i : i + 2] = [merges[tuple(expected[i : i + 2])]]
    assert (
        MergeRules((*pair, merged) for pair, merged in merges.items()).apply(word)
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_edge_case_characters(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_round_trip(text)[0] for text in texts
    ]


def test_encode_matches_reference_across_unicode_scripts(monkeypatch):
    monkeypatch.setattr(word_bpe, "_REMEMBERED_BYTES", 50_000)
    encoder = word_bpe.Encoder(VOCABULARY)
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 101),
    ]
    for start in range(0, len(code_points), 1000):
        text = " ".join(
            f"A{chr(code)}b {chr(code)}" for code in code_points[start : start + 1000]
        )
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(text)[0]
        ]
    assert encoder.words.nbytes < 100_000


def test_corpus_digests_match_reference(spark, corpus):
    def compute_digests(doc: dict) -> tuple:
        ids, decoded = reference_round_trip(doc["text"])
        texts = (" ".join(map(str, ids)), decoded)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in texts),
        )

    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    result_df = queries.word_bpe_round_trip(spark, corpus)
    assert collect_sorted_rows(result_df, *result_df.columns) == in_order(
        map(compute_digests, docs)
    )


def test_round_trip_matches_reference_for_edge_case_rows(spark):
    docs_df = make_documents(spark, edge_case_rows(), "ids", "decoded")
    result_df = word_bpe.decode(word_bpe.encode(docs_df, VOCABULARY), VOCABULARY)
    expected = (
        (doc_id, *reference_round_trip(text)) for doc_id, text in edge_case_rows()
    )
    assert collect_sorted_rows(result_df, "doc_id", "ids", "decoded") == in_order(
        expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    id_lists = [None, [], [None, -1, 320, 10**6]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>").coalesce(
        1
    )
    assert collect_sorted_rows(word_bpe.decode(df, VOCABULARY), "decoded") == [
        ("",),
        ("",),
        ("a</w>",),
    ]


def test_decode_as_words_returns_readable_text(spark):
    docs_df = make_documents(spark, [(1, "Unhappily,  GRÖßER😀<|endoftext|>漢字")])
    result_df = word_bpe.round_trip(docs_df, VOCABULARY, as_words=True)
    assert collect_sorted_rows(result_df, "decoded") == [
        ("unhappily , größer 😀 <|endoftext|> 漢字",)
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    reference = Tokenizer.from_file(TOKENIZER_FILE)
    text = "end<|endoftext|>"
    reference.encode_special_tokens = True
    encoder = word_bpe.Encoder(
        word_bpe.read_vocabulary(TOKENIZER_FILE, special_tokens=False)
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [reference.encode(text).ids]


def test_read_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        word_bpe.read_vocabulary(get_tokenizer_path(queries.OUTPUT_TOKENIZER))
