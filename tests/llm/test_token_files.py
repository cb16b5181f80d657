"""Test wavelet matrices against NumPy arrays, and token files against the tokenizers library."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from driftwing.llm import queries, token_files, wavelet
from driftwing.llm.pretokens import get_tokenizer_path
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    collect_sorted_rows,
)


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 3000])
@pytest.mark.parametrize("greatest", [0, 1, 5, 50_256, 200_000])
def test_wavelet_matrix_queries_match_source_array(size, greatest):
    rng = np.random.default_rng(size)
    ids = rng.choice([0, greatest, *rng.integers(greatest + 1, size=9)], size)
    planes = wavelet.build_planes(ids.astype(np.min_scalar_type(greatest)))
    assert wavelet.decode_ids(planes).tolist() == ids.tolist()
    assert wavelet.access(planes, np.arange(size)[::-1]).tolist() == ids[::-1].tolist()
    for token in {*ids.tolist(), -1, 3, 2**20}:
        assert wavelet.count(planes, token) == np.count_nonzero(ids == token)
        assert (
            wavelet.find_occurrences(planes, token).tolist()
            == np.flatnonzero(ids == token).tolist()
        )


def test_offsets_and_checksums_match_reference_tokenizer(spark, corpus):
    encode = make_reference_encoder(queries.OUTPUT_TOKENIZER)
    expected = []
    start = 0
    for row in (
        pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = queries.token_file_round_trip(spark, corpus)
    assert collect_sorted_rows(result, *result.columns) == in_order(expected)


@pytest.mark.parametrize("name", [queries.OUTPUT_TOKENIZER, "word_bpe_49k.json"])
def test_reads_counts_and_searches_edge_case_rows_in_small_shards(
    strained, tmp_path, name
):
    folder = str(tmp_path)
    encode = make_reference_encoder(name)
    docs = make_documents(strained, edge_case_rows(), "tie", "start")
    assert (
        token_files.write_token_files(
            docs, folder, get_tokenizer_path(name), shard_bytes=80
        ).count()
        > 5
    )
    stored = token_files.read_documents(strained, folder).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    doc_ids = [row.doc_id for row in stored]
    all_tokens = np.concatenate(ids)
    assert in_order(zip(doc_ids, ids)) == in_order(
        (doc_id, encode(text)) for doc_id, text in edge_case_rows()
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [*map(len, ids)]
    ).tolist()

    token_range = (
        token_files.read_range(strained, folder, 3, 200).orderBy("position").collect()
    )
    assert [row.token for row in token_range] == all_tokens[3:200].tolist()
    counts = token_files.count_tokens(strained, folder, [0, 99_999])
    assert collect_sorted_rows(counts, "token", "n") == [
        (0, np.count_nonzero(all_tokens == 0)),
        (99_999, 0),
    ]
    occurrences = token_files.find_token(strained, folder, 0)
    assert collect_sorted_rows(occurrences, "doc_id", "offset", "position") == in_order(
        (row.doc_id, offset, row.start + offset)
        for row, doc_tokens in zip(stored, ids)
        for offset, token in enumerate(doc_tokens)
        if token == 0
    )
