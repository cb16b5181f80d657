"""Test WARC archives by reading them back with the library and by parsing their raw bytes."""

import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from driftwing.llm import queries, sql, warc
from tests.llm.texts import in_order, edge_case_rows, random_text, collect_sorted_rows
from tests.support import assert_same_table, run_sql

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.fixture(scope="module")
def archived(spark, corpus, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archived")
    return (
        queries.warc_round_trip(spark, corpus, out_dir=str(folder)).toArrow(),
        folder / "warc",
    )


def expected_payloads(corpus: str) -> dict[int, bytes]:
    pages = pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    return {page["page_id"]: (page["html"] or "").encode() for page in pages}


def test_records_match_reference_sql_and_payload_digests(archived, corpus):
    records, _ = archived
    assert_same_table(
        records.drop_columns("payload_digest"), run_sql(sql.ARCHIVED_RECORDS, corpus)
    )
    assert {
        row["page_id"]: base64.b32decode(row["payload_digest"])
        for row in records.to_pylist()
    } == {
        page_id: hashlib.sha1(payload).digest()
        for page_id, payload in expected_payloads(corpus).items()
    }


def test_each_record_is_one_zstd_frame_and_dictionary_improves_compression(
    archived, corpus
):
    (_, folder), expected, stored_bytes, baseline_bytes = (
        archived,
        expected_payloads(corpus),
        0,
        0,
    )
    for entry in pq.read_table(folder / "index").to_pylist():
        archive = (folder / "archives" / entry["file"]).read_bytes()
        magic, length = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + length])
        )
        frame = archive[entry["offset"] :][: entry["length"]]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, body = record.split(b"\r\n\r\n", 2)
        assert header.startswith(b"WARC/1.1\r\n")
        assert (
            body
            == (b"" if b"Type: revisit" in header else expected[entry["page_id"]])
            + b"\r\n" * 2
        )
        stored_bytes = stored_bytes + len(frame)
        baseline_bytes = baseline_bytes + len(zstandard.compress(record))
    assert stored_bytes < 0.8 * baseline_bytes


def test_edge_case_pages_round_trip_and_small_payloads_are_not_deduplicated(
    strained, tmp_path
):
    # The synthetic URL embeds a CRLF to simulate header injection.
    rows = [
        (page_id, "http://a.test/é\r\nWARC-Type: x", html)
        for page_id, html in edge_case_rows()
    ]
    rows += [(page_id, None, "WARC/1.1\r\n\r\n<p>") for page_id in (None, 40, 41, 41)]
    pages = strained.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 payload", "1 key", "1 original"
    )
    index = warc.write_archives(
        pages, str(tmp_path), min_payload_bytes=4, archive_bytes=600
    )
    records = warc.read_records(strained, str(tmp_path))
    assert collect_sorted_rows(
        records.where("record_type = 'response'"), "page_id", "payload"
    ) == in_order(
        (page_id, (html or "").encode()) for page_id, _, html in rows[:-4] + rows[-2:]
    )
    revisits = warc.resolve_revisits(records).where("record_type = 'revisit'")
    assert collect_sorted_rows(revisits, "page_id", "payload_bytes", "refers_to") == [
        (40, 15, 41),
        (None, 15, 41),
    ]
    entry = index.where("page_id = -9").select("file", "offset", "length").first()
    assert warc.fetch_record(strained, str(tmp_path), *entry)["payload"] == b"below"


def test_ignores_orphaned_files_and_detects_truncated_archives(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], PAGE_SCHEMA).coalesce(
        1
    )
    last_entry = warc.write_archives(pages, str(tmp_path)).orderBy("offset").tail(1)[0]
    archive = tmp_path / "archives" / last_entry.file
    archive.with_name("stray.warc.zst").write_bytes(archive.read_bytes())
    assert warc.read_records(spark, str(tmp_path)).count() == 2
    archive.write_bytes(archive.read_bytes()[: last_entry.offset])
    with pytest.raises(PythonException, match="as many records"):
        warc.read_records(spark, str(tmp_path)).count()


@pytest.mark.parametrize("sample_bytes", [10, 10**6])
def test_single_page_archive_starts_with_dictionary(spark, tmp_path, sample_bytes):
    html = random_text(1, 5000) + "</html>"
    pages = spark.createDataFrame([(1, "u", html)], PAGE_SCHEMA)
    [entry] = warc.write_archives(
        pages, str(tmp_path), sample_bytes=sample_bytes
    ).collect()
    archive = (tmp_path / "archives" / entry.file).read_bytes()
    magic, length = struct.unpack_from("<II", archive)
    dictionary = zstandard.decompress(archive[8 : 8 + length])
    assert magic == 0x184D2A5D and (html.encode() in dictionary) == (
        sample_bytes > len(html)
    )
    assert collect_sorted_rows(warc.read_records(spark, str(tmp_path)), "payload") == [
        (html.encode(),)
    ]
