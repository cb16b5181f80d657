"""Serialise and parse WARC 1.1 records and Zstandard archives with an embedded dictionary."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Header (magic number, length) of the skippable frame that WARC Zstandard reserves for a dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEAD = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode an arbitrary URL for safe use in a header, defaulting to `about:blank`."""
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that describes an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: driftwing\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response from `page_id`, `url` and `payload`, or a revisit if `original` is set."""
    payload = page["payload"]
    original = page.get("original")
    digest = _digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _serialise_record(
        headers,
        _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if original else payload),
    )


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Parse responses and revisits from an uncompressed stream, raising if truncated or corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {headers['warc-record-id']} is cut short")
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        payload = (
            block.partition(_BLANK_LINE)[2]
            if headers["warc-type"] == "response"
            else None
        )
        if payload is not None and _digest(payload) != digest:
            raise ValueError(
                f"The payload of {headers['warc-record-id']} has another digest"
            )
        yield {
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers.get("warc-refers-to"),
            "payload_digest": digest,
            "payload": payload,
        }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_FRAME_HEAD, _DICTIONARY_MAGIC, len(compressed)) + compressed


def open_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using any embedded dictionary, leaving the file at its first record."""
    magic, length = struct.unpack(
        _FRAME_HEAD, archive.read(struct.calcsize(_FRAME_HEAD))
    )
    if magic != _DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_pages(archive: BinaryIO) -> Iterator[dict]:
    """Decompress a whole archive as a stream and parse it with `parse_pages`."""
    reader = open_decompressor(archive).stream_reader(archive, read_across_frames=True)
    yield from parse_pages(io.BufferedReader(reader))
