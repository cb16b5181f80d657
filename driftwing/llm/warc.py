"""Read and write WARC archives with per-record compression and a shared Zstandard dictionary.

One frame per record allows random access to any page. A dictionary trained on the records recovers
the compression ratio lost to small frames. It is stored in a skippable frame at the start of every
archive.

    {folder}/archives/*.warc.zst    WARC records
    {folder}/index/                 Parquet: file, offset and length of every page's record

Spark commits the index and readers only open the files it lists, so orphan files from failed task
attempts are never read.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwing.llm.arrays import lengths_to_offsets
from driftwing.llm.corpus import (
    MIB,
    sample_by_hash,
    repartition_if_small,
    sanitize_text,
)
from driftwing.llm.warc_records import (
    build_dictionary_frame,
    build_info_record,
    open_decompressor,
    build_page_record,
    parse_pages,
    read_pages,
)
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.session import task_count
from driftwing.sinks.stores import open_file, open_store, write_atomically
from driftwing.workspace import materialize, qualify_path

_INDEX_SCHEMA = "page_id BIGINT, url STRING, file STRING, offset BIGINT, length BIGINT"
_RECORDS_SCHEMA = """page_id BIGINT, url STRING, record_type STRING, record_id STRING,
    refers_to_record STRING, payload_digest STRING, payload BINARY"""
_BLANK_PAGE = {"page_id": None, "url": None, "payload": b""}


def _batch_by_size(items: Iterable, size_of, limit: int) -> Iterator[list]:
    """Group consecutive items into batches, flushing each once its total size reaches `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _mark_duplicate_payloads(pages: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Add `original`: the canonical page whose payload this page duplicates, otherwise null."""
    hashed = pages.withColumn("key", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.where(F.length("payload") >= min_payload_bytes)
    groups = summarise(
        eligible, ["key"], holder="max(struct(page_id, url))", n="count(1)"
    )
    duplicates = materialize_lookup(groups.where("n > 1").drop("n"))
    original_expr = "if(holder <=> struct(page_id, url), NULL, holder) AS original"
    return hashed.join(duplicates, "key", "left").selectExpr(
        *pages.columns, original_expr
    )


def _sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> list[dict]:
    """Sample whole pages by hash, checking sizes first so that at most `max_bytes` is collected."""
    hashed = derive(pages, lot="xxhash64(page_id, url, payload)")
    sizes = project(
        hashed, "lot", size="length(payload) + coalesce(octet_length(url), 0)"
    )
    selected_hashes = set()
    for page_hash, size in sample_by_hash(sizes, max_pages, "lot").collect():
        if size <= max_bytes and page_hash not in selected_hashes:
            selected_hashes.add(page_hash)
            max_bytes -= size
    sampled = hashed.where(
        f"lot IN ({', '.join([*map(str, selected_hashes), 'NULL'])})"
    ).distinct()
    return sorted((page.asDict() for page in sampled.collect()), key=itemgetter("lot"))


def _train_dictionary(sample: list[dict], date: str, size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw records if the sample is too small."""
    records = [build_page_record(page, date) for page in sample or [_BLANK_PAGE]]
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_payload_bytes: int = 0,
    dictionary_bytes: int = 110 * 1024,
    dictionary_samples: int = 1000,
    sample_bytes: int = 16 * MIB,
    archive_bytes: int = 64 * MIB,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the index.

    Identical payloads of at least `min_payload_bytes` are deduplicated: the page with the highest
    page_id (then url; nulls sort lowest) becomes a response record and the others become revisit
    records. Exact duplicates of that page's row are also written as responses. Null html is written
    as an empty payload, a null url as `about:blank`, and a null page_id is omitted from the record.
    Other columns are ignored. Records are dated `captured_at`, which defaults to now. Empty input
    produces an empty index and no archives. Large pages are never split across records.

    The dictionary is trained on at most `dictionary_samples` whole pages, totalling at most
    `sample_bytes`.
    """
    spark, folder = pages.sparkSession, qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    sample = _sample_pages(pages, dictionary_samples, sample_bytes)
    dictionary = _train_dictionary(sample, date, dictionary_bytes)
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        ).compress
        records = (
            (page["page_id"], page["url"], compress(build_page_record(page, date)))
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_number, file_records in enumerate(
            _batch_by_size(records, lambda record: len(record[2]), archive_bytes)
        ):
            page_ids, urls, frames = zip(*file_records)
            # Name files by content hash, so a task retry can only overwrite with identical bytes.
            content_hash = hashlib.sha1(b"".join(frames)).hexdigest()[:16]
            file_name = f"{TaskContext.get().partitionId():06d}-{file_number:04d}-{content_hash}.warc.zst"
            header = build_dictionary_frame(dictionary) + compress(
                build_info_record(file_name, date)
            )
            write_atomically(store, f"{root}/archives/{file_name}", [header, *frames])
            lengths = list(map(len, frames))
            offsets = len(header) + lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                [page_ids, urls, [file_name] * len(file_records), offsets, lengths],
                index_schema,
            )

    records = repartition_if_small(_mark_duplicate_payloads(pages, min_payload_bytes))
    records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: the `page_id`, `url`, `file`, `offset` and `length` of each record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records from the archives. Revisits have a null `payload`.

    Payload digests and per-file record counts are validated, so corrupt archives raise an error.
    """
    folder, schema = qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(_RECORDS_SCHEMA)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, n_remaining in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_file(f"{folder}/archives/{file_name}") as archive:
                pages = read_pages(archive)
                for page_batch in _batch_by_size(
                    pages, lambda page: 512 + len(page["payload"] or b""), 8 * MIB
                ):
                    n_remaining -= len(page_batch)
                    yield pa.RecordBatch.from_pylist(page_batch, schema)
            if n_remaining:
                raise ValueError(
                    f"{file_name} does not hold as many records as the index lists"
                )

    index = read_index(spark, folder)
    [n_bytes] = index.selectExpr("coalesce(sum(length), 0)").first()
    files = index.groupBy("file").count().repartition(task_count(index, n_bytes))
    return files.mapInArrow(read_partition, _RECORDS_SCHEMA)


def fetch_record(
    spark: SparkSession, folder: str, file: str, offset: int, length: int
) -> dict:
    """Fetch one record by its index entry, reading only the dictionary and the record's frame."""
    with open_file(f"{qualify_path(spark, folder)}/archives/{file}") as archive:
        record = open_decompressor(archive).decompress(archive.read_at(length, offset))
    return next(parse_pages(io.BytesIO(record)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisit records against the responses they refer to.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per record.
    For a revisit, `payload_bytes` and `refers_to` are the referenced response's size and page_id.
    """
    metadata = materialize(
        records.withColumn("size", F.length("payload")).drop("payload", "url")
    )
    responses = metadata.where("record_type = 'response'").selectExpr(
        "record_id AS target", "page_id AS holder", "bigint(size) AS payload_bytes"
    )
    with_join_key = metadata.withColumn(
        "target", F.coalesce("refers_to_record", "record_id")
    )
    return with_join_key.join(
        materialize(responses.distinct()), "target", "left"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder, NULL) AS refers_to",
    )
