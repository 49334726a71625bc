"""Read and write web archives in the ``.warc.zst`` format.

Tasks stream archives record by record, so memory use does not depend on archive size. Archives must
be on a file system that both Spark and Arrow can access.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import storage
from daytally.llm.documents import digest, text_or_empty
from daytally.llm.tasks import BLOCK_BYTES, Columns, map_arrow_batches, iter_text_blocks
from daytally.llm.warc_records import (
    Frame,
    WarcError,
    format_record,
    parse_record,
    read_frames,
    format_sha1_digest,
    start_archive,
)
from daytally.llm.workspace import Workspace, join_lookup_table
from daytally.operators.skew import get_shuffle_partitions
from daytally.sources.files import StoragePath

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 2**30
MAX_RECORD_BYTES = 2**30

# Extension headers that link records to rows of the pages table.
PAGE_HEADER = "Page-ID"
REFERRED_PAGE_HEADER = "Refers-To-Page-ID"

_MANIFEST = "manifest"
_UNKNOWN_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

_RECORD_COLUMN_TYPES = {
    "archive": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "headers": "map<string, string>",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "error": "string",
}


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` (a file, folder or glob pattern) into one row per record.

    Each row has its ``archive``, frame ``offset``, ``record_type``, ``record_id``, ``url``,
    ``headers`` and ``http_headers`` (both keyed by lowercase name), and ``payload``.

    A frame that is corrupt, decompresses to more than ``max_record_bytes`` or is not exactly one
    valid record fails the job. If ``strict`` is false, it instead becomes a row with only
    ``archive``, ``offset`` and ``error``, and reading resumes at the next frame. Empty files and
    folders produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(storage.open_file(archive), BLOCK_BYTES) as stream:
                for frame in read_frames(stream, max_record_bytes):
                    row = {
                        "archive": archive,
                        "offset": frame.offset,
                        **_frame_to_row(frame),
                    }
                    if strict and "error" in row:
                        raise WarcError(
                            f"{archive}, byte {frame.offset}: {row['error']}"
                        )
                    rows.append(row)
                    buffered_bytes += len(frame.content or row["error"])
                    if buffered_bytes >= BLOCK_BYTES:
                        yield _rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
        yield _rows_to_columns(rows)

    archives = _list_archives(spark, path)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMN_TYPES.items()
    )
    return map_arrow_batches(
        archives.repartition(get_shuffle_partitions(archives)), read_partition, schema
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes the response record, and the others become revisit records with no payload. A
    manifest of the archives is committed last; :func:`read_archives` uses it to skip files left by
    failed task attempts.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Rows tied
    for the lowest id are all responses, and null ids sort last. Empty input produces no archives.
    """
    folder = StoragePath(pages.sparkSession, path)
    if folder.exists():
        raise WarcError(f"{path} exists already")
    uri = folder.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            [_format_page_record(page, date) for page in block.to_pylist()]
            for block in iter_text_blocks(batches, BLOCK_BYTES)
        )
        for first_records in blocks:
            with storage.new_file(uri, SUFFIX) as (name, stream):
                compressor = start_archive(stream, first_records)
                for records in chain([first_records], blocks):
                    stream.write(b"".join(map(compressor.compress, records)))
                    if stream.tell() >= archive_bytes:
                        break
            yield {"name": [name]}

    texts = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    with Workspace(pages.sparkSession) as workspace:
        annotated_pages = _with_original_ids(texts, min_revisit_bytes, workspace)
        map_arrow_batches(
            annotated_pages, write_partition, "name string"
        ).write.parquet((folder / _MANIFEST).path)


def header(name: str) -> Column:
    """Return a WARC header from the output of :func:`read_archives`, or null if it is absent."""
    return F.try_element_at("headers", F.lit(name.lower()))


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    folder = StoragePath(spark, path)
    if (folder / _MANIFEST).exists():
        manifest = spark.read.schema("name string").parquet((folder / _MANIFEST).path)
        return manifest.select(
            F.concat(F.lit(f"{folder.uri}/"), "name").alias("archive")
        )
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("archive"))


def _frame_to_row(frame: Frame) -> dict[str, Any]:
    if frame.content is None:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except WarcError as error:
        return {"error": str(error)}
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "url": record.headers.get("warc-target-uri"),
        **record._asdict(),
    }


def _rows_to_columns(rows: list[dict[str, Any]]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _RECORD_COLUMN_TYPES}


def _with_original_ids(
    texts: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Add the payload ``digest`` and, for duplicates, their lowest page id as ``original_id``."""
    pages = texts.withColumn("digest", digest("text"))
    duplicate_digests = workspace.store(
        pages.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return join_lookup_table(pages, duplicate_digests, "digest", spread_by="page_id")


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["text"].encode()
    page_id = page["page_id"]
    original_id = page["original_id"]
    # The id is deterministic so that revisits can reference a response written by another task.
    response_id = uuid.uuid5(uuid.UUID(bytes=page["digest"]), f"{date} {original_id}")
    is_revisit = original_id not in (None, page_id)
    is_original = original_id is not None and not is_revisit
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(response_id if is_original else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, _URI_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_HEADER] = quote(str(page_id))
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{response_id.urn}>"
        headers[REFERRED_PAGE_HEADER] = quote(str(original_id))
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(headers, http_head.encode() + (b"" if is_revisit else payload))
