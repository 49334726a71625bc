"""Test WARC round trips and error reporting for corrupt archives. All records and corruption are synthetic."""

import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from daytally.llm import warc
from daytally.llm.warc_records import (
    DICTIONARY_MAGIC,
    WarcError,
    format_record,
    parse_record,
    read_frames,
    format_sha1_digest,
)
from tests.llm.corpora import to_multiset, generate_text

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORDS = [
    format_record(HEADERS, generate_text(seed, 300).encode()) for seed in range(40)
]


def read_all_frames(archive: bytes, limit: int = 2**20):
    return list(read_frames(io.BytesIO(archive), limit))


def compressed(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_uses_leading_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.train_dictionary(4096, RECORDS)
    dict_bytes = pack(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    dict_frame = struct.pack("<II", DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes
    body = skippable_frame.join(map(compressor.compress, RECORDS))
    assert [frame.content for frame in read_all_frames(dict_frame + body)] == RECORDS
    assert all(frame.error for frame in read_all_frames(body))


def test_resumes_after_corrupt_frame_and_reports_truncated_frame():
    first, second, third, fourth = map(compressed, RECORDS[:4])
    corrupt = second[:100] + bytes(20) + second[120:]
    frames = read_all_frames(first + corrupt + third + fourth[:-9])
    assert [frame.content for frame in frames] == [RECORDS[0], None, RECORDS[2], None]
    assert frames[2].offset == len(first + second)
    assert "ends inside" in frames[3].error


def test_enforces_decompressed_frame_size_limit():
    assert (
        "more than" in read_all_frames(compressed(bytes(10**7)), limit=10**6)[0].error
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date: 2025", b"WARC-Date: soon", "not a date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri is missing"),
        (b"WARC-Type:", b"WARC-Type", "malformed"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"Length: 5", b"Length: 6", "does not end"),
        (b"Length: 5", b"Length: -5", "not a number"),
        (b"hello", b"jello", "block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "payload-digest"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORDS[0], "does not end"),
    ],
    ids=range(11),
)
def test_rejects_malformed_record(old, new, complaint):
    record = format_record(
        {**HEADERS, "WARC-Payload-Digest": format_sha1_digest(b"hello")}, b"hello"
    )
    assert parse_record(record).payload == b"hello"
    with pytest.raises(WarcError, match=complaint):
        parse_record(record.replace(old, new))


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, path, any_scale):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "https://example.org/a b\r\nX: y", ""),
        *[(3, "u", edge_case_html)] * 2,
        (None, "u", edge_case_html),
        (None, "", "alone"),
        (4, "u", "z" * 3_000_000),
        *[
            (n, f"https://example.org/{n}", generate_text(n % 70, 200))
            for n in range(100, 200)
        ],
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS digest").repartition(2)
    warc.write_archives(pages_df, path("some archives"), archive_bytes=1)
    Path(path("some archives"), f"of-a-lost-task{warc.SUFFIX}").write_bytes(
        b"half a fra"
    )
    records = warc.read_archives(spark, path("some archives")).collect()

    def build_expected_record(page_id, html):
        matching_ids = [
            other_id
            for other_id, _, text in rows
            if (text or "") == html and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        return (
            str(page_id),
            "response" if canonical_id == page_id else "revisit",
            html.encode(),
        )

    payloads = {
        row.record_id: row.payload for row in records if row.record_type == "response"
    }
    assert all(row.payload == b"" for row in records if row.record_type == "revisit")
    assert to_multiset(
        (
            row.headers.get("page-id", "None"),
            row.record_type,
            bytes(payloads[row.headers.get("warc-refers-to", row.record_id)]),
        )
        for row in records
    ) == to_multiset(
        build_expected_record(page_id, html or "") for page_id, _, html in rows
    )
    with pytest.raises(WarcError, match="exists"):
        warc.write_archives(pages_df, path("some archives"))


def test_external_archive_errors_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / f"a b{warc.SUFFIX}").write_bytes(
        compressed(b"no record") + compressed(RECORDS[0])
    )
    (tmp_path / f"empty{warc.SUFFIX}").write_bytes(b"")
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False).orderBy(
        "offset"
    )
    assert [row.error for row in lenient_df.collect()] == ["no WARC version line", None]
    with pytest.raises(PythonException, match="byte 0: no WARC version line"):
        warc.read_archives(spark, str(tmp_path)).collect()
