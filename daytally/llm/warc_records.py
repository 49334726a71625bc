"""WARC records and their Zstandard container: an optional dictionary, then a frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

from daytally.errors import DaytallyError

# Magic numbers for Zstandard frames, including the skippable frame that holds a WARC dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

DICTIONARY_BYTES = 64 * 2**10
MAX_DICTIONARY_BYTES = 8 * 2**20

# Supported versions, and the headers the WARC standard requires for all records and by record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}

_BLANK_LINE = b"\r\n\r\n"
_HEADER_LINE = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CHECKED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MIN_DICTIONARY_SAMPLES = 16

# 1 KiB decompresses to at most 32 MiB, which bounds how far a frame can exceed its size limit.
_READ_CHUNK_BYTES = 1024


class WarcError(DaytallyError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A validated record: WARC and HTTP headers keyed by lowercase name, and the payload."""

    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes


class Frame(NamedTuple):
    """The decompressed content of the frame at ``offset``, or the error from reading it."""

    offset: int
    content: bytes | None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the block's digest and length to the headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in all_headers.items())]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_record(content: bytes) -> Record:
    """Parse exactly one record and validate its version, headers, length and digests."""
    head, blank_line, rest = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise WarcError("no WARC version line")
    fields = [_HEADER_LINE.fullmatch(line) for line in lines]
    if not blank_line or not all(fields):
        raise WarcError("malformed headers")
    headers = _build_header_dict(fields)
    _check_headers(headers)
    block = rest[: int(headers["content-length"])]
    if rest[len(block) :] != _BLANK_LINE:
        raise WarcError("the record does not end where Content-Length says")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_lines = http_head.decode("latin-1").split("\r\n")[1:]
        http_headers = _build_header_dict(
            [_HEADER_LINE.fullmatch(line) for line in http_lines]
        )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        # Skip chunked bodies: crawlers differ in whether they hash them before or after decoding.
        if "transfer-encoding" not in http_headers:
            _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def _build_header_dict(fields: Sequence[re.Match | None]) -> dict[str, str]:
    return {field[1].lower(): field[2].rstrip(" \t") for field in fields if field}


def _check_headers(headers: Mapping[str, str]) -> None:
    for name in (
        *MANDATORY_HEADERS,
        *HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise WarcError("content-length is not a number")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise WarcError("warc-date is not a date") from None


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").partition(":")
    if algorithm.lower() in _CHECKED_DIGESTS:
        actual = hashlib.new(algorithm.lower(), content).digest()
        encodings = base64.b32encode(actual).decode().rstrip("="), actual.hex().upper()
        if expected.upper().rstrip("=") not in encodings:
            raise WarcError(f"{name} does not match")


def start_archive(stream: BinaryIO, samples: list[bytes]) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on sample records, and return the compressor that uses it.

    If there are too few samples to train on, the archive has no dictionary.
    """
    if len(samples) < _MIN_DICTIONARY_SAMPLES:
        return zstandard.ZstdCompressor(write_checksum=True)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, steps=1
    )
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(stream: BinaryIO, max_record_bytes: int) -> Iterator[Frame]:
    """Yield the frames of an archive, holding only one in memory at a time.

    After a corrupt frame, reading resumes at the next frame's magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := stream.read(4):
        offset = stream.tell() - len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic == FRAME_MAGIC:
                stream.seek(offset)
                yield Frame(
                    offset, _decompress_frame(stream, decompressor, max_record_bytes)
                )
            elif magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(_read_dictionary(stream))
            elif magic in SKIPPABLE_MAGICS:
                stream.seek(_skippable_size(stream) + stream.tell())
            else:
                raise WarcError("not a Zstandard frame")
        except (WarcError, zstandard.ZstdError) as error:
            yield Frame(offset, None, str(error))
            _seek_frame(stream, offset + 1)


def _skippable_size(stream: BinaryIO) -> int:
    size_field = stream.read(4)
    size = int.from_bytes(size_field, "little")
    start = stream.tell()
    if len(size_field) < 4 or start + size > stream.seek(0, 2):
        raise WarcError("the archive ends inside a skippable frame")
    stream.seek(start)
    return size


def _read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict:
    """Read the dictionary, which is stored either uncompressed or as a single compressed frame."""
    size = _skippable_size(stream)
    if size > MAX_DICTIONARY_BYTES:
        raise WarcError("the dictionary is too large")
    start, content = stream.tell(), stream.read(size)
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        stream.seek(start)
        content = _decompress_frame(
            stream, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
        )
        stream.seek(start + size)
    return zstandard.ZstdCompressionDict(content)


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    """Decompress one frame and leave the stream positioned at the end of that frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            raise WarcError("the archive ends inside a frame")
        content += decoder.decompress(chunk)
        if len(content) > limit:
            raise WarcError(f"the frame inflates to more than {limit} bytes")
    stream.seek(stream.tell() - len(decoder.unused_data))
    return bytes(content)


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first frame magic number at or after ``start``, or to EOF if there is none."""
    magic_bytes = struct.pack("<I", FRAME_MAGIC)
    window = b""
    stream.seek(start)
    while chunk := stream.read(_READ_CHUNK_BYTES):
        window = window[1 - len(magic_bytes) :] + chunk
        if (index := window.find(magic_bytes)) >= 0:
            stream.seek(stream.tell() - len(window) + index)
            return
