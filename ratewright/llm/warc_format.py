"""Serialize and parse WARC 1.1 records and archives with one Zstandard frame per record.

An archive may start with a skippable frame containing the dictionary used by all other frames.
"""

import base64
import hashlib
import io
import os
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for the dictionary frame and for skippable frames in general.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
SKIPPABLE_HEADER = struct.Struct("<II")

VERSIONS = ("WARC/1.0", "WARC/1.1")
BLANK_LINE = b"\r\n\r\n"

# Fields required on every record, plus additional required fields per record type.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MANDATORY_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")

DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20
READ_BYTES = 4 << 10


class CorruptArchiveError(ValueError):
    """Raised when a frame or record does not conform to the format."""


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return serialize_header(VERSIONS[-1], all_fields) + block + BLANK_LINE


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(expected: str | None, content: bytes, label: str) -> None:
    """Raise if ``content`` does not match a Base32 or hex digest. Skip unknown algorithms."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(actual).decode().lower()
        if value.rstrip("=") not in (base32.rstrip("="), actual.hex()):
            raise CorruptArchiveError(f"the {label} does not match its digest")


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, fields (by lowercase name) and body."""
    header, blank_line, body = message.partition(BLANK_LINE)
    if not blank_line:
        raise CorruptArchiveError("the header has no end")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    parts = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in parts):
        raise CorruptArchiveError("a header line is not a field")
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in parts},
        body,
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a decompressed frame into fields and block. It must hold exactly one valid record."""
    version, fields, body = split_message(record)
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    for name in MANDATORY_FIELDS + MANDATORY_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise CorruptArchiveError(f"the field {name} is missing")
    if not DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError("the date is malformed")
    if not body.endswith(BLANK_LINE):
        raise CorruptArchiveError("the record does not end with a blank line")
    block = body[: -len(BLANK_LINE)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"the block has {len(block)} bytes, not {fields['content-length']}"
        )
    verify_digest(fields.get("warc-block-digest"), block, "block")
    return fields, block


def write_frames(stream: BinaryIO, records: Iterable[bytes], level: int) -> None:
    """Write an archive, using a compression dictionary trained on its first records."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(
        [record[:TRAINING_BYTES] for record in samples], level
    )
    if dictionary:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        return None


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each frame, raising on the first corrupt one."""
    for offset, content in read_frames_permissive(stream, max_bytes):
        if isinstance(content, CorruptArchiveError):
            raise content
        yield offset, content


def read_frames_permissive(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | CorruptArchiveError]]:
    """Yield the offset and content of each frame, keeping only one in memory at a time.

    A corrupt byte range yields a single error in place of the content. Reading resumes at the next
    magic number from which a complete frame can be decoded.
    """
    decompressor = zstandard.ZstdDecompressor()
    in_corrupt_range = False
    while header := stream.read(SKIPPABLE_HEADER.size):
        offset = stream.tell() - len(header)
        try:
            magic, size = SKIPPABLE_HEADER.unpack(header)
            if magic not in SKIPPABLE_MAGIC:
                stream.seek(offset)
                yield offset, _decompress_frame(stream, decompressor, max_bytes)
            elif size > max_bytes or len(content := stream.read(size)) < size:
                raise CorruptArchiveError("it is cut off or too large")
            elif magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(
                    _load_dictionary(content, max_bytes)
                )
            in_corrupt_range = False
        except (struct.error, zstandard.ZstdError, CorruptArchiveError) as error:
            if not in_corrupt_range:
                yield offset, CorruptArchiveError(
                    f"the frame at byte {offset} is unreadable: {error}"
                )
            in_corrupt_range = True
            _seek_magic(stream, offset + 1)


def _seek_magic(stream: BinaryIO, start: int) -> None:
    """Seek to the first frame magic number at or after ``start``, or to EOF if there is none."""
    magic = zstandard.FRAME_HEADER
    stream.seek(start)
    while len(chunk := stream.read(READ_BYTES)) >= len(magic):
        if (index := chunk.find(magic)) >= 0:
            stream.seek(index - len(chunk), os.SEEK_CUR)
            return
        stream.seek(1 - len(magic), os.SEEK_CUR)


def _load_dictionary(data: bytes, max_bytes: int) -> zstandard.ZstdCompressionDict:
    if data.startswith(zstandard.FRAME_HEADER):
        data = _decompress_frame(
            io.BytesIO(data), zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdCompressionDict(data)


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(READ_BYTES)):
            raise CorruptArchiveError("it is cut off")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"it holds more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), os.SEEK_CUR)
    return bytes(content)
