"""Write web pages to ``.warc.zst`` archives and read them back with validation."""

import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.llm import files, warc_format
from ratewright.llm.arrays import SLICE_BYTES, slice_batches
from ratewright.llm.frames import (
    Columns,
    map_batches,
    materialize,
    deduplicate_by_id,
    sanitize_text,
)
from ratewright.llm.warc_format import CorruptArchiveError
from ratewright.operators.frames import summarize
from ratewright.operators.joins import join_lookup
from ratewright.sources.storage import create_empty_dir

EXTENSION = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

RECORD_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "record_id": "string",
    "record_type": "string",
    "date": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "refers_to_record": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "problem": "string",
}
BATCH_ROWS = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new or empty folder and return the archive paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response record and the rest as revisit records without a body. Null html becomes
    an empty payload, a null or empty URL becomes ``UNKNOWN_URL``, and URL characters that are
    invalid in a header are percent-encoded. Rows are deduplicated by id, rows with a null id are
    dropped, and extra columns are ignored. Empty input produces no archives. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    folder = create_empty_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    columns = col("page_id").cast("long"), col("url").cast("string")
    pages = deduplicate_by_id(
        pages.select(*columns, sanitize_text("html").alias("text")), "page_id"
    )
    with_revisits = join_lookup(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        records = (_build_page_record(page, folder, date) for page in rows)
        if first_record := next(records, None):
            file_name = files.get_part_file_name(EXTENSION)
            with files.creating(folder, file_name) as stream:
                warc_format.write_frames(
                    stream, chain([first_record], records), compression_level
                )
            yield {"archive": [f"{folder}/{file_name}"]}

    return materialize(map_batches(with_revisits, write_partition, "archive string"))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the lowest id with the same payload, shuffling only digests."""
    eligible = pages.where(f"octet_length(text) >= {min_bytes}")
    digests = materialize(eligible.selectExpr("page_id", "sha2(text, 256) AS digest"))
    originals = summarize(
        digests, ["digest"], refers_to="min(page_id)", copies="count(*)"
    )
    duplicates = join_lookup(
        digests, materialize(originals.where("copies > 1")), ["digest"], "inner"
    )
    return materialize(
        duplicates.where("page_id <> refers_to").select("page_id", "refers_to")
    )


def _build_page_record(page: dict, collection: str, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{collection}#{date}/{page_id}').urn}>"
        )

    payload = page["text"].encode()
    original_id = page["refers_to"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.serialize_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or UNKNOWN_URL, string.punctuation),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        return warc_format.serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original_id,
    }
    return warc_format.serialize_record(fields | revisit_fields, http_header)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives in ``folder`` incrementally, returning a ``RECORD_COLUMNS`` row per record.

    ``payload`` is the body for HTTP messages and the whole block otherwise. Revisit records have a
    null payload but carry the size and digest of the original. Page ids are null in archives
    written by other tools.

    Checksums, mandatory fields, lengths and digests are validated. A corrupt record fails the job
    if ``strict`` is set and otherwise produces a row with the error in ``problem``. Reading then
    resumes at the next valid frame, so only the affected records are lost, unless the dictionary
    itself is corrupt.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _batch_rows(_read_archive_rows(path, max_record_bytes), strict)

    listing = spark.read.format("binaryFile").load(
        str(folder), pathGlobFilter=f"*{EXTENSION}"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())
    return map_batches(listing.select("path"), read_partition, schema)


def _read_archive_rows(path: str, max_record_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(files.open_file(path), files.BUFFER_BYTES) as stream:
        for offset, record in warc_format.read_frames_permissive(
            stream, max_record_bytes
        ):
            try:
                if isinstance(record, CorruptArchiveError):
                    raise record
                yield {"archive": path, "offset": offset, **_record_to_row(record)}
            except CorruptArchiveError as error:
                yield {"archive": path, "offset": offset, "problem": str(error)}


def _record_to_row(record: bytes) -> dict:
    fields, payload = warc_format.parse_record(record)
    http_fields = {}
    declared_digest = fields.get("warc-payload-digest")
    if payload and fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = warc_format.split_message(payload)
    declared_size = _parse_long(http_fields.get("content-length"))
    if fields["warc-type"] == "revisit":
        payload, size = None, declared_size
    else:
        size = len(payload)
        if "warc-truncated" not in fields:
            if (
                size
                and declared_size not in (None, size)
                and "transfer-encoding" not in http_fields
            ):
                raise CorruptArchiveError(
                    f"the payload has {size} bytes, not {declared_size}"
                )
            warc_format.verify_digest(declared_digest, payload, "payload")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": declared_digest,
        "payload": payload,
    }


def _parse_long(value: str | None) -> int | None:
    is_long = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None


def _batch_rows(rows: Iterable[dict], strict: bool) -> Iterator[Columns]:
    def to_columns() -> Columns:
        return {name: [row.get(name) for row in batch] for name in RECORD_COLUMNS}

    batch, batch_bytes = [], 0
    for row in rows:
        if strict and "problem" in row:
            raise CorruptArchiveError(
                ", ".join(f"{name}: {value}" for name, value in row.items())
            )
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES or len(batch) >= BATCH_ROWS:
            yield to_columns()
            batch, batch_bytes = [], 0
    yield to_columns()
