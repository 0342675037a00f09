import base64
import hashlib
import io
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from ratewright.llm import queries, warc, warc_format
from ratewright.llm.warc_format import CorruptArchiveError
from tests.llm.corpus import collect_by_id, generate_text

# Synthetic record mimicking a third-party WARC writer, with a folded header line.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nwarc-target-uri:\r\n http://example.org/\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def expected_records(pages, min_dedup_bytes=0):
    first_ids = {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def read_frame_contents(archive):
    return [
        content for _, content in warc_format.read_frames(io.BytesIO(archive), 10**6)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("least_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, awkward, least_bytes):
    pages = {
        **awkward,
        20: RECORD.decode(),
        **dict.fromkeys(range(100, 200), awkward[6]),
    }
    urls = {3: "http://example.org/é x\r\nWARC-Type: forged", 4: ""}
    rows = [(page_id, urls.get(page_id), html, 1) for page_id, html in pages.items()]
    schema = "page_id long, url string, html string, refers_to int"
    pages_df = spark.createDataFrame([*rows, rows[0], (None, None, "no id", 1)], schema)
    warc.write_archives(pages_df, str(tmp_path / "a b"), least_bytes)

    actual = collect_by_id(warc.read_archives(spark, str(tmp_path / "a b")), "page_id")
    assert actual.keys() == pages.keys()
    for page_id, size, digest, record_type, refers_to in expected_records(
        pages, least_bytes
    ):
        record = actual[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (
            size,
            f"sha1:{digest}",
        )
        assert (record["record_type"], record["refers_to"]) == (record_type, refers_to)
        if record_type == "response":
            assert record["payload"] == (pages[page_id] or "").encode()
        else:
            assert record["payload"] is None
            assert record["refers_to_record"] == actual[refers_to]["record_id"]
    assert actual[3]["url"] == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert actual[4]["url"] == actual[5]["url"] == "about:blank"


def test_query_writes_dictionary_compressed_archives(spark, sample_dir, tmp_path):
    table = pq.read_table(sample_dir / "pages.parquet")
    pages = dict(zip(table["page_id"].to_pylist(), table["html"].to_pylist()))
    actual = queries.archived_pages(spark, sample_dir, str(tmp_path)).collect()
    assert sorted(actual) == list(expected_records(pages))

    (archive,) = (path.read_bytes() for path in tmp_path.glob("archives/*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    first_record = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(archive[8 + size :])
    )
    assert (
        magic == 0x184D2A5D
        and first_record.startswith(b"WARC/1.1\r\n")
        and first_record.count(b"WARC/") == 1
    )
    with pytest.raises(CorruptArchiveError, match="[Dd]ictionary"):
        read_frame_contents(archive[8 + size :])


def test_reads_uncompressed_dictionary_and_ignores_other_skippable_frames():
    dictionary = zstandard.train_dictionary(
        2000, [generate_text(n, 99).encode() for n in range(99)]
    )
    dict_bytes = dictionary.as_bytes()
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    skippable = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes))
        + dict_bytes
        + frame
        + skippable
        + frame
    )
    assert read_frame_contents(archive) == [RECORD, RECORD]
    fields, block = warc_format.parse_record(RECORD)
    assert (fields["warc-target-uri"], block) == ("http://example.org/", b"hello")


# The tests below use deliberately corrupted records and frames.
@pytest.mark.parametrize(
    "sound, corrupted, problem",
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"warc-target-uri", b"Other", "warc-target-uri is missing"),
        (b"WARC-Type: ", b"WARC-Type ", "not a field"),
        (b"2024-01-02T", b"yesterday ", "date"),
        (b"Length: 5", b"Length: 6", "5 bytes, not 6"),
        (b"hello", b"jello", "digest"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank line"),
    ],
)
def test_rejects_malformed_record(sound, corrupted, problem):
    with pytest.raises(CorruptArchiveError, match=problem):
        warc_format.parse_record(RECORD.replace(sound, corrupted))


def test_rejects_corrupt_or_oversized_frame():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    oversized = zstandard.compress(bytes(2 * 10**6))
    for archive in (
        frame[:-9],
        frame[:-1] + b"?",
        frame + b"tail",
        b"not an archive",
        oversized,
    ):
        with pytest.raises(CorruptArchiveError):
            read_frame_contents(archive)


def test_rejects_dictionary_exceeding_decompressed_size_limit():
    compressed_dict = zstandard.compress(bytes(2 * 10**6))
    with pytest.raises(CorruptArchiveError, match="more than"):
        read_frame_contents(
            struct.pack("<II", 0x184D2A5D, len(compressed_dict)) + compressed_dict
        )


def test_corruption_at_any_byte_does_not_affect_other_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    flipped = [
        frame[:n] + bytes([frame[n] ^ 0xFF]) + frame[n + 1 :] for n in range(len(frame))
    ]
    truncated = [frame[:n] for n in range(1, len(frame))]
    # The next magic number spans a read boundary or follows several false matches.
    garbage = [b"?" * (warc_format.READ_BYTES - n) for n in range(5)] + [frame[:5] * 9]
    for corrupted in (*flipped, *truncated, *garbage):
        archive = io.BytesIO(frame + corrupted + frame * 2)
        offsets, contents = zip(*warc_format.read_frames_permissive(archive, 10**6))
        assert offsets[:3] == (0, len(frame), len(frame + corrupted))
        assert [content == RECORD for content in contents] == [True, False, True, True]


def test_permissive_read_continues_after_corrupt_frame(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (tmp_path / "crawl.warc.zst").write_bytes(frame[:30] + frame)
    corrupt, valid = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert (corrupt.offset, valid.offset, valid.payload) == (
        0,
        30,
        b"hello",
    ) and corrupt.problem


def test_corruption_raises_in_strict_mode_and_is_reported_in_permissive_mode(
    spark, tmp_path
):
    valid = zstandard.compress(RECORD)
    corrupt = zstandard.compress(RECORD.replace(b"hello", b"hi"))
    (tmp_path / "crawl.warc.zst").write_bytes(valid + corrupt + valid + valid[:30])
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in rows] == [b"hello", None, b"hello", None]
    assert [row.problem is None for row in rows] == [True, False, True, False]
    with pytest.raises(PythonException, match="crawl.warc.zst"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages_df, str(tmp_path)).collect() == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
