"""Grammar-compressed storage for a tokenized corpus, with random access to any token range.

A store is a folder of ``.repair`` files plus a Parquet ``manifest`` table. The manifest is written
last and records each shard's location and global token offset. Each file is a sequence of shards.
A shard contains whole documents and has the following little-endian layout:

* header: ``MAGIC``, the bytes per symbol, and the number of entries in each section;
* sections: document ids, document offsets, and the ``Grammar`` arrays;
* checksum: the CRC-32 of the header and sections.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import arrays, files, grammar
from ratewright.llm.frames import Columns, map_batches, materialize, select_texts
from ratewright.llm.tokenizing import ENCODED_BYTES, Vocabulary
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.sources.storage import create_empty_dir, qualify_path, write_table

MAGIC = b"REPAIR01"
HEADER = struct.Struct("<8s9Q")
CHECKSUM = struct.Struct("<I")

# Target shard size. A shard ends with the first document that brings it to this many tokens.
SHARD_TOKENS = 1 << 19

MANIFEST_SCHEMA = (
    "file string, byte_offset long, n_bytes long, first_doc_id long, last_doc_id long, "
    "start long, n_tokens long"
)


class Shard(NamedTuple):
    doc_ids: np.ndarray
    edges: np.ndarray
    grammar: grammar.Grammar

    def to_bytes(self) -> bytes:
        width = self.grammar.symbols.itemsize
        sections = [self.doc_ids, self.edges, *self.grammar]
        body = HEADER.pack(MAGIC, width, *map(len, sections)) + b"".join(
            section.astype(dtype).tobytes()
            for section, dtype in zip(sections, _section_dtypes(width))
        )
        return body + CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        body = data[: -CHECKSUM.size]
        checksum = data[-CHECKSUM.size :]
        if not body.startswith(MAGIC) or CHECKSUM.pack(zlib.crc32(body)) != checksum:
            raise ValueError("a shard of the token store is damaged")
        _, width, *counts = HEADER.unpack_from(body)
        sections, offset = [], HEADER.size
        for dtype, count in zip(_section_dtypes(width), counts):
            sections.append(np.frombuffer(body, dtype, count, offset).copy())
            offset += sections[-1].nbytes
        return cls(*sections[:2], grammar.Grammar(*sections[2:]))


def _section_dtypes(symbol_bytes: int) -> list[str]:
    symbol_dtype = f"<u{symbol_bytes}"
    return ["<i8", "<i8", "<u4", symbol_dtype, symbol_dtype, "<u4", symbol_dtype, "<i8"]


def write_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode ``docs`` in ``doc_id`` order into a new or empty folder and return the manifest.

    A null or empty text is encoded as just the end token, and a text is never split across shards.
    Rows with duplicate ids are all stored, ordered by text; rows with a null id are dropped. Empty
    input produces an empty store. Other columns are ignored.
    """
    folder = create_empty_dir(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_file(
                folder,
                _build_shards(chain([first_batch], batches), vocabulary, shard_tokens),
            )

    partitioned_docs = (
        select_texts(docs).where("doc_id IS NOT NULL").repartitionByRange("doc_id")
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    shards = materialize(map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA))
    # There is only one row per partition, so the global window stays small.
    file_sizes = summarize(
        shards, ["file"], first="min(first_doc_id)", size="sum(n_tokens)"
    )
    file_offsets = file_sizes.selectExpr(
        "file", "sum(size) OVER (ORDER BY first) - size AS before"
    )
    manifest = derive(
        join_lookup(shards, file_offsets, ["file"]), start="before + start"
    )
    return write_table(manifest.drop("before"), f"{folder}/manifest")


def _build_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids = np.zeros(0, np.int64)
    offsets = np.zeros(1, np.int64)
    ids = np.zeros(0, np.uint32)
    for batch in arrays.slice_batches(batches, ENCODED_BYTES):
        batch_ids, batch_offsets = vocabulary.encode(batch["text"])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        offsets = np.concatenate([offsets, len(ids) + batch_offsets[1:]])
        ids = np.concatenate([ids, batch_ids])
        while len(ids) >= shard_tokens:
            n_docs = np.searchsorted(offsets, shard_tokens)
            yield Shard(
                doc_ids[:n_docs],
                offsets[: n_docs + 1],
                grammar.compress(ids[: offsets[n_docs]]),
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[offsets[n_docs] :]
            offsets = offsets[n_docs:] - offsets[n_docs]
    if len(ids):
        yield Shard(doc_ids, offsets, grammar.compress(ids))


def _write_file(folder: str, shards: Iterable[Shard]) -> Columns:
    name = files.get_part_file_name(".repair")
    entries = []
    byte_offset = 0
    token_offset = 0
    with files.creating(folder, name) as stream:
        for shard in shards:
            n_bytes, n_tokens = stream.write(shard.to_bytes()), int(shard.edges[-1])
            entries.append(
                {
                    "file": name,
                    "byte_offset": byte_offset,
                    "n_bytes": n_bytes,
                    "first_doc_id": shard.doc_ids[0],
                    "last_doc_id": shard.doc_ids[-1],
                    "start": token_offset,
                    "n_tokens": n_tokens,
                }
            )
            byte_offset, token_offset = byte_offset + n_bytes, token_offset + n_tokens
    return pa.Table.from_pylist(entries).to_pydict()


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``."""
    folder = qualify_path(spark, folder)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, shard in _load(folder, batches):
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.edges[:-1],
                "n_tokens": np.diff(shard.edges),
                "ids": arrays.pack(
                    shard.grammar.decode(0, int(shard.edges[-1])), shard.edges
                ),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_manifest(spark, folder), decode_shards, schema)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one (``start``, ``ids``) row per overlapping shard.

    Only those shards are read, and only grammar rules that overlap the range are expanded.
    """
    folder = qualify_path(spark, folder)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, shard in _load(folder, batches):
            low = max(start - shard_start, 0)
            high = min(stop - shard_start, int(shard.edges[-1]))
            yield {
                "start": [shard_start + low],
                "ids": [shard.grammar.decode(low, high).tobytes()],
            }

    overlaps = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    return map_batches(
        _read_manifest(spark, folder).where(overlaps),
        decode_shards,
        "start long, ids binary",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read and repartition the manifest, since its rows are small but expensive to process."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(manifest), "start")


def _load(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{entry['file']}") as stream:
            data = stream.read_at(entry["n_bytes"], entry["byte_offset"])
        yield entry["start"], Shard.from_bytes(data)
