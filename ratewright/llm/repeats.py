"""Exact substring deduplication with suffix arrays, keeping each long string's first occurrence.

A *window* is a substring of ``min_bytes`` bytes. Adjacent suffix array entries with a common prefix
of that length are occurrences of the same window, and all but the earliest are flagged. A suffix
array for the whole corpus would not fit in one task, so text is sharded by content and each shard
gets its own:

1. Every window is assigned an anchor (see ``anchors``). A window with a unique anchor cannot be a
   duplicate. The remaining windows form a document's *passages*.
2. Documents with similar anchors are colocated in a shard. Its suffix array finds most duplicates,
   such as all but one of each group of copies, leaving only each window's first occurrence there.
3. The text around each remaining anchor becomes an *excerpt* and is shuffled by anchor. This
   colocates all remaining occurrences of a window, and a second suffix array finds the rest.

Hashes are only used for partitioning. Duplicates are identified by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, octet_length, struct, when

from ratewright.llm import arrays
from ratewright.llm.anchors import AnchorSelector
from ratewright.llm.frames import (
    Columns,
    map_batches,
    materialize,
    deduplicate_by_id,
    select_texts,
    sanitize_text,
    with_text,
    workspace,
)
from ratewright.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup

MIN_BYTES = 100

# A shard closes after the first key that brings it to SHARD_BYTES. Oversized passages are split.
SHARD_BYTES = 1 << 20
MAX_PASSAGE_WINDOWS = 1 << 18

# Hot key threshold: keys with more excerpts are deduplicated and split before sharding.
MOST_EXCERPTS_PER_KEY = 4096

# Maximum windows per part in each successive round of excerpt splitting.
SPLIT_WINDOWS = (16, 4, 1)

CUT_BATCH_SIZE = 4096

SPANS_SCHEMA = "doc_id long, start long, stop long"


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each affected document's duplicate ``spans`` as maximal [start, stop) byte ranges.

    A byte is a duplicate if it lies in a ``min_bytes`` substring that also starts earlier, either in
    a document with a smaller id or in the same document. Substrings are matched against the original
    input and never cross document boundaries. ``docs`` must have one row per ``doc_id``.
    """
    with workspace(docs.sparkSession) as persist_result:
        spans = _find_overlapping_spans(select_texts(docs), min_bytes)
        per_doc = summarize(
            spans, ["doc_id"], spans="collect_list(struct(start, stop))"
        )
        schema = "doc_id long, spans array<struct<start: long, stop: long>>"
        return persist_result(map_batches(per_doc, _merge_spans, schema))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Texts are
    searched in full at any length. Among identical texts, the one with the smallest id is retained.
    Rows are deduplicated by id, and rows with a null id are dropped. Empty input returns no rows.
    Other columns are ignored.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with_spans = docs.join(find_repeated_spans(docs, min_bytes), "doc_id", "left")
    return derive(with_spans, spans="coalesce(spans, array())").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        arrow_udf(_kept_bytes, "binary")("text", "spans").alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings as in ``remove_repeats``, preserving all columns of ``docs``.

    Partially removed characters are dropped entirely to keep the text valid UTF-8, and ``n_chars``
    is updated to match. Fully duplicated documents are retained with empty text.
    """
    docs = deduplicate_by_id(docs)
    nested = docs.select("doc_id", struct("*").alias("row"))
    with_spans = nested.join(find_repeated_spans(docs, min_bytes), "doc_id", "left")
    has_repeats = col("spans").isNotNull()
    affected_text = sanitize_text(when(has_repeats, col("row.text")))
    deduped_text = arrow_udf(_kept_text, "string")(
        affected_text, expr("coalesce(spans, array())")
    )
    updated_row = with_text(col("row"), col("kept"), docs.columns)
    row = when(has_repeats, updated_row).otherwise(col("row"))
    return (
        with_spans.withColumn("kept", deduped_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_overlapping_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    anchoring = AnchorSelector(min_bytes)
    passages = _extract_passages(
        docs, _find_shared_anchor_runs(docs, anchoring), min_bytes
    )
    # Range partitioning lets an oversized group of similar documents span adjacent partitions.
    sort_cols = ["likeness", "doc_id", "start"]
    by_similarity = passages.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    schema = f"{SPANS_SCHEMA}, key long, lead int, text binary"
    search = partial(_search_passages, anchoring=anchoring)
    first_pass = materialize(map_batches(by_similarity, search, schema))

    excerpts, duplicates = _reduce_key_skew(
        first_pass.where("key IS NOT NULL").drop("stop"), anchoring
    )
    candidates = derive(excerpts, met="count(*) OVER (PARTITION BY key)").where(
        "met > 1"
    )
    by_anchor = candidates.select(
        "doc_id", "start", "key", "text"
    ).sortWithinPartitions("key")
    return (
        first_pass.where("key IS NULL")
        .select("doc_id", "start", "stop")
        .union(
            map_batches(
                by_anchor, partial(_search_excerpts, min_bytes=min_bytes), SPANS_SCHEMA
            )
        )
        .union(duplicates.selectExpr("doc_id", "start", "start + length(text)"))
    )


def _find_shared_anchor_runs(docs: DataFrame, anchoring: AnchorSelector) -> DataFrame:
    """Return each document's window runs with non-unique anchors, and their minimum anchor hash.

    Only the first occurrence of an anchor in a batch is matched against other batches. The rest are
    already known to be shared, so their low bits are salted to avoid skew from frequent anchors.
    Sorting the documents first keeps batches deterministic across task retries. There is a row for
    every few dozen bytes, so its start, length and flag are bit-packed into one integer.
    """

    def extract_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.slice_batches(batches, 16 * arrays.SLICE_BYTES):
            row_idx, start, n_windows, _, hashes = anchoring.stretches(
                *arrays.unpack(batch["text"])
            )
            codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            is_shared = np.bincount(codes).take(codes) > 1
            doc_id = batch["doc_id"].to_numpy()[row_idx]
            packed_run = start << 8 | n_windows
            salt = (arrays.mix64(doc_id.view(np.uint64)).view(np.int64) + start) % 2**32
            yield {
                "meeting": np.where(is_first, hashes, hashes ^ salt),
                "doc_id": doc_id,
                "stretch": packed_run << 1 | is_shared,
            }

    schema = "meeting long, doc_id long, stretch long"
    anchor_runs = map_batches(
        docs.sortWithinPartitions("doc_id"), extract_anchor_runs, schema
    )
    with_counts = derive(anchor_runs, met="count(*) OVER (PARTITION BY meeting)")
    per_doc = summarize(
        with_counts.where("met > 1 OR stretch % 2 = 1").repartition("doc_id"),
        ["doc_id"],
        likeness="shiftright(min(meeting), 32)",
        stretches="collect_list(stretch DIV 2)",
    )
    return materialize(per_doc)


def _extract_passages(
    docs: DataFrame, shared_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Merge consecutive shared anchor runs into passages and extract their text."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.slice_batches(batches):
            data, edges = arrays.unpack(batch["text"])
            parent_idx = arrays.parent_indices(
                batch["stretches"].value_lengths().to_numpy()
            )
            runs = np.sort(
                (edges[parent_idx] << 8) + batch["stretches"].flatten().to_numpy()
            )
            starts = runs >> 8
            ends = (runs >> 8) + (runs & 255)
            is_boundary = np.diff(parent_idx + starts // MAX_PASSAGE_WINDOWS) > 0
            is_boundary |= starts[1:] > ends[:-1]
            starts = starts[np.append(True, is_boundary)]
            stops = ends[np.append(is_boundary, True)]
            row_idx = np.searchsorted(edges, starts, "right") - 1
            bounds = zip(starts.tolist(), (stops + min_bytes - 1).tolist())
            yield {
                "likeness": batch["likeness"].take(row_idx),
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts - edges[row_idx],
                "text": [data[start:stop].tobytes() for start, stop in bounds],
            }

    schema = "likeness long, doc_id long, start long, text binary"
    return materialize(
        map_batches(docs.join(shared_runs, "doc_id"), slice_passages, schema)
    )


def _search_passages(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorSelector
) -> Iterator[Columns]:
    """Yield the duplicate spans within each shard, plus excerpts covering all remaining windows."""
    for shard in _regroup_into_shards(batches):
        data, edges = arrays.unpack(shard["text"])
        is_repeat = _flag_repeated_windows(data, edges, anchoring.window_bytes)
        spans = _as_spans(shard, is_repeat, anchoring.window_bytes)
        yield {
            **spans,
            **dict.fromkeys(["key", "lead", "text"], pa.nulls(len(spans["start"]))),
        }

        row_idx, start, n_windows, anchor_offsets, hashes = anchoring.stretches(
            data, edges
        )
        run_starts = edges[row_idx] + start
        cum_repeats = arrays.lengths_to_offsets(is_repeat)
        remaining = np.flatnonzero(
            cum_repeats[run_starts + n_windows] - cum_repeats[run_starts] < n_windows
        )
        for run_idx in np.split(
            remaining, range(CUT_BATCH_SIZE, len(remaining), CUT_BATCH_SIZE)
        ):
            lengths = n_windows[run_idx] + anchoring.window_bytes - 1
            content = data.take(arrays.concat_ranges(run_starts[run_idx], lengths))
            yield {
                "doc_id": shard["doc_id"].take(row_idx[run_idx]),
                "start": shard["start"].to_numpy()[row_idx[run_idx]] + start[run_idx],
                "stop": pa.nulls(len(run_idx)),
                "key": hashes[run_idx],
                "lead": anchor_offsets[run_idx],
                "text": arrays.pack(content, arrays.lengths_to_offsets(lengths)),
            }


def _search_excerpts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    for shard in _regroup_into_shards(batches, together="key"):
        yield _as_spans(
            shard,
            _flag_repeated_windows(*arrays.unpack(shard["text"]), min_bytes),
            min_bytes,
        )


def _reduce_key_skew(
    excerpts: DataFrame, anchoring: AnchorSelector
) -> tuple[DataFrame, DataFrame]:
    """Split hot keys, returning the excerpts to search and those already known to be duplicates.

    Within a hot key, only the earliest of each set of identical excerpts needs to be searched. These
    are split and rekeyed on progressively more of their bytes until no hot keys remain. This
    terminates at single windows at the latest, since each key then identifies one distinct text.
    """
    unskewed, duplicates = [], [excerpts.limit(0)]
    for max_windows in (*SPLIT_WINDOWS, None):
        key_counts = summarize(excerpts, ["key"], size="count(*)")
        hot_keys = materialize(
            key_counts.where(f"size > {MOST_EXCERPTS_PER_KEY}").select("key")
        )
        if hot_keys.isEmpty():
            break
        unskewed.append(join_lookup(excerpts, hot_keys, ["key"], "anti"))
        skewed = join_lookup(excerpts, hot_keys, ["key"], "semi")
        earliest = summarize(
            skewed, ["key", "lead", "text"], first="min(struct(doc_id, start))"
        )
        earliest = materialize(earliest.select("key", "lead", "text", "first.*"))
        duplicates.append(
            skewed.join(earliest.select("doc_id", "start"), ["doc_id", "start"], "anti")
        )
        excerpts = (
            _split_excerpts(earliest, max_windows, anchoring)
            if max_windows
            else earliest
        )
    return reduce(DataFrame.unionByName, unskewed, excerpts), reduce(
        DataFrame.unionByName, duplicates
    )


def _split_excerpts(
    excerpts: DataFrame, max_windows: int, anchoring: AnchorSelector
) -> DataFrame:
    """Split excerpts into parts of at most ``max_windows`` windows, keyed by their common bytes.

    Windows are grouped by anchor offset, so identical windows still get the same key.
    """
    window_bytes = anchoring.window_bytes
    max_windows = min(max_windows, anchoring.choices)
    last_offset = f"(lead - (length(text) - {window_bytes}))"
    groups = f"sequence({last_offset} DIV {max_windows} * {max_windows}, BIGINT(lead), {max_windows})"
    parts = derive(excerpts, least_lead=f"explode({groups})")
    parts = derive(parts, last="INT(lead - least_lead)")
    return derive(parts, first=f"greatest(0, last - {max_windows - 1})").selectExpr(
        f"xxhash64(substring(text, last + 1, {window_bytes - max_windows + 1})) AS key",
        "lead - first AS lead",
        f"substring(text, first + 1, last - first + {window_bytes}) AS text",
        "doc_id",
        "start + first AS start",
    )


def _regroup_into_shards(
    batches: Iterable[pa.RecordBatch], together: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into shards, colocating equal values of the presorted column ``together``.

    Each shard is sorted in corpus order, so earlier in a shard also means earlier in the corpus.
    """
    sort_keys, buffer = [("doc_id", "ascending"), ("start", "ascending")], []
    for batch in arrays.slice_batches(batches, SHARD_BYTES // 8):
        if sum(part["text"].nbytes for part in buffer) >= SHARD_BYTES:
            last_key = buffer[-1][together][-1].as_py() if together else None
            split_idx = (
                int(np.searchsorted(batch[together], last_key, "right"))
                if together
                else 0
            )
            if split_idx < len(batch):
                yield pa.concat_batches([*buffer, batch[:split_idx]]).sort_by(sort_keys)
                buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer).sort_by(sort_keys)


def _flag_repeated_windows(
    data: np.ndarray, edges: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a duplicate of an earlier window."""
    suffix_array = build_suffix_array(data)
    is_group_start = (compute_permuted_lcp(data, suffix_array) < min_bytes).take(
        suffix_array
    )
    is_window = np.arange(min_bytes, len(data) + min_bytes) <= np.repeat(
        edges[1:], np.diff(edges)
    )
    ranks = np.flatnonzero(is_window.take(suffix_array))
    group_offsets = arrays.run_offsets(
        np.cumsum(is_group_start, dtype=np.int32).take(ranks)
    )
    is_window[np.minimum.reduceat(suffix_array.take(ranks), group_offsets[:-1])] = False
    return is_window


def _as_spans(shard: pa.RecordBatch, is_repeat: np.ndarray, min_bytes: int) -> Columns:
    _, edges = arrays.unpack(shard["text"])
    run_starts, run_ends = arrays.find_true_runs(is_repeat, edges)
    row_idx = np.searchsorted(edges, run_starts, "right") - 1
    shift = shard["start"].to_numpy()[row_idx] - edges[row_idx]
    stop = run_ends - 1 + min_bytes + shift
    return {
        "doc_id": shard["doc_id"].take(row_idx),
        "start": run_starts + shift,
        "stop": stop,
    }


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge overlapping or adjacent spans within each document."""
    for batch in batches:
        row_prefix = (
            arrays.parent_indices(batch["spans"].value_lengths().to_numpy()) << 32
        )
        spans = batch["spans"].flatten()
        starts, stops = (
            np.sort(spans.field(name).to_numpy() + row_prefix)
            for name in ("start", "stop")
        )
        is_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, is_gap)]
        stops = stops[np.append(is_gap, True)]
        merged = pa.StructArray.from_arrays(
            [starts % 2**32, stops % 2**32], ["start", "stop"]
        )
        edges = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield {"doc_id": batch["doc_id"], "spans": arrays.to_list_array(merged, edges)}


def _kept_parts(text: pa.Array, spans: pa.Array) -> Iterator[list[memoryview]]:
    data, edges = arrays.unpack(text)
    for start, stop, removed_spans in zip(edges[:-1], edges[1:], spans.to_pylist()):
        doc_bytes = memoryview(data[start:stop])
        part_starts = [0, *(span["stop"] for span in removed_spans)]
        part_stops = [*(span["start"] for span in removed_spans), len(doc_bytes)]
        yield [doc_bytes[low:high] for low, high in zip(part_starts, part_stops)]


def _kept_bytes(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _kept_parts(text, spans)), pa.binary())


def _kept_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(str, encoding="utf-8", errors="ignore")
    deduped_texts = ("".join(map(decode, parts)) for parts in _kept_parts(text, spans))
    return pa.array(deduped_texts, pa.string())
