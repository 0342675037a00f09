"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on a length histogram, whose size
depends on the sequence length rather than the corpus size. Each piece is then assigned a slot by
its rank among pieces of the same length. The result is a single global packing of the corpus,
independent of partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ratewright.llm import arrays
from ratewright.llm.frames import (
    Columns,
    compute_cell_size,
    map_batches,
    materialize,
    select_texts,
)
from ratewright.llm.tokenizing import ENCODED_BYTES, Vocabulary
from ratewright.operators.frames import derive, summarize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

SLACK_TOLERANCES = (0, 1, 2, 4, 8, 16, 32)


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` and split each document into pieces of at most ``capacity`` tokens.

    The result follows ``PIECES_SCHEMA``. Only a document's first piece can be shorter than
    ``capacity``. Null or empty text produces only the EOS token. Every row is treated as a document,
    even with a null or duplicate id, so all upsampled copies in a data mix are packed. Other columns
    are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.slice_batches(batches, ENCODED_BYTES):
            token_ids, doc_offsets = vocabulary.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = arrays.parent_indices(n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            lengths = np.where(
                piece_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
            )
            piece_offsets = arrays.lengths_to_offsets(lengths)
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": lengths,
                "ids": arrays.pack(token_ids, piece_offsets),
            }

    return map_batches(select_texts(docs), tokenize_batches, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` with room for its ``length``.

    Sequences are numbered from 0 and have no gaps. Existing columns with these two names are
    replaced, and all others are preserved. Duplicate rows each get their own slot, and empty input
    returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    length_expr = f"IF(length BETWEEN 1 AND {capacity}, BIGINT(length), 0) AS length"
    hashed = materialize(
        pieces.selectExpr("struct(*) AS row", length_expr, "xxhash64(*) AS draw")
    )
    histogram = dict(hashed.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slot_table(spark, plan_packing(histogram, capacity))
    joined = _rank_within_length(hashed, histogram).join(broadcast(slots), "length")
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return summarize(
        packed, ["sequence_id"], length="sum(length)", parts=sorted_parts
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover ``histogram``, a mapping of piece length to count.

    Always choosing the tightest fit can exhaust the short pieces early and leave none to pair with
    long ones. Unless that plan is provably optimal, alternatives are tried that seed each sequence
    with the longest remaining piece and tolerate some slack. The plan with the fewest sequences is
    returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    best = None
    for seed_longest, slack in [
        (False, 0),
        *((True, slack) for slack in SLACK_TOLERANCES),
    ]:
        patterns = list(_generate_patterns(histogram, capacity, seed_longest, slack))
        best = min(best or patterns, patterns, key=sequences_in)
        if sequences_in(best) == lower_bound:
            break
    return best


def sequences_in(patterns: Sequence[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def _generate_patterns(
    histogram: Mapping[int, int], capacity: int, opened: bool, slack: int
) -> Iterator[PackingPattern]:
    """Yield patterns greedily, seeding each with the longest remaining piece if ``opened`` is set.

    The best fit stays the best until its pieces run out, so it is repeated as often as possible.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        seed_length = lengths[-1] if opened else 0
        pieces = _find_best_fill(
            remaining, lengths, seed_length, capacity - seed_length, slack
        )
        n_sequences = min(
            remaining[length] // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(pieces, n_sequences)


def _find_best_fill(
    remaining: Mapping[int, int],
    lengths: Sequence[int],
    seed_length: int,
    space: int,
    slack: int,
) -> Counter:
    """Return counts by length of the pieces that best fill ``space``, plus any seed piece.

    A ``seed_length`` of 0 means no seed. Solves subset sum with a bitset: bit n of ``reachable`` is
    set if a subset of the pieces seen so far sums to n. Long pieces are tried first, and shorter
    ones only while the unused space exceeds ``slack``.
    """
    reachable, mask, steps = 1, (2 << space) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, space)]):
        available = min(remaining[length] - (length == seed_length), space // length)
        count = 1
        while available:
            count = min(count, available)
            steps.append((length, count, reachable))
            reachable |= (reachable << length * count) & mask
            available, count = available - count, 2 * count
        if reachable.bit_length() > space - slack:
            break
    total = reachable.bit_length() - 1
    selected = Counter([seed_length] if seed_length else [])
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _build_slot_table(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Map each length's rank ranges to sequence slots. There are a few rows per possible length."""
    assigned, sequence_id, rows = Counter(), 0, []
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first_rank = assigned[length]
            assigned[length] += count * n_sequences
            rows.append(
                (length, first_rank, assigned[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += n_sequences
    names = [
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return _create_integer_df(spark, rows, names)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, using hash buckets bounded in both number and size."""
    bucket_size = compute_cell_size(sum(histogram.values()))
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    buckets = _create_integer_df(
        pieces.sparkSession, bucket_counts, ["length", "cells"]
    )
    bucketed = derive(
        pieces.join(broadcast(buckets), "length"), cell="pmod(draw, cells)"
    )
    bucket_offsets = derive(
        summarize(bucketed, ["length", "cell"], size="count(*)"),
        before="sum(size) OVER (PARTITION BY length ORDER BY cell) - size",
    )
    return derive(
        bucketed.join(broadcast(bucket_offsets), ["length", "cell"]),
        rank="before + row_number() OVER (PARTITION BY length, cell ORDER BY draw) - 1",
    )


def _create_integer_df(
    spark: SparkSession, rows: Sequence[tuple], names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
