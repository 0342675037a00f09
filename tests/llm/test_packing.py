import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import packing, queries
from tests.llm.corpus import (
    as_bytes,
    collect_by_id,
    create_documents_df,
    load_sample_texts,
)


def expected_pieces(texts, plain_ids, capacity):
    for doc_id, text in texts:
        ids = plain_ids(text)
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, stop) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, stop - start, as_bytes(ids[start:stop])


def group_by_sequence(packed_rows, capacity):
    """Group pieces by sequence ID, asserting each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_each_pattern_maximizes_bin_fill_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern, n_sequences in packing._generate_patterns(
        Counter(lengths), 30, opened=False, slack=0
    ):
        for _ in range(n_sequences):
            available = list(remaining.elements())
            sums = (
                sum(subset)
                for n in range(len(available) + 1)
                for subset in combinations(available, n)
            )
            assert pattern <= remaining
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_plan_finds_exact_fits_missed_by_best_fit_decreasing():
    lengths = [5, 4, 4, 3, 2, 2] * 1000
    assert packing.sequences_in(packing.plan_packing(Counter(lengths), 10)) == 2000
    assert best_fit_decreasing([5, 4, 4, 3, 2, 2], 10) == 3
    assert packing.sequences_in(packing.plan_packing(Counter(lengths[:6]), 10)) == 2


def test_preserves_all_tokens_of_edge_case_and_duplicate_rows(
    spark, awkward, vocabulary, plain_ids
):
    texts = [*awkward.items(), (None, "no id"), (20, " a" * 255), (21, " a" * 256)]
    texts += [(6, awkward[6])] * 700
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, texts), vocabulary, 256
    )
    packed_df = packing.pack(pieces_df, 256)
    packed_rows = packed_df.collect()
    assert Counter(piece[:5] for piece in packed_rows) == Counter(
        expected_pieces(texts, plain_ids, 256)
    )
    assembled = collect_by_id(packing.assemble_sequences(packed_df), "sequence_id")
    for sequence_id, pieces in group_by_sequence(packed_rows, 256).items():
        assert assembled[sequence_id]["ids"] == b"".join(piece.ids for piece in pieces)
        assert assembled[sequence_id]["doc_ids"] == [piece.doc_id for piece in pieces]


def test_query_packs_at_least_as_tightly_as_best_fit_decreasing(
    spark, sample_dir, plain_ids
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(load_sample_texts(sample_dir).items(), plain_ids, 1024)
    assert sorted(piece[:5] for piece in packed_rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    lengths = [piece.length for piece in packed_rows]
    assert len(group_by_sequence(packed_rows, 1024)) <= best_fit_decreasing(
        lengths, 1024
    )


def test_preserves_extra_columns_regardless_of_name(spark):
    pieces_df = spark.range(5).selectExpr(
        "3 AS length", "id AS rank", "id AS row", "-1 AS offset"
    )
    packed_rows = packing.pack(pieces_df, 6).collect()
    assert sorted((piece.rank, piece.row) for piece in packed_rows) == [
        (n, n) for n in range(5)
    ]
    assert len(group_by_sequence(packed_rows, 6)) == 3


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(spark.createDataFrame([(9,), (None,), (8,)], "length int"), 8)


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert (
        packing.pack(packing.tokenize_into_pieces(no_docs, vocabulary, 8), 8).collect()
        == []
    )
