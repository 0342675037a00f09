import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import grammar, queries, token_store
from tests.llm.corpus import as_bytes, create_documents_df, load_sample_texts

PHRASE = st.lists(st.integers(0, 4), min_size=1)
PHRASES = st.lists(st.tuples(PHRASE, st.integers(1, 90)), min_size=1)


@settings(deadline=None, database=None)
@given(phrases=PHRASES, data=st.data())
def test_grammar_decodes_any_range_to_original_ids(phrases, data):
    ids = np.concatenate(
        [np.tile(phrase, repeats) for phrase, repeats in phrases]
    ).astype(np.uint32)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    compressed = grammar.compress(ids)
    assert compressed.decode(0, len(ids)).tolist() == ids.tolist()
    assert compressed.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_rules_nest_and_store_expanded_lengths():
    compressed = grammar.compress(np.tile(np.arange(50, dtype=np.uint32), 400))
    assert len(compressed.symbols) + 2 * len(compressed.left) < 200
    rule_lengths = compressed.lengths[len(compressed.terminals) :]
    expected_lengths = (
        compressed.lengths[compressed.left] + compressed.lengths[compressed.right]
    )
    assert (
        rule_lengths.tolist() == expected_lengths.tolist() and rule_lengths.max() > 50
    )


@pytest.mark.parametrize("different, width", [(45_000, 2), (70_000, 4)])
def test_shard_round_trips_when_16_bit_symbols_are_exhausted(different, width):
    ids = np.tile(np.arange(different, dtype=np.uint32) * 3, 6)
    shard = token_store.Shard(
        np.array([1]), np.array([0, len(ids)]), grammar.compress(ids)
    )
    deserialized = token_store.Shard.from_bytes(shard.to_bytes()).grammar
    assert deserialized.symbols.itemsize == width and len(deserialized.symbols) < len(
        ids
    )
    assert np.array_equal(deserialized.decode(0, len(ids)), ids)


def test_detects_single_byte_corruption():
    ids = np.arange(9, dtype=np.uint32)
    serialized = token_store.Shard(
        np.array([1]), np.array([0, 9]), grammar.compress(ids)
    ).to_bytes()
    with pytest.raises(ValueError, match="damaged"):
        token_store.Shard.from_bytes(serialized[:90] + b"?" + serialized[91:])


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, awkward, vocabulary, plain_ids
):
    texts = [*awkward.items(), (3, "One"), (3, "Another")]
    store_dir = str(tmp_path / "a store%20")
    docs = create_documents_df(spark, [*texts, (None, "no id")])
    manifest = token_store.write_store(
        docs, store_dir, vocabulary, shard_tokens=300
    ).collect()
    assert len(manifest) > len({shard.file for shard in manifest}) > 1

    texts.sort(key=lambda row: (row[0], row[1] or ""))
    encoded_docs = [as_bytes(plain_ids(text)) for _, text in texts]
    starts = accumulate(
        (len(token_bytes) // 4 for token_bytes in encoded_docs), initial=0
    )
    actual = token_store.read_store(spark, store_dir).orderBy("start").collect()
    assert actual == [
        (doc_id, start, len(token_bytes) // 4, token_bytes)
        for (doc_id, _), start, token_bytes in zip(texts, starts, encoded_docs)
    ]

    for start, stop in [(250, 2600), (7, 8), (9, 9)]:
        chunks = (
            token_store.read_range(spark, store_dir, start, stop)
            .orderBy("start")
            .collect()
        )
        assert (
            b"".join(chunk.ids for chunk in chunks)
            == b"".join(encoded_docs)[4 * start : 4 * stop]
        )
    with pytest.raises(FileExistsError):
        token_store.write_store(docs, store_dir, vocabulary)


def test_query_reports_stored_offsets_lengths_and_checksums(
    spark, sample_dir, plain_ids
):
    ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


def test_empty_input_writes_empty_store(spark, tmp_path, no_docs, vocabulary):
    token_store.write_store(no_docs, str(tmp_path), vocabulary)
    assert token_store.read_store(spark, str(tmp_path)).collect() == []
