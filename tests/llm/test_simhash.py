import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ratewright.llm import queries, simhash
from ratewright.llm.bk_tree import BKTree
from ratewright.llm.components import find_connected_components
from ratewright.sources.storage import stage
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
    split_words,
)


def compute_reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints, radius):
    components = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += [
                    n
                    for n in fingerprints
                    if (fingerprints[n] ^ fingerprints[doc_id]).bit_count() <= radius
                ]
    return components


def generate_random_walk_fingerprints(count):
    """Generate fingerprints by random bit flips, half within 16 bits to force bucket collisions."""
    rng, fingerprints = np.random.default_rng(3), [0]
    for step in range(count - 1):
        n_flips = rng.choice([0, 1, 2, 2, 3, 9])
        bits = rng.integers(0, 16 if step < count // 2 else 64, n_flips)
        fingerprints.append(fingerprints[-1] ^ sum({1 << int(bit) for bit in bits}))
    return rng.permutation(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_random_walk_fingerprints(900)
    indexed = np.unique(fingerprints[:600])
    probes = fingerprints[500:]
    tree, order = BKTree.build(indexed)
    levels = tree.search(probes, radius)
    actual = [pair for probe, node in levels for pair in zip(probe, order[node])]
    within_radius = np.bitwise_count(probes[:, None] ^ indexed) <= radius
    assert sorted(actual) == sorted(zip(*np.nonzero(within_radius)))


@pytest.mark.usefixtures("as_if_large")
def test_components_match_reference_with_skewed_shards(spark):
    fingerprints = generate_random_walk_fingerprints(600)
    fingerprints = np.concatenate([fingerprints, np.repeat(fingerprints[0], 300)])
    table = pa.table(
        {"doc_id": np.arange(900), "fingerprint": fingerprints.view(np.int64)}
    )
    result = simhash.with_components(
        stage(spark.createDataFrame(table)), radius=2, tree_nodes=8
    )
    components = {
        doc_id: row["component_id"] for doc_id, row in collect_by_id(result).items()
    }
    assert components == compute_reference_components(
        dict(enumerate(fingerprints.tolist())), 2
    )


def test_splits_near_duplicate_buckets_until_within_size_limit(spark):
    near_duplicates = stage(
        spark.range(2048).selectExpr("id AS node", "id AS fingerprint")
    )
    sizes = (
        simhash._assign_buckets(near_duplicates, 2, most_members=100)
        .groupBy("mask", "value")
        .count()
    )
    assert max(size for *_, size in sizes.collect()) <= 100


def test_long_chain_forms_single_connected_component(spark):
    edges = spark.range(1, 60).selectExpr("id AS node", "id + 1 AS other")
    assert sorted(find_connected_components(edges).collect()) == [
        (node, 1) for node in range(2, 61)
    ]


def test_query_matches_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    components = compute_reference_components(fingerprints, 2)
    assert sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_fingerprints_match_reference(awkward_docs, awkward):
    signed_fingerprints = simhash.fingerprints(awkward_docs).collect()
    actual = {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint in signed_fingerprints
    }
    assert actual == {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in awkward.items()
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 6000)
    texts = [
        (5, long_text),
        (2, long_text.upper() + " end"),
        (7, None),
        (8, " "),
        (9, "x"),
        (9, "x"),
    ]
    docs = create_documents_df(spark, [*texts, (None, "y")])
    deduped_df = simhash.without_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(collect_by_id(deduped_df)) == [
        2,
        7,
        9,
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []
