"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. The 64 bits are split into ``radius + 1`` blocks,
so two fingerprints within the Hamming radius match on at least one block. Each fingerprint is
assigned to one bucket per block, keyed by the block's value, so every matching pair shares a
bucket. Oversized buckets are split recursively on their remaining bits until all fit the limit.

Buckets are hash-partitioned into shards of one or a few trees. Each tree is joined to the
fingerprints in its shard that must probe it, using a broadcast join if the trees fit within the
broadcast limit and a shuffle join otherwise.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from ratewright.llm import arrays
from ratewright.llm.bk_tree import BKTree
from ratewright.llm.components import find_connected_components, union_pairs
from ratewright.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    materialize,
    deduplicate_by_id,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.operators.sizing import get_shuffle_partitions

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

# Shards are sized to fill half a tree. Buckets larger than TREES_PER_BUCKET trees are split.
TREE_NODES = 2048
TREES_PER_BUCKET = 4
BUCKET_KEYS = ["mask", "value"]

# Limit memory use per search step and when hashing very long texts.
PROBE_BATCH_SIZE = 512
SHINGLE_BATCH_SIZE = 1 << 18


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts are linked
    like any other, and texts are never truncated. Rows are deduplicated by id, and rows with a null
    id are dropped. Empty input produces empty output. Other columns are ignored.
    """
    fingerprints_df = materialize(fingerprints(deduplicate_by_id(docs), shingle_words))
    return with_components(fingerprints_df, radius, tree_nodes)


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the lowest-id document of each ``find_near_duplicates`` component, with all columns."""
    docs = deduplicate_by_id(docs)
    components = with_components(materialize(fingerprints(docs, shingle_words)), radius)
    duplicates = materialize(
        components.where("doc_id <> component_id").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def with_components(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Add ``component_id`` to materialized (``doc_id``, ``fingerprint``) rows with unique ids."""
    nodes = materialize(summarize(fingerprints_df, ["fingerprint"], node="min(doc_id)"))
    roots = find_connected_components(
        _find_links(_build_trees(nodes, radius, tree_nodes), radius)
    )
    components = join_lookup(nodes, roots, ["node"])
    components = materialize(
        components.selectExpr("fingerprint", "coalesce(root, node) AS component_id")
    )
    joined = join_lookup(fingerprints_df, components, ["fingerprint"], "inner")
    return joined.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    word_bytes, offsets, n_words = arrays.split_on_whitespace(texts)
    normalized = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes().lower()
    offsets += np.arange(len(offsets))
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_idx = arrays.parent_indices(n_shingles)
    first_word = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words)[:-1], n_shingles
    )
    starts = offsets[first_word]
    ends = offsets[first_word + np.minimum(n_words, shingle_words)[text_idx]] - 1

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(text_idx), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = [xxh64_intdigest(normalized[start:end], SEED) for start, end in bounds]
        for byte_idx, values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            counts = np.bincount(
                text_idx[batch] * 256 + values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += counts.reshape(-1, 256) @ byte_to_bits.astype(
                float
            )
    is_set = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(is_set, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _assign_buckets(nodes: DataFrame, radius: int, most_members: int) -> DataFrame:
    """Assign fingerprints to buckets whose members share the same ``value`` under a ``mask``."""
    finalized = []
    bucketed = _split_buckets(derive(nodes, mask="0L"), [0], radius)
    while True:
        sizes = summarize(bucketed, BUCKET_KEYS, members="count(*)")
        oversized = materialize(
            sizes.where(f"members > {most_members}").select(*BUCKET_KEYS)
        )
        # Safe to collect: each split only multiplies the number of distinct masks by radius + 1.
        if not (
            masks := [row.mask for row in oversized.select("mask").distinct().collect()]
        ):
            return reduce(DataFrame.unionByName, finalized, bucketed)
        finalized.append(join_lookup(bucketed, oversized, BUCKET_KEYS, "anti"))
        oversized_members = join_lookup(bucketed, oversized, BUCKET_KEYS, "semi")
        bucketed = materialize(
            _split_buckets(oversized_members, masks, radius).distinct()
        )


def _split_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    map_entries = ", ".join(
        f"{mask}L, array({_extended_masks_sql(mask, radius + 1)})" for mask in masks
    )
    exploded = derive(members, mask=f"explode(map({map_entries})[mask])")
    return derive(exploded, value="fingerprint & mask")


def _extended_masks_sql(mask: int, n_blocks: int) -> str:
    """Return SQL literals for ``mask`` extended by each of ``n_blocks`` blocks of unset bits."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    block_masks = (
        sum(1 << bit for bit in free_bits[block::n_blocks]) for block in range(n_blocks)
    )
    return ", ".join(
        f"{((mask | block_mask) + 2**63) % 2**64 - 2**63}L"
        for block_mask in block_masks
    )


def _build_trees(nodes: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Return one row per BK-tree, with ``fingerprints``, ``nodes`` and ``edges`` in tree order."""
    # A bucket with at most radius free bits cannot be split, but has at most 2**radius members.
    bucketed = _assign_buckets(
        nodes, radius, max(TREES_PER_BUCKET * tree_nodes, 2**radius)
    )
    n_shards = 2 * bucketed.count() // tree_nodes + 1
    bucketed = derive(bucketed, shard=f"pmod(xxhash64(mask, value), {n_shards})").drop(
        *BUCKET_KEYS
    )
    tree_counts = summarize(bucketed, ["shard"], trees=f"ceil(count(*) / {tree_nodes})")
    bucketed = join_lookup(
        bucketed, materialize(tree_counts.where("trees > 1")), ["shard"]
    )
    bucketed = derive(
        bucketed, tree="pmod(xxhash64(fingerprint), coalesce(trees, 1))"
    ).drop("trees")
    schema = "shard long, tree long, fingerprints binary, nodes binary, edges binary"
    return materialize(
        bucketed.groupBy("shard", "tree").applyInArrow(_build_tree, schema)
    )


def _build_tree(members: pa.Table) -> pa.Table:
    members = members.take(np.unique(members["node"], return_index=True)[1])
    tree, order = BKTree.build(members["fingerprint"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": members["shard"][:1],
            "tree": members["tree"][:1],
            "fingerprints": [tree.fingerprints.tobytes()],
            "nodes": [members["node"].to_numpy()[order].tobytes()],
            "edges": [tree.edges.tobytes()],
        }
    )


def _find_links(trees: DataFrame, radius: int) -> DataFrame:
    """Return enough links to preserve connectivity: at most one per fingerprint and probed tree."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                yield _find_spanning_links(batch[row : row + 1].to_pylist()[0], radius)

    probes = trees.selectExpr(
        "shard", "tree AS home", "fingerprints AS probes", "nodes AS probers"
    )
    probes = probes.repartition(get_shuffle_partitions(trees), "shard", "home")
    tree_pairs = join_lookup(probes, trees, ["shard"], "inner").where("home <= tree")
    return map_batches(tree_pairs, search_trees, "node long, other long")


def _find_spanning_links(tree_pair: dict, radius: int) -> Columns:
    probes, candidates = (
        np.frombuffer(tree_pair[name], np.uint64) for name in ("probes", "fingerprints")
    )
    tree = BKTree(candidates, np.frombuffer(tree_pair["edges"], np.int64))
    members = np.frombuffer(tree_pair["probers"] + tree_pair["nodes"], np.int64)
    ids, inverse = np.unique(members, return_inverse=True)
    roots = np.arange(len(ids))
    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        for probe, node in tree.search(
            probes[batch_start : batch_start + PROBE_BATCH_SIZE], radius
        ):
            union_pairs(
                roots, inverse[batch_start + probe], inverse[len(probes) + node]
            )
    linked = np.flatnonzero(roots != np.arange(len(ids)))
    return {"node": ids[linked], "other": ids[roots[linked]]}
