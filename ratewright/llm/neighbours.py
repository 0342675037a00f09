"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots (Amato and Savino, 2008).
Vectors with similar directions rank the pivots similarly, as measured by Spearman's footrule. The
index is split into shards of bounded size, each with one posting list per pivot. A query reads only
the posting lists of its own pivots, ranks the shard by footrule distance, and reranks the top
candidates by exact inner product.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratewright.llm import arrays
from ratewright.llm.frames import (
    Columns,
    bounded_sample,
    map_batches,
    materialize,
    deduplicate_by_id,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.sizing import get_shuffle_partitions

NUM_PIVOTS = 1024
PREFIX_LENGTH = 64

# Vectors sampled per pivot for pivot selection. Only this sample is collected to the driver.
SAMPLE_PER_PIVOT = 4

# Approximate limits on vectors and total components per shard. Each task searches one shard for one
# block of queries. Larger shards need a smaller fraction of their vectors reranked.
SHARD_VECTORS = 1 << 15
SHARD_COMPONENTS = 1 << 22

# Minimum block size when splitting queries to increase parallelism.
MIN_BLOCK_QUERIES = 1024
BATCH_ROWS = 1024

# Size of the first reranking step: candidates per requested neighbour, and the overall minimum.
FIRST_STEP_FACTOR = 8
MIN_FIRST_STEP = 128

NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"

# Takes a shard and a block of queries, and yields each query's candidate indices and scores.
ScanFunction = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A sharded index of vectors by their nearest pivots.

    ``entries`` has the columns ``vec_id``, ``embedding``, ``permutation`` and ``shard``.
    """

    entries: DataFrame
    pivots: np.ndarray
    prefix: int
    shards: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate (vec_id, embedding) rows by id and keep only finite, non-zero vectors."""
    typed_vectors = vectors.selectExpr(
        "BIGINT(vec_id)", "CAST(embedding AS array<double>)"
    )
    is_finite = "forall(embedding, value -> abs(value) < DOUBLE('Infinity'))"
    is_valid = f"{is_finite} AND exists(embedding, value -> value <> 0)"
    return deduplicate_by_id(typed_vectors, "vec_id").where(is_valid)


def build_index(
    vectors: DataFrame,
    pivots: int = NUM_PIVOTS,
    prefix: int = PREFIX_LENGTH,
    shard_vectors: int = SHARD_VECTORS,
) -> PermutationIndex:
    """Select up to ``pivots`` pivots and index each valid vector by its ``prefix`` nearest ones."""
    vectors = filter_valid_vectors(vectors)
    sample = bounded_sample(vectors, "vec_id", SAMPLE_PER_PIVOT * pivots).toArrow()
    pivot_vectors = _select_farthest_pivots(
        _normalize_rows(_to_matrix(sample["embedding"])), pivots
    )
    prefix = max(1, min(prefix, len(pivot_vectors) // 2))
    entries = materialize(_with_permutations(vectors, pivot_vectors, prefix))
    n_shards = _parts(entries.count(), shard_vectors, pivot_vectors.shape[1])
    entries = derive(entries, shard=f"pmod(hash(vec_id), {n_shards})")
    return PermutationIndex(entries, pivot_vectors, prefix, n_shards)


def search(index: PermutationIndex, queries: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the same columns as
    the indexed vectors, and a query never matches the vector with its own id. The score is the
    double-precision inner product, with ties broken by ascending id. The candidate set is uncapped:
    it doubles until a full step leaves the top results unchanged.

    Vectors that are null, empty, zero, or have a null or non-finite component are dropped, as are
    rows with a null id. Rows are deduplicated by id, and shorter vectors are zero-padded. Empty
    input yields empty output. Other columns are ignored.
    """
    scan = partial(
        _scan_by_footrule, pivots=len(index.pivots), prefix=index.prefix, count=count
    )
    return _search_in_blocks(index, queries, count, scan)


def recall(index: PermutationIndex, queries: DataFrame, count: int) -> float | None:
    """Return the fraction of exact neighbours that ``search`` finds, or None if there are none."""
    ground_truth = _search_in_blocks(index, queries, count, _scan_brute_force).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(
        search(index, queries, count), ["query_id", "vec_id"], "left"
    )
    return summarize(joined, [], recall="avg(INT(rank IS NOT NULL))").first().recall


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack embeddings as the rows of a zero-padded matrix.

    Components beyond ``dim`` are truncated, since they would only be multiplied by zeros.
    """
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max(initial=dim or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(embeddings)
    return matrix[:, :dim]


def _norms(matrix: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, scaling first to avoid overflow and underflow when squaring."""
    scale = np.maximum(np.abs(matrix).max(axis=1), np.finfo(float).tiny)
    return scale * np.maximum(np.linalg.norm(matrix / scale[:, None], axis=1), 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so duplicate vectors yield only one pivot."""
    pivot_idx = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(pivot_idx) < count and max_similarity.min(initial=1) < 1 - 1e-12:
        pivot_idx.append(max_similarity.argmin())
        np.maximum(max_similarity, sample @ sample[pivot_idx[-1]], out=max_similarity)
    return sample[pivot_idx]


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    def compute_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches if len(pivots) else ():
            for start in range(0, len(batch), BATCH_ROWS):
                rows = batch[start : start + BATCH_ROWS]
                distances = (
                    -_normalize_rows(_to_matrix(rows["embedding"], pivots.shape[1]))
                    @ pivots.T
                )
                nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
                order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
                nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int16)
                yield {
                    "vec_id": rows["vec_id"],
                    "embedding": rows["embedding"],
                    "permutation": arrays.to_list_array(
                        nearest.ravel(), prefix * np.arange(len(rows) + 1)
                    ),
                }

    schema = "vec_id long, embedding array<double>, permutation array<short>"
    return map_batches(vectors, compute_permutations, schema)


def _parts(n_vectors: int, max_vectors: int, dim: int) -> int:
    """Return the number of partitions needed for each one to fit in a task's memory."""
    return max(
        1, math.ceil(n_vectors / max(1, min(max_vectors, SHARD_COMPONENTS // dim)))
    )


def _choose_block_count(index: PermutationIndex, n_queries: int, tasks: int) -> int:
    """Choose the fewest query blocks that memory and the target parallelism ``tasks`` allow.

    Fewer blocks are cheaper because the index is shuffled once per block.
    """
    dim = index.pivots.shape[1]
    blocks_for_parallelism = min(
        math.ceil(tasks / index.shards), _parts(n_queries, MIN_BLOCK_QUERIES, dim)
    )
    return max(blocks_for_parallelism, _parts(n_queries, SHARD_VECTORS, dim))


def _search_in_blocks(
    index: PermutationIndex, queries: DataFrame, count: int, scan: ScanFunction
) -> DataFrame:
    """Run ``scan`` on every (shard, query block) pair and merge the top results across shards."""
    queries = materialize(
        _with_permutations(filter_valid_vectors(queries), index.pivots, index.prefix)
    )
    n_blocks = _choose_block_count(
        index, queries.count(), get_shuffle_partitions(queries)
    )
    queries = derive(queries, block=f"pmod(hash(vec_id), {n_blocks})")
    queries = derive(queries, shard=f"explode(sequence(0, {index.shards - 1}))")
    entries = derive(index.entries, block=f"explode(sequence(0, {n_blocks - 1}))")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        results = [(ids[:0], ids[:0], np.zeros(0))]
        scan_results = scan(shard, block) if len(shard) and len(block) else ()
        for query_id, (candidates, scores) in zip(
            block["vec_id"].to_numpy(), scan_results
        ):
            top_k = _top_k_indices(candidates, scores, count + 1)
            top_k = top_k[ids[candidates[top_k]] != query_id][:count]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    cogrouped = entries.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    ranked = derive(
        cogrouped.applyInArrow(search_shard, NEIGHBOURS_SCHEMA),
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.where(f"rank <= {count}").select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_indices(
    candidates: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the top scores, descending, breaking ties by the smaller candidate."""
    top_idx = np.flatnonzero(scores >= np.sort(scores)[-min(count, len(scores))])
    return top_idx[np.lexsort([candidates[top_idx], -scores[top_idx]])[:count]]


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each vector with ``query``.

    Unlike a matrix product, this sums every row in the same order, so duplicates tie exactly.
    """
    return np.einsum("ij,j->i", vectors, query)


def _scan_brute_force(
    shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _to_matrix(shard["embedding"])
    for query in _to_matrix(block["embedding"], vectors.shape[1]):
        yield np.arange(len(vectors)), _inner_products(vectors, query)


def _scan_by_footrule(
    shard: pa.Table, block: pa.Table, pivots: int, prefix: int, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _to_matrix(shard["embedding"])
    inverted_index = _InvertedIndex(
        _to_matrix(shard["permutation"]).astype(np.int16), pivots
    )
    # sqrt(closeness) grows roughly linearly with cosine similarity, from this baseline for
    # unrelated vectors. Scaling by the norm estimates the inner product; with equal norms, the
    # ranking matches the footrule order.
    baseline = math.sqrt((prefix + 1) * (2 * prefix + 1) * prefix / (6 * pivots))
    norms = _norms(vectors)
    norms = (norms / norms.max()).astype(np.float32)
    queries = _to_matrix(block["embedding"], vectors.shape[1])
    for query, permutation in zip(queries, block["permutation"].to_pylist()):
        approx_scores = norms * (
            np.sqrt(inverted_index.closeness(permutation)) - baseline
        )
        yield _rerank(vectors, query, approx_scores, count + 1)


class _InvertedIndex:
    """Posting lists that map each pivot to the vectors whose prefix contains it.

    Each posting has a weight (its height): the prefix length minus the pivot's zero-based rank. A
    pivot outside a prefix is treated as ranked immediately after it. The footrule distance between
    two prefixes is then ``prefix * (prefix + 1) - 2 * closeness``, where closeness sums the smaller
    of the two weights over all shared pivots. Only shared pivots therefore need to be visited.
    """

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._prefix = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        offsets = np.cumsum(np.bincount(permutations.ravel(), minlength=pivots))[:-1]
        self._members = np.split(postings // self._prefix, offsets)
        self._heights = np.split(
            (self._prefix - postings % self._prefix).astype(np.int16), offsets
        )

    def closeness(self, permutation: list[int]) -> np.ndarray:
        postings = [self._members[pivot] for pivot in permutation]
        weights = np.concatenate([self._heights[pivot] for pivot in permutation])
        query_weights = np.repeat(
            np.arange(self._prefix, 0, -1, dtype=np.int16), list(map(len, postings))
        )
        closeness = np.zeros(self._size, np.float32)
        np.add.at(
            closeness,
            np.concatenate(postings),
            np.minimum(weights, query_weights).astype(np.float32),
        )
        return closeness


def _rerank(
    vectors: np.ndarray, query: np.ndarray, approx_scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact scores for the candidates with the highest approximate scores.

    The candidate set doubles each step until no new candidate enters the top ``count``.
    """
    thresholds = np.sort(approx_scores)
    is_scored = np.zeros(len(approx_scores), bool)
    candidates = np.zeros(0, np.int64)
    scores = np.zeros(0)
    while len(candidates) < len(approx_scores):
        prev_count = len(candidates)
        target_count = max(2 * prev_count, FIRST_STEP_FACTOR * count, MIN_FIRST_STEP)
        new_candidates = np.flatnonzero(
            (approx_scores >= thresholds[-min(target_count, len(thresholds))])
            > is_scored
        )
        is_scored[new_candidates] = True
        candidates = np.concatenate([candidates, new_candidates])
        scores = np.concatenate(
            [scores, _inner_products(vectors.take(new_candidates, axis=0), query)]
        )
        if (_top_k_indices(candidates, scores, count) < prev_count).all():
            break
    return candidates, scores
