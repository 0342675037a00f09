import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewright.llm import neighbours, queries
from ratewright.sources.storage import stage


def create_vectors_df(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
        "shard": pa.array(["clash"] * len(rows), pa.string()),
    }
    return stage(spark.createDataFrame(pa.table(columns)))


def compute_recall(results, vectors, query_ids, count):
    """Check the results' scores and ordering, then return recall against a brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:count]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, count + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        hits += len({row.vec_id for row in rows} & set(expected_ids))
    return hits / (count * len(query_ids))


def test_closeness_converts_to_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(30)[:6] for _ in range(40)], np.int16)
    ranks = np.full((40, 30), 6)
    np.put_along_axis(ranks, prefixes, np.arange(6), axis=1)
    closeness = neighbours._InvertedIndex(prefixes, 30).closeness(prefixes[0].tolist())
    assert (6 * 7 - 2 * closeness).tolist() == np.abs(ranks - ranks[0]).sum(
        axis=1
    ).tolist()


def test_nearest_vectors_recall_is_at_least_90_percent(spark, large_sample_dir):
    table = pq.read_table(large_sample_dir / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_vectors(spark, large_sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_with_unequal_norms_and_duplicates_across_shards(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9000, 32)) * rng.lognormal(0, 0.5, (9000, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    index = neighbours.build_index(vectors_df, shard_vectors=3000)
    queries_df = vectors_df.where("vec_id < 60")
    recall = compute_recall(
        neighbours.search(index, queries_df, 10).collect(), vectors, range(60), 10
    )
    assert index.shards == 3 and recall >= 0.9
    assert neighbours.recall(index, queries_df, 10) == pytest.approx(recall)


@pytest.mark.parametrize(
    "shards, asked, blocks",
    [(1, 0, 1), (1, 2**12, 4), (50, 2**15, 4), (1000, 2**20, 32)],
)
def test_query_block_count_grows_only_for_memory_or_parallelism(shards, asked, blocks):
    index = neighbours.PermutationIndex(None, np.zeros((8, 64)), 4, shards)
    assert neighbours._choose_block_count(index, asked, tasks=200) == blocks


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-3.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    )
    results = sorted(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, 20).collect()
    )
    assert results[:3] == [(1, 1, 3, 4.0), (1, 2, 4, 4.0), (1, 3, 2, -3.0)]
    assert len(results) == 4 * 3


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, 5).collect()
        == []
    )
