import math

import numpy as np
import pytest

from listenlake.llm.multiprobe import LshConfig, ShardIndex
from listenlake.llm.neighbours import nearest_neighbours
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_points(distribution: str, count: int = 3_000) -> np.ndarray:
    rng = np.random.default_rng(2)
    points = rng.normal(size=(count, 32))
    if distribution == "clustered":
        points = points / 4 + rng.normal(size=(60, 32))[np.arange(count) % 60]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return (
        points * rng.lognormal(size=(count, 1)) if distribution == "uneven" else points
    )


def exact_neighbours(points: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(points @ points[query_id]), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


@pytest.mark.parametrize(
    ("kind", "most_compared"), [("clustered", 0.15), ("even", 0.8), ("uneven", 1)]
)
def test_multiprobe_meets_recall_target_without_full_scan(kind, most_compared):
    points = generate_points(kind)
    index = ShardIndex(points, 20, LshConfig())
    results = [
        index.search(points[query_id], np.array([query_id])) for query_id in range(40)
    ]
    hits = [
        len({*top_k} & {*exact_neighbours(points, n, 20)})
        for n, (top_k, *_) in enumerate(results)
    ]
    assert np.mean(hits) / 20 >= 0.93
    assert np.mean(
        [num_compared for *_, num_compared in results]
    ) < most_compared * len(points)


def test_falls_back_to_exact_search_with_too_few_probes():
    points = generate_points("even", 500)
    index = ShardIndex(points, 5, LshConfig(tables=1, probes=2))
    top_k, _, num_compared = index.search(points[0], np.array([0]))
    assert (top_k.tolist(), num_compared) == (exact_neighbours(points, 0, 5), 499)


def test_shards_and_blocks_are_merged_with_exact_scores(spark):
    points = generate_points("uneven", 1_000)
    vectors = create_dataframe(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = sorted_rows(nearest_neighbours(queries, vectors, shard_values=12_000))
    assert [row[:2] for row in neighbours] == [
        (n, rank) for n in range(0, 1000, 20) for rank in range(1, 21)
    ]
    assert [row[3] for row in neighbours] == pytest.approx(
        [points[n] @ points[m] for n, _, m, _ in neighbours]
    )
    assert (
        np.mean([m in exact_neighbours(points, n, 20) for n, _, m, _ in neighbours])
        >= 0.93
    )


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        *5 * [(2, [2.0, 5.0])],
        (1, [-1.0, 1e-300]),
    ]
    rows += [(None, [9.0, 9.0]), (4, [9.0, 9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_conflicting_columns(
        create_dataframe(spark, rows, VECTORS_SCHEMA), "shard", "cell", "score"
    )
    queries = vectors.filter("vec_id = 0 OR vec_id >= 4")
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert (
        sorted_rows(nearest_neighbours(queries.union(queries), vectors, k=3))
        == expected
    )
    assert sorted_rows(nearest_neighbours(queries, vectors, k=20)) == expected
    assert nearest_neighbours(queries, vectors.limit(0)).isEmpty()
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty()
