"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from listenlake.functions.common import decimal_literal
from listenlake.operators import graph, joins, ranking
from listenlake.operators.overlap import (
    apply_prefix_filter,
    generate_candidate_pairs,
    similar_sets,
)
from listenlake.sources.inputs import create_dataframe
from tests.support import sorted_rows

EDGES_SCHEMA = "source int, target int, share double"
SKEWED_KEYS = ["hot"] * 4 + ["", "a", "b"]


@pytest.fixture
def chance():
    return random.Random(7)


def test_first_per_key_sorts_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "📺", 1),
        (1, "～", None),
        (1, "～", 3),
        (None, None, None),
    ]
    df = create_dataframe(spark, rows, "key int, text string, number int")
    assert sorted_rows(ranking.first_per_key(df, ["key"], ["text", "number"])) == [
        rows[4],
        rows[3],
    ]


def test_exact_percentiles(spark, chance):
    rows = [
        (chance.choice(SKEWED_KEYS), chance.randint(-50, 50), 1 + n % 4)
        for n in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value, frequency in rows:
        values_by_key[key] += [value] * frequency
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "top": 100}
    df = create_dataframe(spark, rows, "key string, value int, n int")
    assert sorted_rows(
        ranking.exact_percentiles(df, ["key"], "value", "n", percentiles, 8)
    ) == [
        (
            key,
            *(
                sorted(group)[-(-len(group) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in sorted(values_by_key.items())
    ]


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_with_nearest_matches_brute_force(spark, chance, direction):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=10 * step) for step in range(-40, 40)
    ]
    rows = [
        (n, chance.choice(SKEWED_KEYS), chance.choice(timestamps), n % 9 == 0)
        for n in range(300)
    ]

    def find_nearest(key, timestamp):
        candidates = [
            ts for _, other_key, ts, is_marked in rows if is_marked and other_key == key
        ]
        if direction == "backward":
            return max((ts for ts in candidates if ts <= timestamp), default=None)
        return min((ts for ts in candidates if ts >= timestamp), default=None)

    df = create_dataframe(
        spark, rows, "n int, key string, time timestamp_ntz, marked boolean"
    )
    marker_ts = when(col("marked"), col("time"))
    result = joins.with_nearest(df, ["key"], "time", marker_ts, "nearest", direction)
    assert sorted_rows(result) == [(*row, find_nearest(row[1], row[2])) for row in rows]


def exact_page_rank(edges) -> dict:
    nodes = {
        node: n
        for n, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes[target], nodes[source]] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(nodes)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes), strict=True))


def test_page_rank_handles_hubs_dangling_nodes_and_cycles(spark, chance):
    adjacency = {node: {0, chance.randrange(1, 60)} - {node} for node in range(50)}
    adjacency |= {70: {71}, 71: {70}, 72: {70}, 80: {81}, 81: {82}, 82: {83}}
    edges = [
        (node, target, 1 / len(targets))
        for node, targets in adjacency.items()
        for target in targets
    ]
    scores = graph.page_rank(create_dataframe(spark, edges, EDGES_SCHEMA))
    assert dict(sorted_rows(scores)) == pytest.approx(exact_page_rank(edges), rel=1e-3)


def test_page_rank_raises_if_not_converged(spark):
    edges = [(0, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0)]
    with pytest.raises(RuntimeError, match="6 steps"):
        graph.page_rank(create_dataframe(spark, edges, EDGES_SCHEMA), max_steps=6)


def test_connected_components_of_long_chain_star_and_ring(spark, chance):
    nodes = chance.sample(range(1_000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    ring = nodes[490:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
    ]
    components = graph.connected_components(
        create_dataframe(spark, edges, "a int, b int")
    )
    assert sorted_rows(components) == sorted(
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize("common_above", [0, 6, 1_000])
def test_similar_sets_matches_brute_force(spark, chance, common_above):
    sets = {
        set_id: {
            *chance.sample(
                range(set_id % 4 * 20, set_id % 4 * 20 + 40), chance.randint(0, 30)
            )
        }
        | {*chance.sample(range(-6, 0), chance.randint(3, 6)), -7}
        for set_id in range(40)
    }
    expected = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b])) >= 5
        and overlap * 5 >= len(sets[a] | sets[b])
    ]
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ] * 2
    df = create_dataframe(spark, memberships, "set int, member int")
    assert len(expected) > 50
    assert sorted_rows(similar_sets(df, 5, 0.2, common_above)) == expected


def test_shared_accounts_of_equal_degree_add_no_candidate_pairs(spark):
    # Each show has five shared accounts, and shares one of its other listeners with the next show.
    memberships = spark.range(20_000).selectExpr(
        "id div 20 AS set",
        "if(id % 20 < 5, -1 - id % 20, id div 20 * 14 + id % 20) AS member",
    )
    assert (
        generate_candidate_pairs(
            apply_prefix_filter(memberships, 5, decimal_literal(0.2), common_above=32)
        ).count()
        == 999
    )
