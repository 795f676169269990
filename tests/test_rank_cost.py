"""Test that the adjacency lists joined in each PageRank iteration stay short, even for hub nodes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from listenlake.operators import graph
from listenlake.sources.scratch import materialize


def test_hub_adjacency_list_is_split_without_losing_edges(spark):
    edges = spark.range(1, 2_001).selectExpr(
        "0L AS source", "id AS target", "1 / 2000 AS share"
    )
    adjacency_lists = graph._build_adjacency_lists(
        edges, materialize(graph._index_nodes(edges))
    )
    lengths = [length for (length,) in adjacency_lists.select(size("links")).collect()]
    assert (len(lengths), sum(lengths)) == (2_000 + 8, 2_000 + 2_001)
    assert max(lengths) < 400
    assert adjacency_lists.select(inline("links")).agg(F.sum("share")).first()[
        0
    ] == pytest.approx(1)
