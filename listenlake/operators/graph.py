"""PageRank and connected components, implemented as joins and aggregations over an edge list.

Both checkpoint their state periodically, so losing an executor only requires recomputing a few
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from listenlake.operators.joins import lookup
from listenlake.sources.scratch import MaterializationScope

# Target adjacency list length. A high-degree node's outgoing edges are split across many lists.
_LINKS_PER_LIST = 256


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    checkpoint_interval: int = 6,
    max_steps: int = 600,
) -> DataFrame:
    """Compute the PageRank `score` of every `node` from edges with `source`, `target` and `share`.

    Each source's shares must sum to 1; dangling nodes distribute their score uniformly to all
    nodes. The scores solve x = 1 + damping * inflow(x) and are normalised to sum to 1 at the end,
    which avoids a global sum in every iteration. Once all deltas of x in an iteration are within
    `tolerance` of each other and of 0, each score's relative error is at most about `tolerance`.

    Nodes are indexed and adjacency lists are built once, so each iteration sorts and joins about
    one row per node instead of one per edge.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    agg_exprs = (
        (1 + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(col("own"), col("score"))).alias("previous"),
        bool_or("passes_on").alias("passes_on"),
    )
    with MaterializationScope() as scope:
        edges = scope.keep(edges.select("source", "target", "share"))
        node_ids = scope.keep(_index_nodes(edges))
        adjacency = scope.advance(edges, _build_adjacency_lists(edges, node_ids))
        scores = checkpoint = node_ids.select("number", lit(1.0)).toDF(
            "source", "score"
        )
        for _ in range(0, max_steps, checkpoint_interval):
            for _ in range(checkpoint_interval):
                joined = lookup(
                    adjacency, scores.select("source", "score"), "source", "inner"
                )
                contributions = joined.select("score", inline("links"))
                scores = contributions.groupBy(col("target").alias("source")).agg(
                    *agg_exprs
                )
            checkpoint = scope.advance(checkpoint, scores)
            num_nodes, total_mass, non_dangling_mass, delta_range = checkpoint.agg(
                count("*"),
                F.sum("score"),
                F.sum(when(col("passes_on"), col("score"))),
                expr(
                    "greatest(max(score - previous), 0) - least(min(score - previous), 0)"
                ),
            ).first()
            if num_nodes == 0 or delta_range <= tolerance:
                normalised = col("score") / lit(total_mass)
                result = checkpoint.join(
                    node_ids.withColumnRenamed("number", "source"), "source"
                )
                return scope.hand_over(
                    scope.keep(result.select("node", normalised.alias("score")))
                )
            # At the fixed point, the score mass lost per iteration equals the mass added. Rescaling
            # to enforce this removes the slowest-decaying error component.
            scale = num_nodes / (total_mass - damping * non_dangling_mass)
            scores = checkpoint.select("source", (col("score") * scale).alias("score"))
    raise RuntimeError(f"PageRank did not come within {tolerance} in {max_steps} steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root `node` with the root (smallest node) of its `component`.

    `edges` is an undirected, two-column edge list. This is the large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
    logarithmic in path length, and a node's neighbours are never collected into a list.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "other"
    )
    with MaterializationScope() as scope:
        graph = scope.keep(edges.select(*endpoints).filter("node != other").distinct())
        while not _is_star_forest(graph):
            graph = scope.advance(graph, _small_star(_large_star(graph)))
        return scope.hand_over(graph).withColumnRenamed("other", "component")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with its out-degree and an id that is stable only once materialized."""
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(count_if(col("end") == 0).alias("outgoing"))
    return nodes.withColumn("number", monotonically_increasing_id())


def _build_adjacency_lists(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Collect `links` per `source` id. Zero-weight self-loops keep all nodes in every iteration."""
    sources = node_ids.toDF("source", "outgoing", "from")
    targets = node_ids.select("node", "number").toDF("target", "to")
    salt = pmod(xxhash64("to"), ceil(col("outgoing") / _LINKS_PER_LIST))
    indexed = lookup(
        lookup(edges, sources, "source", "inner"), targets, "target", "inner"
    )
    salted = indexed.select("from", salt, "to", "share").toDF(
        "source", "part", "target", "share"
    )
    self_loops = node_ids.selectExpr(
        *("number AS source", "0L AS part", "number AS target", "0D AS share"),
        *("true AS own", "outgoing > 0 AS passes_on"),
    )
    grouped = salted.unionByName(self_loops, allowMissingColumns=True).groupBy(
        "source", "part"
    )
    edge = struct("target", "share", "own", "passes_on")
    return grouped.agg(collect_list(edge).alias("links")).drop("part")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("smallest")
    )
    return lookup(edges, smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_smallest_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return larger.select("other", "smallest").toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    new_edges = _with_smallest_neighbour(edges).select(source, "smallest")
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    summary = neighbours.agg(
        F.min("other").alias("smallest"), count("*").alias("neighbours")
    )
    return summary.filter("smallest < node AND neighbours > 1").isEmpty()
