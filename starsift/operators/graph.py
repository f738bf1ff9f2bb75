"""Graph algorithms implemented with joins and aggregations.

A graph is a DataFrame of numeric ``node`` IDs and a DataFrame of edges from ``src`` to ``dst``.
Adjacency lists are never built: a high-degree node's edges are aggregated map-side, and adaptive
query execution splits its skewed join partitions. Each iteration is materialized to the shared
workspace.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.operators.iteration import repeated_join
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join
from starsift.sources.workspace import materialize

# Following a parent pointer costs one join on the nodes, far less than another pass over the edges.
STEPS_PER_PASS = 3
# If all nodes moved at once, neighbours would keep swapping communities.
MOVE_PROBABILITY_PERCENT = 70


class Graph(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def build_indexed_graph(ids: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph with one numeric node per distinct ``id``, keeping the ``edges`` between them.

    Numbers shuffle faster than strings. Node IDs depend only on the input IDs: each is a hash whose
    low byte resolves collisions. Duplicate edges are retained.
    """
    id_hash = shiftleft(xxhash64("id"), 8)
    node_id = id_hash + (
        row_number().over(Window.partitionBy(id_hash).orderBy("id")) - 1
    )
    nodes = materialize(ids.distinct().withColumn("node", node_id), "nodes")
    return Graph(nodes, _relabel_endpoints(edges, nodes))


def _relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel ``src`` and ``dst`` using a two-column (old, new) ``mapping``."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(mapping.toDF(endpoint, "new"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("new", endpoint)
        )
    return edges


def _to_undirected(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse_edge))).distinct()


def _apply_merge(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """Remap ``group`` using the (node, group) pairs in ``merge``; unmatched groups are unchanged."""
    joined = rows.join(merge.toDF("group", "next"), "group", "left")
    return joined.withColumn("group", coalesce("next", "group")).select(*rows.columns)


def _resolve_groups(nodes: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Assign each node its final ``group`` by composing the merges, last (smallest) first."""
    mappings = [nodes.withColumn("group", col("node")), *merges]
    return reduce(lambda acc, mapping: _apply_merge(mapping, acc), reversed(mappings))


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated node to a representative by following the lowest random ranks."""
    src_rank, dst_rank = (xxhash64(endpoint, lit(seed)) for endpoint in ("src", "dst"))
    lower_ranked = when(dst_rank < src_rank, col("dst")).otherwise(col("src"))
    parent = min_by(lower_ranked, least(src_rank, dst_rank))
    parents = materialize(
        edges.groupBy("src").agg(parent).toDF("node", "group"), "steps"
    )
    return reduce(_apply_merge, [parents] * STEPS_PER_PASS)


def connected_components(graph: Graph) -> DataFrame:
    """Return the nodes with a ``group`` ID identifying their weakly connected component.

    Uses randomized contraction: nodes merge into lower-ranked neighbours, with new random ranks on
    each pass. Every pass removes a constant fraction of the nodes, so even a long chain needs only
    a logarithmic number of passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_to_undirected(graph.edges), "edges")
    merges = []
    while not edges.isEmpty():
        merges.append(
            materialize(_find_representatives(edges, seed=len(merges)), "merges")
        )
        remaining = _relabel_endpoints(edges, merges[-1]).filter(
            col("src") != col("dst")
        )
        edges = materialize(remaining.distinct(), "edges")
    return _resolve_groups(graph.nodes, merges)


def page_rank(graph: Graph, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return the nodes with their PageRank ``score`` and ``in_degree``.

    Scores sum to 1: the score of dangling nodes (no outgoing edges) is redistributed uniformly.
    """
    edges = materialize(graph.edges.distinct(), "edges")
    degrees = union_all(
        [
            graph.nodes.select("node"),
            edges.select(col("src").alias("node"), lit(1).alias("out")),
            edges.select(col("dst").alias("node"), lit(1).alias("in")),
        ]
    )
    uniform_score = 1 / max(graph.nodes.count(), 1)
    scores = degrees.groupBy("node").agg(
        count("out").alias("out_degree"), count("in").alias("in_degree")
    )
    scores = materialize(scores.withColumn("score", lit(uniform_score)), "scores")
    with repeated_join(edges, "src") as join_edges:
        for _ in range(iterations):
            dangling_mass = (
                scores.filter(col("out_degree") == 0).agg(F.sum("score")).scalar()
            )
            contributions = join_edges(scores.withColumnRenamed("node", "src")).select(
                col("dst").alias("node"),
                (col("score") / col("out_degree")).alias("passed"),
            )
            incoming = (
                zeroifnull("passed") + coalesce(dangling_mass, lit(0.0)) * uniform_score
            )
            updated = (
                union_all([scores, contributions])
                .groupBy("node")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("out_degree", "in_degree", "passed")
                    )
                )
                .withColumn("score", (1 - damping) * uniform_score + damping * incoming)
            )
            scores = materialize(updated.drop("passed"), "scores")
    return graph.nodes.join(scores.drop("out_degree"), "node")


def _move_nodes(
    edges: DataFrame, assignments: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Assign sampled nodes to the current or neighbouring group with the best modularity gain."""
    is_sampled = pmod(xxhash64("src", lit(seed)), 100) < MOVE_PROBABILITY_PERCENT
    neighbour_groups = (
        edges.filter(is_sampled & (col("src") != col("dst")))
        .join(assignments.select(col("node").alias("dst"), "group"), "dst")
        .withColumnRenamed("src", "node")
    )
    candidates = (
        union_all([neighbour_groups, assignments.withColumn("weight", lit(0))])
        .groupBy("node", "degree", "group")
        .agg(F.sum("weight").alias("weight"), count_if(isnull("dst")).alias("is_own"))
    )
    volumes = assignments.groupBy("group").agg(F.sum("degree").alias("volume"))
    volume_without_node = col("volume") - col("is_own") * col("degree")
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    best_group = max_by("group", struct(gain, "group")).alias("group")
    return (
        lookup_join(candidates, volumes, "group")
        .groupBy("node", "degree")
        .agg(best_group)
    )


def communities(graph: Graph, tolerance: float = 1e-3, sweeps: int = 3) -> DataFrame:
    """Return the nodes with a ``group`` ID per Louvain community, treating edges as undirected.

    Each level runs ``sweeps`` rounds of local moves, then contracts the groups into the nodes of
    the next level (Blondel et al., "Fast unfolding of communities in large networks", 2008). Stops
    when a level improves modularity by no more than ``tolerance``. Nodes only move along edges, and
    sampling is hash-based, so the result is deterministic.
    """
    edges = materialize(_to_undirected(graph.edges), "edges").withColumn(
        "weight", lit(1)
    )
    total_weight = max(edges.count(), 1)
    merges = []
    prev_modularity = -math.inf
    internal_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    group_modularity = (
        col("inside") / total_weight - (col("degree") / total_weight) ** 2
    )
    while True:
        degrees = edges.groupBy("src").agg(
            F.sum("weight").alias("degree"), internal_weight.alias("inside")
        )
        degrees = materialize(degrees, "degrees")
        modularity = degrees.agg(F.sum(group_modularity)).first()[0] or 0.0
        if modularity <= prev_modularity + tolerance:
            return _resolve_groups(
                graph.nodes,
                merges[:-1] if modularity < prev_modularity - 1e-12 else merges,
            )
        prev_modularity = modularity
        edges = materialize(edges.join(degrees.drop("inside"), "src"), "edges")
        assignments = degrees.select(
            col("src").alias("node"), "degree", col("src").alias("group")
        )
        for sweep in range(sweeps):
            updated = _move_nodes(
                edges, assignments, total_weight, seed=len(merges) * sweeps + sweep
            )
            assignments = materialize(updated, "members")
        merges.append(assignments.select("node", "group"))
        grouped_edges = _relabel_endpoints(edges, merges[-1]).groupBy("src", "dst")
        edges = grouped_edges.agg(F.sum("weight").alias("weight"))
