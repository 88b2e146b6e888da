"""Connected components of members that share groups, without enumerating member pairs."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit, xxhash64

from haulmail.operators.joins import lookup_join
from haulmail.sources.workspace import materialize

# Pickle the Arrow UDF below by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_COLUMNS = ("one", "other")
# Number of Arrow batches a task holds in memory at a time (a million edges by default).
_BATCHES_PER_BLOCK = 100
# Approximate minimum number of edges per task. Larger blocks merge more nodes per iteration.
_EDGES_PER_TASK = 250_000


def cluster_members(memberships: DataFrame) -> DataFrame:
    """Cluster members that are transitively connected through shared groups.

    Args:
        memberships: String columns ``member`` and ``group``. Duplicate rows are allowed, and a
            member without groups has a null ``group``.

    Returns:
        ``(member, cluster, members, groups)``: for each member, the smallest member of its cluster
        and the cluster's member and group counts.
    """
    # Members and groups are nodes of the same graph, distinguished by a one-letter prefix.
    edges = memberships.selectExpr(
        "'m' || member AS one", "coalesce('g' || group, 'm' || member) AS other"
    )
    nodes = connected_components(edges).selectExpr(
        "if(node LIKE 'm%', substr(node, 2), null) AS member", "component"
    )
    cluster_stats = nodes.groupBy("component").agg(
        F.min("member").alias("cluster"),
        count("member").alias("members"),
        count_if(isnull("member")).alias("groups"),
    )
    return lookup_join(
        nodes.where("member IS NOT NULL"), cluster_stats, ["component"]
    ).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(one, other)`` edges; a component ID is one of its nodes.

    Each iteration merges every node into the lowest-hashed node it is known to reach. In hash
    order even a long chain shrinks by a constant factor each time, so the number of iterations is
    logarithmic and their cost falls geometrically (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Contraction repeats until no edges remain.
    """
    edges = materialize(edges.distinct(), "edges")
    leader_mappings = [_find_leaders(edges, step=0)]
    while not (edges := _contract_edges(edges, leader_mappings[-1])).isEmpty():
        leader_mappings.append(_find_leaders(edges, step=len(leader_mappings)))

    components = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        resolved = lookup_join(leaders, components.toDF("leader", "final"), ["leader"])
        components = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    if len(leader_mappings) > 1:
        components = materialize(components, "components")
    return components.toDF("node", "component")


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index reachable from each node through the given undirected edges."""
    # Vectorized union-find: link each root to a lower one, then apply path compression.
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Return ``(node, leader)`` with each node's lowest-ranked candidate across all edge blocks."""
    coalesced = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    ranked = coalesced.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(step), endpoint)
            for endpoint in _EDGE_COLUMNS
        }
    )
    node_type = edges.schema["one"].dataType.simpleString()
    candidates = ranked.mapInArrow(
        _iter_leader_candidates, f"node {node_type}, leader {node_type}, rank bigint"
    )
    leaders = candidates.groupBy("node").agg(
        expr("min(struct(rank, leader)).leader AS leader")
    )
    return materialize(leaders, "leaders")


def _iter_leader_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield _find_block_leaders(pa.Table.from_batches(block))


def _find_block_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Return the lowest-ranked node reachable from each node within one block of edges."""
    endpoints = pa.chunked_array(
        edges["one"].chunks + edges["other"].chunks
    ).combine_chunks()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["one_rank"], edges["other_rank"]])
    rank_order = np.argsort(ranks)
    root = min_reachable_nodes(*np.split(np.argsort(rank_order)[codes], 2), len(ranks))
    nodes = encoded.dictionary.take(rank_order)
    candidates = {
        "node": nodes,
        "leader": nodes.take(root),
        "rank": ranks[rank_order][root],
    }
    return pa.record_batch(candidates)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    remaining = edges.where("one_leader != other_leader").selectExpr(
        "least(one_leader, other_leader) AS one",
        "greatest(one_leader, other_leader) AS other",
    )
    return materialize(remaining.distinct(), "edges")
